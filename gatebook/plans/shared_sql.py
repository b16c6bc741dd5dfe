"""Shared DuckDB SQL fragments for the plans' reference queries.

The queries favour clear correctness over speed and share no logic with the Spark implementation.
They expect each stored table to be registered as a view of the same name.
"""

from gatebook.functions.text import NA_VALUES
from gatebook.schema import RECORD_COLUMNS, SLASH_TIME_COLUMNS

RECORD = ", ".join(RECORD_COLUMNS)
VISITOR = "first_name, middle_initial, last_name"
VISITEE = "visitee_first_name, visitee_last_name"
RECORD_KEY = "uin, last_name, first_name, middle_initial"
NULL_TOKENS_SQL = "(" + ", ".join(f"'{token}'" for token in NA_VALUES) + ")"

LATENESS = "epoch(toa - appt_start)"
DURATION = "epoch(appt_end - appt_start)"
APPT_MONTH = "date_trunc('month', appt_start)::DATE"


def _time(
    expr: str, regex: str, time_format: str, normalized_expr: str | None = None
) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '(?i){regex}') AND NOT contains({expr}, '0000')
        THEN try_strptime({normalized_expr or expr}, '{time_format}') END"""


def slash(expr: str) -> str:
    return _time(expr, r"\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):\d\d", "%m/%d/%Y %H:%M")


def gate(expr: str) -> str:
    regex = r"[a-z]{3} {1,2}\d\d? \d{4} {1,2}(0?[1-9]|1[0-2]):\d\d[ap]m"
    return _time(expr, regex, "%b %d %Y %I:%M%p")


def loose(expr: str) -> str:
    regex = r"[a-z]{3}\s+\d\d?\s+\d{4}\s+([01]?\d|2[0-3]):\d\d?[ap]m"
    return _time(
        expr, regex, "%b %d %Y %H:%M", rf"regexp_replace({expr}[:-3], '\s+', ' ', 'g')"
    )


def parse_fallback_formats(expr: str) -> str:
    """Build SQL to parse a timestamp in slash format (with seconds or a 2-digit year) or ISO format."""
    hh_mm = r"([01]?\d|2[0-3]):[0-5]\d"
    full_year = rf"regexp_replace({expr}, '/(\d\d) ', '/20\1 ')"
    with_seconds = _time(
        expr, rf"\d\d?/\d\d?/\d{{4}} {hh_mm}:[0-5]\d", "%m/%d/%Y %H:%M:%S"
    )
    short_year = _time(expr, rf"\d\d?/\d\d?/\d\d {hh_mm}", "%m/%d/%Y %H:%M", full_year)
    iso = _time(
        expr, r"\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}", "%Y-%m-%d %H:%M:%S"
    )
    return f"coalesce({with_seconds}, {short_year}, {iso})"


def wrapped_minutes_sql(seconds: str) -> str:
    return f"((({seconds}) / 60 % 1440 + 1440) % 1440)"


def with_parsed_times(source: str, lenient: bool = False) -> str:
    time_exprs = ", ".join(f"{slash(name)} AS {name}" for name in SLASH_TIME_COLUMNS)
    arrival_expr = loose("toa") if lenient else gate("toa")
    return f"(SELECT * REPLACE ({arrival_expr} AS toa, {time_exprs}) FROM {source})"


VISITS = with_parsed_times("visit_log")
MESSAGES = "(SELECT DISTINCT * FROM visit_feed)"

CLEANED_NAMES = f"""(
    SELECT spelling, clean[1] AS first_name, clean[2] AS middle_initial, clean[3] AS last_name
    FROM (
        SELECT [{VISITOR}] AS spelling,
            [nullif(upper(regexp_replace(trim(n, ' '), ' +', ' ', 'g')), '') FOR n IN spelling]
                AS clean
        FROM visit_log
    )
)"""

# Non-blank archive lines, split into fields and numbered within each file.
NON_EMPTY_LINES = """(
    SELECT *,
        row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place,
        regexp_extract_all(',' || line_text, ',((?:[^,"]|"[^"]*")*)', 1) AS spelled,
        [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END FOR f IN spelled]
            AS fields
    FROM export_lines WHERE trim(line_text, ' ') <> ''
)"""


def parse_integer(expr: str, sql_type: str = "INT") -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN try_cast({expr} AS {sql_type}) END"


def raw_field(name: str, position: str | int, lenient: bool) -> str:
    value = f"fields[{position}]"
    if name == "total_people":
        return parse_integer(value)
    if not lenient:
        return (
            f"""if(contains({value}, '"'), spelled[{position}], nullif({value}, ''))"""
        )
    if name == "badge_number":
        return f"if(regexp_full_match({value}, '[0-9.eE+-]+'), try_cast({value} AS DOUBLE), NULL)"
    return f"CASE WHEN {value} NOT IN {NULL_TOKENS_SQL} THEN {value} END"


def raw_exports(lenient: bool = False) -> str:
    columns = ", ".join(
        f"{raw_field(name, position, lenient)} AS {name}"
        for position, name in enumerate(RECORD_COLUMNS, start=1)
    )
    return f"(SELECT file_name, {columns} FROM {NON_EMPTY_LINES} WHERE place > 1)"


def top_ten(source: str, group_cols: str, complete: bool = False) -> str:
    keys_present = " AND ".join(
        f"{name} NOT IN {NULL_TOKENS_SQL}" for name in group_cols.split(", ")
    )
    return f"""
        SELECT {group_cols}, count({"*" if complete else "last_name"}) AS count
        FROM {source} WHERE {keys_present if complete else "true"}
        GROUP BY ALL ORDER BY count DESC, {group_cols} LIMIT 10
    """


def summary(source: str, expr: str) -> str:
    return f"SELECT avg({expr}) AS avg, max({expr}) AS max, min({expr}) AS min FROM {source}"


def in_bin(
    expr: str, lo: str | int, hi: str | int, num_bins: str | int, right: bool = False
) -> str:
    """Build a predicate that tests whether ``expr`` falls in bin number ``bin``, without division."""
    scaled = f"({expr} - ({lo})) * {num_bins}"
    range_width = f"({hi} - ({lo}))"
    if right:
        return f"({scaled} > bin * {range_width} AND {scaled} <= (bin + 1) * {range_width})"
    return f"""({scaled} >= bin * {range_width} AND {scaled} < (bin + 1) * {range_width}
        OR bin = {num_bins} - 1 AND {expr} = {hi})"""


def histogram(
    source: str, expr: str, lo: int, hi: int, num_bins: int, right: bool = False
) -> str:
    return f"""
        SELECT bin::INT AS bin,
            {lo} + bin * {hi - lo} / {num_bins} AS lo,
            {lo} + (bin + 1) * {hi - lo} / {num_bins} AS hi,
            count(x) AS count
        FROM range({num_bins}) bins(bin)
        LEFT JOIN (SELECT ({expr})::DOUBLE AS x FROM {source})
            ON {in_bin("x", lo, hi, num_bins, right)}
        GROUP BY ALL
    """
