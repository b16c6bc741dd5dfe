"""DuckDB SQL equivalents of the loading plans."""

from gatebook.plans.shared_sql import (
    APPT_MONTH,
    NON_EMPTY_LINES,
    NULL_TOKENS_SQL,
    RECORD,
    VISITS,
    gate,
    parse_fallback_formats,
    raw_exports,
    raw_field,
    slash,
    with_parsed_times,
    parse_integer,
)
from gatebook.schema import TIME_COLUMNS, UPPER_HEADERS


def _position(header: str) -> str:
    return f"list_position(names, regexp_replace(lower('{header}'), '[ _]', '', 'g'))"


def _field_by_header_sql(name: str, header: str) -> str:
    return f"{raw_field(name, _position(header), lenient=True)} AS {name}"


def _lines_with_headers_sql(archive: str) -> str:
    """Build a subquery joining an archive's data lines to their file's normalized header ``names``."""
    return rf"""(
        WITH lines AS {NON_EMPTY_LINES.replace("export_lines", archive)},
        headers AS (
            SELECT file_name,
                [regexp_replace(lower(f), '[ _"\x{{FEFF}}]', '', 'g') FOR f IN fields] AS names
            FROM lines WHERE place = 1
        )
        SELECT '{archive}' AS origin, * FROM lines JOIN headers USING (file_name) WHERE place > 1
    )"""


def _conform_exports_sql() -> str:
    raw_cols = []
    timestamp_cols = []
    recovered_flags = []
    unparseable_flags = []
    for name, header in UPPER_HEADERS.items():
        raw_cols.append(
            f"{raw_field('text', _position(header), lenient=True)} AS {name}"
        )
    for name in TIME_COLUMNS:
        raw_col = f"texts.{name}"
        default_parsed = gate(raw_col) if name == "toa" else slash(raw_col)
        parsed = f"coalesce({gate(raw_col)}, {slash(raw_col)}, {parse_fallback_formats(raw_col)})"
        timestamp_cols.append(f"{parsed} AS {name}")
        recovered_flags.append(
            f"({parsed} IS NOT NULL AND {default_parsed} IS NULL)::INT"
        )
        unparseable_flags.append(f"({parsed} IS NULL AND {raw_col} IS NOT NULL)::INT")
    return f"""
        SELECT * REPLACE (
                {", ".join(timestamp_cols)}, {parse_integer("total_people", "BIGINT")} AS total_people),
            {" + ".join(recovered_flags)} AS recovered, {" + ".join(unparseable_flags)} AS unreadable
        FROM (
            SELECT origin, file_name, {", ".join(raw_cols)}
            FROM (FROM {_lines_with_headers_sql("export_lines")}
                UNION ALL FROM {_lines_with_headers_sql("drifted_export_lines")})
        ) texts
    """


def _is_invalid_time_sql(position: int) -> str:
    return f"fields[{position}] NOT IN {NULL_TOKENS_SQL} AND {slash(f'fields[{position}]')} IS NULL"


CSV_SCAN_SCHEMA = f"SELECT * FROM {raw_exports()}"

CSV_SCAN_BY_NAME = f"""
    SELECT file_name, {", ".join(_field_by_header_sql(*column) for column in UPPER_HEADERS.items())}
    FROM {_lines_with_headers_sql("export_lines")}
"""

CONFORM_EXPORTS = _conform_exports_sql()

LOAD_VISIT_LOG = f"SELECT {RECORD} FROM {with_parsed_times(raw_exports())}"

LOAD_VISIT_LOG_LENIENT = (
    f"SELECT {RECORD} FROM {with_parsed_times(raw_exports(lenient=True), lenient=True)}"
)

STRICT_LOAD_QUARANTINE = f"""
    SELECT file_name, line_no,
        CASE WHEN len(fields) <> 27 THEN 'field_count'
            WHEN {_is_invalid_time_sql(11)} THEN 'appt_made'
            WHEN {_is_invalid_time_sql(12)} THEN 'appt_start'
            WHEN {_is_invalid_time_sql(13)} THEN 'appt_end'
            WHEN {_is_invalid_time_sql(14)} THEN 'appt_cancel'
            WHEN {parse_integer("fields[15]")} IS NULL THEN 'total_people'
            WHEN {_is_invalid_time_sql(18)} THEN 'last_entry'
        END AS reason,
        line_text
    FROM {NON_EMPTY_LINES} WHERE place > 1 AND reason IS NOT NULL
"""

INCREMENTAL_EXPORT_INGEST = f"""
    SELECT file_name, count(*) AS records, count(toa) AS arrivals,
        min(appt_start) AS first_start, max(appt_start) AS last_start
    FROM {with_parsed_times(raw_exports())} GROUP BY ALL
"""

PUBLISH_MONTHLY_TABLE = f"""
    SELECT {APPT_MONTH} AS appt_month, count(*) AS records, count(toa) AS arrivals,
        count(DISTINCT release_id) AS releases,
        min(appt_start) AS first_start, max(appt_start) AS last_start
    FROM {VISITS} GROUP BY ALL
"""
