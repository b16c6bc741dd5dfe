"""DuckDB SQL equivalents of the data quality plans."""

from gatebook.plans.shared_sql import (
    NON_EMPTY_LINES,
    NULL_TOKENS_SQL,
    RECORD,
    VISITEE,
    VISITOR,
    gate,
    loose,
    slash,
    wrapped_minutes_sql,
)
from gatebook.schema import (
    RECORD_COLUMNS,
    SLASH_TIME_COLUMNS,
    TIME_COLUMNS,
    TITLE_HEADERS,
    UPPER_HEADERS,
)

_UPPER = list(UPPER_HEADERS.values())
_TITLE = list(TITLE_HEADERS.values())

EXPORT_HEADER_AUDIT = f"""
    WITH files AS (
        SELECT file_name,
            [trim(ltrim(f, chr(65279)), '"') FOR f IN any_value(fields) FILTER (place = 1)]
                AS header,
            count(*) FILTER (place > 1) AS record_lines,
            count(*) FILTER (place > 1 AND len(fields) <> 27) AS ragged_lines
        FROM (SELECT DISTINCT file_name FROM export_lines)
        LEFT JOIN {NON_EMPTY_LINES} USING (file_name) GROUP BY file_name
    )
    SELECT file_name,
        CASE header WHEN {_UPPER} THEN 'upper' WHEN {_TITLE} THEN 'title' ELSE 'other' END
            AS layout,
        coalesce(len(header), 0)::INT AS header_fields,
        [i FOR i IN generate_series(1, greatest(27, len(header)))
            IF (header[i] IN ({_UPPER}[i], {_TITLE}[i])) IS NOT TRUE][1]::INT AS first_mismatch,
        record_lines, ragged_lines
    FROM files
"""

PARSE_APPOINTMENT_TIMES = f"""
    SELECT uin, last_name,
        {", ".join(f"{slash(name)} AS {name}" for name in SLASH_TIME_COLUMNS)},
        {" + ".join(f"({c} IS NOT NULL AND {slash(c)} IS NULL)::INT" for c in SLASH_TIME_COLUMNS)}
            AS bad_values
    FROM visit_log
"""

PARSE_ARRIVAL_TIME = f"""
    SELECT uin, toa AS toa_text, {gate("toa")} AS toa, {loose("toa")} AS toa_loose
    FROM visit_log WHERE visit_log.toa IS NOT NULL
"""

TIMESTAMP_PARSE_AUDIT = " UNION ALL ".join(f"""
    SELECT release_id, '{name}' AS time_column, count(*) FILTER ({name} IS NULL) AS missing,
        count(t) AS parsed, count({name}) FILTER (t IS NULL) AS unparsed,
        min(t) AS earliest, max(t) AS latest
    FROM (SELECT *, {gate(name) if name == "toa" else slash(name)} AS t FROM visit_log)
    GROUP BY release_id
    """ for name in TIME_COLUMNS)

LATENESS_CONVENTION_GAP = f"""
    SELECT CASE WHEN by_gate IS NULL AND by_loose IS NULL THEN 'unreadable'
            WHEN by_gate IS NULL THEN 'loose_only'
            WHEN by_gate <> by_loose THEN 'meridiem'
            WHEN signed <> wrapped THEN 'day_wrap'
            ELSE 'same' END AS cause,
        count(*) AS row_count, avg(signed) AS avg_signed, avg(wrapped) AS avg_wrapped
    FROM (
        SELECT {slash("appt_start")} AS due, {gate("toa")} AS by_gate, {loose("toa")} AS by_loose,
            epoch(by_gate - due) / 60 AS signed, {wrapped_minutes_sql("epoch(by_loose - due)")} AS wrapped
        FROM visit_log WHERE toa IS NOT NULL
    )
    WHERE due IS NOT NULL GROUP BY ALL
"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) - count(v) AS null_count,
        count(*) FILTER (v IN {NULL_TOKENS_SQL}) AS missing_words, count(DISTINCT v) AS distinct_values,
        max(length(v))::INT AS max_length, first(v ORDER BY n DESC, v) AS top_value,
        coalesce(max(n), 0) AS top_count
    FROM (SELECT {name}::VARCHAR AS v, count({name}) OVER (PARTITION BY {name}) AS n FROM visit_log)
    """ for name in RECORD_COLUMNS)

LOG_HEADCOUNT = f"""
    SELECT count(*) AS row_count, count(DISTINCT row({RECORD})) AS distinct_records,
        count(DISTINCT [{VISITOR}]) FILTER (last_name IS NOT NULL) AS visitors,
        count(DISTINCT [{VISITOR}]) FILTER (last_name IS NOT NULL AND {gate("toa")} IS NOT NULL)
            AS arrived_visitors,
        count(DISTINCT [{VISITEE}]) FILTER (visitee_last_name IS NOT NULL) AS visitees,
        count(DISTINCT uin) AS appointments
    FROM visit_log
"""

RELEASE_COVERAGE = f"""
    WITH delivered AS (
        SELECT release_id, row({RECORD}) AS record,
            date_diff('month', covers_month, {slash("appt_start")}::DATE) AS months_off,
            covers_month = min(covers_month) OVER (PARTITION BY {RECORD}) AS is_new
        FROM visit_log JOIN monthly_releases USING (release_id)
    )
    SELECT release_id, covers_month, count(is_new) AS records,
        count(*) FILTER (months_off = 0) AS in_month, count(*) FILTER (months_off < 0) AS earlier,
        count(*) FILTER (months_off > 0) AS later, count(is_new) - count(months_off) AS undated,
        count(DISTINCT record) FILTER (is_new) AS new_records
    FROM monthly_releases LEFT JOIN delivered USING (release_id) GROUP BY ALL
"""
