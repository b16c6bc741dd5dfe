"""DuckDB reference queries for the amendment plans."""

from gatebook.plans.shared_sql import RECORD, RECORD_KEY
from gatebook.schema import RECORD_COLUMNS


def _amended(log_table: str, amendments_table: str) -> str:
    return f"""(
        WITH winners AS (
            FROM {amendments_table} WHERE uin IS NOT NULL
            QUALIFY 1 = row_number() OVER (
                PARTITION BY {RECORD_KEY} ORDER BY issued_at DESC, amendment_id DESC
            )
        )
        SELECT release_id, {RECORD}, NULL AS amendment_id FROM {log_table}
        WHERE to_json([{RECORD_KEY}]) NOT IN (SELECT to_json([{RECORD_KEY}]) FROM winners)
        UNION ALL SELECT NULL, {RECORD}, amendment_id FROM winners WHERE withdrawn IS NOT TRUE
    )"""


_AMENDED_LOG = _amended("visit_log", "visit_amendments")

AMENDMENT_HISTORY = f"""
    SELECT amendment_id, {RECORD_KEY}, (row_number() OVER versions)::INT AS version_no,
        issued_at AS valid_from, lead(issued_at) OVER versions AS valid_to,
        withdrawn IS TRUE AS withdrawn,
        valid_to IS NULL AND withdrawn IS NOT TRUE AS is_current
    FROM (SELECT DISTINCT * FROM visit_amendments WHERE uin IS NOT NULL)
    WINDOW versions AS (PARTITION BY {RECORD_KEY} ORDER BY issued_at, amendment_id)
"""

LOG_AS_OF = "SELECT * FROM " + _amended(
    "(FROM visit_log SEMI JOIN monthly_releases USING (release_id))",
    """(
        FROM visit_amendments
        WHERE (issued_at::DATE > (SELECT max(published_on) FROM monthly_releases)) IS NOT TRUE
    )""",
)

MERGE_AMENDMENTS = f"SELECT {RECORD}, amendment_id FROM {_AMENDED_LOG}"

STREAM_APPLY_AMENDMENTS = f"""
    SELECT amendment_id, {RECORD} FROM {_AMENDED_LOG} WHERE amendment_id IS NOT NULL
"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(bool_or(a.{name} IS DISTINCT FROM p.{name}), '{name}', NULL)"
    for name in RECORD_COLUMNS
)

AMENDMENT_CHANGE_FEED = f"""
    WITH issued AS (
        SELECT *, to_json([{RECORD_KEY}]) AS record,
            row_number() OVER (PARTITION BY {RECORD_KEY} ORDER BY issued_at, amendment_id) AS n
        FROM (SELECT DISTINCT * FROM visit_amendments WHERE uin IS NOT NULL)
    ),
    states AS (
        SELECT {RECORD}, to_json([{RECORD_KEY}]) AS record, 0 AS n FROM visit_log
        UNION ALL SELECT {RECORD}, record, n FROM issued WHERE withdrawn IS NOT TRUE
    ),
    compared AS (
        SELECT amendment_id, count(p.n) AS prior_rows, [{_CHANGED_COLUMN_EXPRS}] AS marks
        FROM issued a LEFT JOIN states p ON a.record = p.record AND a.n = p.n + 1
        GROUP BY amendment_id
    )
    SELECT amendment_id, issued_at, {RECORD_KEY}, prior_rows,
        CASE WHEN withdrawn THEN if(prior_rows > 0, 'delete', 'none')
            WHEN prior_rows = 0 THEN 'insert'
            ELSE if(list_count(marks) > 0, 'update', 'none') END AS action,
        if(action = 'update', [name FOR name IN marks IF name IS NOT NULL], []) AS changed_columns
    FROM issued JOIN compared USING (amendment_id)
"""
