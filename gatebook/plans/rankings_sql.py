"""DuckDB SQL equivalents of the ranking plans."""

from gatebook.plans.shared_sql import (
    APPT_MONTH,
    CLEANED_NAMES,
    VISITEE,
    VISITOR,
    VISITS,
    top_ten,
)

_VISITOR_NAME_COLUMNS = "first_name, last_name, middle_initial"
_PAIR_COLUMNS = f"{VISITOR}, {VISITEE}"

TOP_VISITORS = top_ten("visit_log", _VISITOR_NAME_COLUMNS)
TOP_VISITEES = top_ten("visit_log", VISITEE)
TOP_PAIRS = top_ten("visit_log", _PAIR_COLUMNS)
TOP_VISITORS_OF = top_ten("(FROM visit_log WHERE visitee_last_name = 'POTUS')", VISITOR)
TOP_VISITORS_COMPLETE = top_ten("visit_log", _VISITOR_NAME_COLUMNS, complete=True)
TOP_VISITEES_COMPLETE = top_ten("visit_log", VISITEE, complete=True)
TOP_PAIRS_COMPLETE = top_ten("visit_log", _PAIR_COLUMNS, complete=True)

TOP_VISITORS_NORMALIZED = f"""
    SELECT {_VISITOR_NAME_COLUMNS}, count(*) AS count, count(DISTINCT spelling) AS spellings
    FROM {CLEANED_NAMES} WHERE last_name IS NOT NULL
    GROUP BY ALL ORDER BY count DESC, {_VISITOR_NAME_COLUMNS} LIMIT 10
"""

TOP_VISITORS_PER_VISITEE = f"""
    SELECT {VISITEE},
        (row_number() OVER (PARTITION BY {VISITEE} ORDER BY count DESC, {VISITOR}))::INT AS place,
        {VISITOR}, count
    FROM (SELECT {_PAIR_COLUMNS}, count(last_name) AS count FROM visit_log GROUP BY ALL)
    QUALIFY place <= 10
"""

MONTHLY_TOP_VISITEES = f"""
    WITH counts AS (
        SELECT {APPT_MONTH} AS appt_month, {VISITEE}, count(*) AS count
        FROM {VISITS} WHERE appt_start IS NOT NULL AND last_name IS NOT NULL GROUP BY ALL
    ),
    ranked AS (
        SELECT appt_month,
            (row_number() OVER (PARTITION BY appt_month ORDER BY count DESC, {VISITEE}))::INT
                AS place,
            {VISITEE}, count, count / sum(count) OVER (PARTITION BY appt_month) AS share
        FROM counts
    )
    SELECT r.*, p.place AS previous_place
    FROM ranked r LEFT JOIN ranked p
        ON p.appt_month + INTERVAL 1 MONTH = r.appt_month
        AND p.visitee_first_name IS NOT DISTINCT FROM r.visitee_first_name
        AND p.visitee_last_name IS NOT DISTINCT FROM r.visitee_last_name
    WHERE r.place <= 10
"""

SORT_BY_COUNT = f"""
    SELECT row_number() OVER (ORDER BY count DESC, {_VISITOR_NAME_COLUMNS}) AS place, *
    FROM (
        SELECT {_VISITOR_NAME_COLUMNS}, count(last_name) AS count, count(*) AS row_count
        FROM visit_log GROUP BY ALL
    )
"""
