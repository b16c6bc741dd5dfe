"""DuckDB SQL reference queries for the visitor plans."""

from gatebook.plans.shared_sql import CLEANED_NAMES, VISITEE, VISITOR, VISITS, gate

_NAMED_VISITS = f"(SELECT *, to_json([{VISITOR}]) AS visitor FROM {VISITS} WHERE last_name IS NOT NULL)"

VISITOR_PROFILES = f"""
    WITH marked AS (
        SELECT *, visitee_last_name IS NOT NULL AS hosted,
            appt_start::DATE - lag(appt_start::DATE) OVER (PARTITION BY visitor ORDER BY appt_start)
                AS gap,
            count(*) OVER (PARTITION BY visitor, {VISITEE}) AS meetings
        FROM {_NAMED_VISITS}
    )
    SELECT {VISITOR}, count(*) AS bookings, count(toa) AS arrivals,
        min(appt_start) AS first_start, max(appt_start) AS last_start,
        nullif(max(gap), 0)::INT AS longest_gap_days,
        count(DISTINCT [{VISITEE}]) FILTER (hosted) AS visitees,
        first(visitee_first_name ORDER BY meetings DESC, {VISITEE}) FILTER (hosted)
            AS usual_first_name,
        first(visitee_last_name ORDER BY meetings DESC, {VISITEE}) FILTER (hosted)
            AS usual_last_name
    FROM marked GROUP BY ALL
"""

VISITOR_RETENTION = f"""
    WITH came AS (FROM {_NAMED_VISITS} WHERE toa IS NOT NULL),
    cohorts AS (
        SELECT visitor, date_trunc('month', min(toa))::DATE AS cohort_month,
            count(*) OVER (PARTITION BY cohort_month) AS cohort_size
        FROM came GROUP BY visitor
    )
    SELECT cohort_month, date_diff('month', cohort_month, toa::DATE)::INT AS months_later,
        count(DISTINCT visitor) AS visitors, cohort_size, visitors / cohort_size AS share
    FROM came JOIN cohorts USING (visitor) GROUP BY cohort_month, months_later, cohort_size
"""

DOUBLE_BOOKED_VISITORS = f"""
    WITH spans AS (
        SELECT *, count(*) OVER (PARTITION BY visitor) AS bookings
        FROM (
            SELECT DISTINCT visitor, {VISITOR}, uin, appt_start, appt_end FROM {_NAMED_VISITS}
            WHERE uin IS NOT NULL AND appt_start < appt_end AND appt_cancel IS NULL
        )
    )
    SELECT a.first_name, a.middle_initial, a.last_name, a.bookings, count(*) AS clashes,
        min(greatest(a.appt_start, b.appt_start)) AS first_clash
    FROM spans a JOIN spans b ON a.visitor = b.visitor AND a.uin < b.uin
        AND a.appt_start < b.appt_end AND b.appt_start < a.appt_end
    GROUP BY ALL
"""

VISITOR_IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE spellings AS (
        SELECT {VISITOR}, count(*) AS row_count, row_number() OVER (ORDER BY {VISITOR}) AS id
        FROM {CLEANED_NAMES} WHERE first_name IS NOT NULL AND last_name IS NOT NULL
        GROUP BY {VISITOR}
    ),
    pairs AS (
        SELECT x.id AS a, y.id AS b, x.last_name AS s, y.last_name AS t
        FROM spellings x JOIN spellings y ON x.first_name = y.first_name
            AND x.middle_initial IS NOT DISTINCT FROM y.middle_initial
    ),
    links AS (
        SELECT a, b FROM pairs
        WHERE list_bool_or([
            left(s, i) = left(t, i) AND (
                s[i + 2:] = t[i + 2:] OR s[i + 2:] = t[i + 1:] OR s[i + 1:] = t[i + 2:]
            )
            FOR i IN generate_series(0, length(s))
        ])
    ),
    reach(id, member) AS (
        SELECT id, id FROM spellings UNION SELECT id, b FROM reach JOIN links ON a = member
    )
    SELECT s.* EXCLUDE (id),
        first(m.last_name ORDER BY m.row_count DESC, m.last_name) AS cluster_last_name,
        count(*) AS cluster_size, sum(m.row_count)::BIGINT AS cluster_rows
    FROM spellings s JOIN reach USING (id) JOIN spellings m ON m.id = member GROUP BY ALL
"""

_BADGE_HOLDER_KEY = f"badge_number, {VISITOR}"

BADGE_CONFLICTS = f"""
    WITH timed AS (
        SELECT {_BADGE_HOLDER_KEY}, {gate("toa")} AS held_from, {gate("tod")} AS gone
        FROM (FROM visit_log UNION ALL BY NAME FROM badge_loans)
        WHERE last_name IS NOT NULL AND regexp_matches(badge_number, '[0-9]')
    ),
    holdings AS (
        SELECT {_BADGE_HOLDER_KEY}, held_from,
            if(max(gone) > held_from, max(gone), (held_from::DATE + 1)::TIMESTAMP) AS held_until,
            to_json([{VISITOR}]) AS visitor
        FROM timed WHERE held_from IS NOT NULL GROUP BY {_BADGE_HOLDER_KEY}, held_from
    )
    SELECT a.* EXCLUDE (visitor), count(*) AS conflicts
    FROM holdings a JOIN holdings b ON a.badge_number = b.badge_number AND a.visitor <> b.visitor
        AND a.held_from < b.held_until AND b.held_from < a.held_until
    GROUP BY ALL
"""
