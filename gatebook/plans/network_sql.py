"""DuckDB SQL equivalents of the network plans."""

from gatebook.plans.shared_sql import VISITEE, VISITOR

# Visitee node IDs count up from 1, ordered by last and first name; visitor IDs count down from -1.
_NETWORK_CTES = f"""
    links AS (
        SELECT *, -dense_rank() OVER (ORDER BY {VISITOR}) AS guest,
            dense_rank() OVER (ORDER BY visitee_last_name, visitee_first_name) AS host
        FROM (
            SELECT {VISITOR}, {VISITEE}, count(*) AS weight FROM visit_log
            WHERE last_name IS NOT NULL AND visitee_last_name IS NOT NULL GROUP BY ALL
        )
    ),
    arcs AS (
        SELECT guest AS a, host AS b, weight FROM links
        UNION ALL SELECT host, guest, weight FROM links
    ),
    people AS (
        SELECT 'visitor' AS role, {VISITOR}, sum(weight)::BIGINT AS strength, guest AS node
        FROM links GROUP BY ALL
        UNION ALL
        SELECT 'visitee', visitee_first_name, NULL, visitee_last_name, sum(weight)::BIGINT, host
        FROM links GROUP BY ALL
    )
"""

FREQUENT_COMPANIONS = f"""
    WITH booked AS (
        SELECT *, dense_rank() OVER (ORDER BY {VISITOR}) AS id,
            count(*) OVER (PARTITION BY {VISITOR}) AS n
        FROM (SELECT DISTINCT {VISITOR}, uin FROM visit_log)
        WHERE last_name IS NOT NULL AND uin IS NOT NULL
    )
    SELECT a.first_name AS a_first_name, a.middle_initial AS a_middle_initial,
        a.last_name AS a_last_name, b.first_name AS b_first_name,
        b.middle_initial AS b_middle_initial, b.last_name AS b_last_name,
        count(*) AS shared, a.n AS a_appointments, b.n AS b_appointments
    FROM booked a JOIN booked b ON a.uin = b.uin AND a.id < b.id
    WHERE a.n >= 3 AND b.n >= 3 GROUP BY ALL HAVING shared >= 3
"""

VISITEE_AUDIENCE_OVERLAP = f"""
    WITH {_NETWORK_CTES},
    seen AS (
        SELECT *, dense_rank() OVER (ORDER BY {VISITEE}) AS id,
            count(*) OVER (PARTITION BY host) AS n
        FROM links
    )
    SELECT a.visitee_first_name AS a_first_name, a.visitee_last_name AS a_last_name,
        b.visitee_first_name AS b_first_name, b.visitee_last_name AS b_last_name,
        count(*) AS shared, count(*) / (max(a.n + b.n) - count(*)) AS similarity
    FROM seen a JOIN seen b ON a.guest = b.guest AND a.id < b.id
    GROUP BY ALL HAVING shared >= 3
"""

VISIT_NETWORK_COMPONENTS = f"""
    WITH RECURSIVE {_NETWORK_CTES},
    labels(node, label) USING KEY (node) AS (
        SELECT DISTINCT host, host FROM links
        UNION ALL
        SELECT b, min(sent.label) FROM labels sent JOIN arcs ON a = sent.node
        LEFT JOIN recurring.labels held ON held.node = b
        WHERE held.label IS NULL OR sent.label < held.label GROUP BY b
    )
    SELECT p.role, p.first_name, p.middle_initial, p.last_name,
        head.first_name AS lead_first_name, head.last_name AS lead_last_name,
        count(*) FILTER (p.role = 'visitor') OVER (PARTITION BY label) AS visitors,
        count(*) FILTER (p.role = 'visitee') OVER (PARTITION BY label) AS visitees
    FROM people p JOIN labels USING (node) JOIN people head ON head.node = label
"""

VISIT_NETWORK_INFLUENCE = f"""
    WITH RECURSIVE {_NETWORK_CTES},
    scores(step, node, score, n) AS (
        SELECT 0, node, 1 / count(*) OVER (), count(*) OVER () FROM people
        UNION ALL
        SELECT step + 1, b, 0.15 / n + 0.85 * sum(score * weight / strength), n
        FROM scores JOIN people USING (node) JOIN arcs ON a = node
        WHERE step < 20 GROUP BY step, b, n
    )
    SELECT role, {VISITOR}, strength, score FROM people JOIN scores USING (node) WHERE step = 20
"""

DEGREES_FROM_VISITEE = f"""
    WITH RECURSIVE {_NETWORK_CTES},
    reached(node, hops) USING KEY (node) AS (
        SELECT DISTINCT host, 0 FROM links WHERE visitee_last_name = 'POTUS'
        UNION ALL
        SELECT DISTINCT b, hops + 1 FROM reached JOIN arcs ON a = node
        WHERE b NOT IN (SELECT node FROM recurring.reached)
    )
    SELECT {VISITOR}, (hops + 1) // 2 AS degree
    FROM people LEFT JOIN reached USING (node) WHERE role = 'visitor'
"""
