"""DuckDB SQL equivalents of the streaming plans' final results, computed over the full feed."""

from gatebook.plans.shared_sql import (
    LATENESS,
    MESSAGES,
    VISITEE,
    VISITOR,
    VISITS,
    histogram,
    top_ten,
)

STREAM_TOP_PAIRS = top_ten(MESSAGES, f"{VISITOR}, {VISITEE}")

STREAM_LATENESS_HISTOGRAM = histogram(MESSAGES, f"{LATENESS} / 60", -80, 120, 49)

STREAM_HOURLY_ARRIVALS = f"""
    SELECT poa, date_trunc('hour', toa) AS hour_start, count(*) AS arrivals,
        count(*) FILTER (toa > appt_start) AS late_visitors,
        count(*) FILTER (epoch(sent_at - toa) > 3600) AS delayed_messages
    FROM {MESSAGES} WHERE toa IS NOT NULL GROUP BY ALL
"""

STREAM_PARTY_ARRIVAL_WAVES = f"""
    WITH gaps AS (
        SELECT uin, toa, epoch(toa - lag(toa) OVER (PARTITION BY uin ORDER BY toa)) AS quiet
        FROM {MESSAGES} WHERE uin IS NOT NULL AND toa IS NOT NULL
    ),
    waves AS (
        SELECT *, count(*) FILTER (quiet > 900) OVER (PARTITION BY uin ORDER BY toa) AS wave
        FROM gaps
    )
    SELECT uin, min(toa) AS first_arrival, max(toa) AS last_arrival, count(*) AS arrivals
    FROM waves GROUP BY uin, wave
"""

STREAM_FIRST_TIME_VISITORS = f"""
    SELECT {VISITOR}, min(toa) AS first_arrival, count(*) AS arrivals
    FROM {MESSAGES}
    WHERE last_name IS NOT NULL AND toa IS NOT NULL AND to_json([{VISITOR}]) NOT IN (
        SELECT to_json([{VISITOR}]) FROM {VISITS} WHERE toa IS NOT NULL
    )
    GROUP BY ALL
"""
