"""DuckDB SQL equivalents of the distribution plans."""

from gatebook.plans.shared_sql import (
    DURATION,
    LATENESS,
    VISITEE,
    VISITS,
    gate,
    histogram,
    in_bin,
    summary,
    with_parsed_times,
    wrapped_minutes_sql,
)

_APPOINTMENTS = (
    "(SELECT max(total_people) AS size FROM visit_log WHERE uin NOT NULL GROUP BY uin)"
)

_ORDERED_MEASURES = f"""(
    SELECT *, row_number() OVER (PARTITION BY measure ORDER BY value) AS position,
        count(*) OVER (PARTITION BY measure) AS n
    FROM (
        SELECT unnest(['lateness', 'duration', 'party_size']) AS measure,
            unnest([{LATENESS} / 60, {DURATION} / 60, total_people])::BIGINT AS value
        FROM {VISITS}
    )
    WHERE value IS NOT NULL
)"""

LATENESS_STATS = summary(VISITS, f"{LATENESS}::BIGINT")
DURATION_STATS = summary(VISITS, f"{DURATION}::BIGINT")
PARTY_SIZE_STATS = summary("visit_log", "total_people")

LATENESS_HISTOGRAM = histogram(VISITS, f"{LATENESS} / 60", -80, 120, 49)
DURATION_HISTOGRAM = histogram(VISITS, f"{DURATION} / 60", 0, 1200, 99)
PARTY_SIZE_HISTOGRAM = histogram("visit_log", "total_people", 0, 200, 49)
PARTY_SIZE_PER_APPOINTMENT = histogram(_APPOINTMENTS, "size", 0, 200, 49)

LATENESS_HISTOGRAM_WRAPPED = histogram(
    with_parsed_times("visit_log", lenient=True),
    wrapped_minutes_sql(LATENESS),
    -80,
    120,
    49,
    right=True,
)
DURATION_HISTOGRAM_WRAPPED = histogram(
    VISITS, wrapped_minutes_sql(DURATION), 0, 1200, 99, right=True
)
DURATION_HISTOGRAM_SHORT = histogram(
    VISITS, wrapped_minutes_sql(DURATION), -80, 120, 49, right=True
)
PARTY_SIZE_HISTOGRAM_RIGHT = histogram(
    "visit_log", "total_people", 0, 200, 49, right=True
)

BOOKING_LEAD_HISTOGRAM = f"""
    SELECT access_type, bin::INT AS bin, edges[bin + 1] AS lo, edges[bin + 2] AS hi,
        count(*) FILTER (hours >= edges[bin + 1] AND hours < edges[bin + 2]
            OR bin = 7 AND hours = 2160) AS count
    FROM (
        SELECT access_type, epoch(appt_start - appt_made) / 3600 AS hours, unnest(range(8)) AS bin,
            [0, 1, 6, 24, 72, 168, 336, 720, 2160]::DOUBLE[] AS edges
        FROM {VISITS}
    )
    GROUP BY ALL
"""

USUAL_RANGES = f"""(
    SELECT measure,
        min(value) FILTER (position = (n + 99) // 100) AS a,
        min(value) FILTER (position = (99 * n + 99) // 100) AS b
    FROM {_ORDERED_MEASURES} GROUP BY ALL
)"""

HISTOGRAM_AUTO_RANGE = f"""
    WITH ordered AS {_ORDERED_MEASURES}, ranges AS {USUAL_RANGES}
    SELECT measure, bin::INT AS bin,
        a + bin * (b - a) / 49 AS lo, a + (bin + 1) * (b - a) / 49 AS hi,
        count(*) FILTER {in_bin("value", "a", "b", 49)} AS count
    FROM (SELECT *, unnest(range(49)) AS bin FROM ranges) JOIN ordered USING (measure)
    GROUP BY ALL
"""

BUCKETIZE = f"""
    SELECT uin, last_name, duration_minutes,
        [bin FOR bin IN range(99) IF {in_bin("duration_minutes", 0, 1200, 99, right=True)}][1]::INT
            AS duration_bin,
        total_people,
        [bin FOR bin IN range(49) IF {in_bin("people", 0, 200, 49, right=True)}][1]::INT
            AS party_bin
    FROM (
        SELECT *, ({DURATION} / 60)::BIGINT AS duration_minutes, total_people::BIGINT AS people
        FROM {VISITS}
    )
"""

MEASURE_PERCENTILES = f"""
    SELECT measure, pct, min(value) FILTER (position = (pct * n + 99) // 100) AS value,
        count(value) AS value_count
    FROM (
        SELECT measure, unnest([1, 25, 50, 75, 90, 99]) AS pct
        FROM (VALUES ('lateness'), ('duration'), ('party_size')) measures(measure)
    )
    LEFT JOIN {_ORDERED_MEASURES} USING (measure)
    GROUP BY ALL
"""

LATENESS_BY_VISITEE = f"""
    SELECT {VISITEE}, count(*) AS arrivals, avg(late) AS avg_seconds,
        median(late) AS median_seconds, min(late) AS min_seconds, max(late) AS max_seconds,
        avg((late > 0)::INT) AS late_share
    FROM (SELECT *, {LATENESS}::BIGINT AS late FROM {VISITS})
    WHERE late IS NOT NULL GROUP BY ALL
"""

STAY_LENGTH_BY_LOCATION = f"""
    SELECT meeting_location, count(*) AS stays, median(stay) AS median_minutes,
        list_sort(list(stay))[(90 * stays + 99) // 100] AS p90_minutes, max(stay) AS max_minutes
    FROM (SELECT *, (epoch({gate("tod")} - toa) / 60)::BIGINT AS stay FROM {VISITS})
    WHERE stay >= 0 GROUP BY meeting_location
"""
