"""DuckDB SQL reference queries for the traffic plans."""

from gatebook.plans.shared_sql import APPT_MONTH, VISITOR, VISITS

_WEEKDAY_COUNTS = ", ".join(
    f"count(*) FILTER (hour(toa) = arrival_hour AND isodow(toa) = {iso_weekday}) AS {name}"
    for iso_weekday, name in enumerate(
        ("mon", "tue", "wed", "thu", "fri", "sat", "sun"), start=1
    )
)

ATTENDANCE_ROLLUP = f"""
    SELECT ['both', 'month', 'location', 'total'][grouping(appt_month, meeting_location) + 1]
            AS level,
        appt_month, meeting_location, count(*) AS booked, count(toa) AS arrived,
        count(appt_cancel) FILTER (toa IS NULL) AS cancelled,
        booked - arrived - cancelled AS no_shows,
        no_shows / nullif(arrived + no_shows, 0) AS no_show_rate
    FROM (SELECT *, {APPT_MONTH} AS appt_month FROM {VISITS})
    GROUP BY CUBE (appt_month, meeting_location)
"""

ARRIVALS_BY_WEEKDAY_HOUR = f"""
    SELECT poa, arrival_hour, {_WEEKDAY_COUNTS}
    FROM (SELECT poa, toa, unnest(range(24))::INT AS arrival_hour FROM {VISITS})
    WHERE toa IS NOT NULL GROUP BY poa, arrival_hour
"""

DAILY_TRAFFIC_TREND = f"""
    WITH dated AS (SELECT *, appt_start::DATE AS day FROM {VISITS} WHERE appt_start IS NOT NULL),
    calendar AS (
        SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS appt_day, *
        FROM (SELECT min(day) AS first_day, max(day) AS last_day FROM dated)
    )
    SELECT appt_day, count(*) FILTER (day = appt_day) AS booked,
        count(toa) FILTER (day = appt_day) AS arrived,
        count(*) FILTER (day > appt_day - 7) / least(7, appt_day - first_day + 1) AS booked_avg_7d,
        count(DISTINCT [{VISITOR}]) FILTER (last_name IS NOT NULL) AS visitors_28d
    FROM calendar LEFT JOIN dated ON day BETWEEN appt_day - 27 AND appt_day
    GROUP BY appt_day, first_day
"""

PEAK_BOOKED_OCCUPANCY = f"""
    WITH bookings AS (
        SELECT meeting_location, appt_start::DATE AS appt_day, appt_start, appt_end, count(*) AS n
        FROM {VISITS} WHERE appt_start < appt_end AND appt_cancel IS NULL GROUP BY ALL
    ),
    instants AS (
        SELECT DISTINCT meeting_location, appt_day,
            unnest([appt_start, appt_day::TIMESTAMP]) AS instant
        FROM bookings
    ),
    levels AS (
        SELECT i.*, sum(n) AS people, sum(n) FILTER (appt_start = instant) AS starting
        FROM instants i JOIN bookings b
            ON b.meeting_location IS NOT DISTINCT FROM i.meeting_location
            AND appt_start <= instant AND instant < appt_end
        GROUP BY ALL
    )
    SELECT meeting_location, appt_day, sum(starting)::BIGINT AS starts, max(people)::BIGINT AS peak,
        first(instant ORDER BY people DESC, instant) AS peak_at
    FROM levels GROUP BY ALL
"""
