"""DuckDB SQL equivalents of the row-level plans."""

from gatebook.plans.shared_sql import (
    DURATION,
    LATENESS,
    RECORD,
    RECORD_KEY,
    VISITOR,
    VISITS,
    wrapped_minutes_sql,
)

REPLICATE_ROWS = " UNION ALL ".join(["SELECT * FROM visit_log"] * 5)

UNION_BY_POSITION = f"""
    SELECT 'log' AS origin, {RECORD} FROM {VISITS}
    UNION ALL SELECT 'feed', {RECORD} FROM visit_feed
"""

VISITS_OF_VISITEE = f"""
    SELECT {VISITOR}, uin, meeting_location, appt_start, toa
    FROM {VISITS} WHERE visitee_last_name = 'POTUS' AND toa IS NOT NULL
"""

TIME_DELTA = f"""
    SELECT uin, last_name, epoch(appt_start)::BIGINT AS start_epoch,
        {LATENESS}::BIGINT AS lateness_seconds, {LATENESS} / 60 AS lateness_minutes,
        {wrapped_minutes_sql(LATENESS)} AS lateness_wrapped,
        {DURATION}::BIGINT AS duration_seconds, {DURATION} / 60 AS duration_minutes,
        {wrapped_minutes_sql(DURATION)} AS duration_wrapped
    FROM {VISITS}
"""

LATEST_VISIT_RECORDS = f"""
    SELECT {RECORD_KEY}, last_entry, toa, appt_start, appt_end, total_people,
        count(*) OVER (PARTITION BY {RECORD_KEY}) AS row_count
    FROM {VISITS} WHERE uin IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {RECORD_KEY}
        ORDER BY last_entry DESC, toa DESC, appt_start DESC, appt_end DESC, total_people DESC
    )
"""

APPOINTMENT_ROSTER = f"""
    SELECT uin, count(*) AS row_count,
        count(DISTINCT [{VISITOR}]) FILTER (last_name IS NOT NULL) AS listed,
        count(DISTINCT [{VISITOR}]) FILTER (last_name IS NOT NULL AND toa IS NOT NULL) AS arrived,
        max(total_people) AS declared, declared - listed AS unlisted,
        min(appt_start) AS appt_start, min(toa) AS first_arrival, max(toa) AS last_arrival,
        count(appt_cancel) = count(*) AS cancelled
    FROM {VISITS} WHERE uin IS NOT NULL GROUP BY uin
"""
