"""DuckDB SQL equivalents of the extract plans."""

from gatebook.plans.distributions_sql import USUAL_RANGES
from gatebook.plans.shared_sql import (
    DURATION,
    LATENESS,
    NULL_TOKENS_SQL,
    VISITEE,
    VISITOR,
    VISITS,
    histogram,
    loose,
    summary,
    top_ten,
    with_parsed_times,
    wrapped_minutes_sql,
)
from gatebook.schema import TIME_COLUMNS, UPPER_HEADERS

_CALLER = "caller_first_name, caller_last_name"


def _histograms_sql(right: bool) -> str:
    histogram_specs = {
        "lateness": (f"{LATENESS} / 60", -80, 120, 49),
        "duration": (f"{DURATION} / 60", 0, 1200, 99),
        "party_size": ("total_people", 0, 200, 49),
    }
    return " UNION ALL ".join(
        f"SELECT '{name}' AS measure, * FROM ({histogram(VISITS, *spec, right=right)})"
        for name, spec in histogram_specs.items()
    )


ROW_COUNT = "SELECT count(*) AS row_count FROM visit_log"

REPORT_COLUMNS = f"""
    SELECT {VISITOR}, {VISITEE}, toa, appt_start, appt_end, total_people FROM {VISITS}
"""

REPORT_COLUMN_FILL = (
    f"SELECT count(COLUMNS(*)), count(*) AS row_count FROM ({REPORT_COLUMNS})"
)

VISIT_OUTCOMES = f"""
    SELECT *,
        CASE WHEN toa NOT NULL THEN 'arrived' WHEN appt_cancel NOT NULL THEN 'cancelled'
            ELSE 'no_show' END AS outcome
    FROM {VISITS}
"""

LOG_WITHOUT_NAMES = (
    f"SELECT * EXCLUDE ({VISITOR}, {_CALLER}, badge_number) FROM visit_log"
)

LOG_UNDER_CSV_HEADERS = "SELECT {} FROM visit_log".format(
    ", ".join(f'{name} AS "{header}"' for name, header in UPPER_HEADERS.items())
)

ARRIVED_VISITS = f"SELECT * FROM {VISITS} WHERE toa IS NOT NULL"

BOOKINGS_OF_VISITEE = "SELECT * FROM visit_log WHERE visitee_last_name = 'POTUS'"

VISITEE_COUNTS = (
    f"SELECT {VISITEE}, count(last_name) AS count FROM visit_log GROUP BY ALL"
)

VISITEE_COUNTS_COMPLETE = f"""
    SELECT {VISITEE}, count(*) AS count FROM visit_log
    WHERE visitee_first_name NOT IN {NULL_TOKENS_SQL} AND visitee_last_name NOT IN {NULL_TOKENS_SQL} GROUP BY ALL
"""

TOP_CALLERS = top_ten("visit_log", _CALLER)

MEASURE_STATS = f"""
    SELECT 'lateness' AS measure, * FROM ({summary(VISITS, LATENESS)})
    UNION ALL SELECT 'duration', * FROM ({summary(VISITS, DURATION)})
    UNION ALL SELECT 'party_size', * FROM ({summary(VISITS, "total_people")})
"""

MEASURE_HISTOGRAMS = _histograms_sql(right=False)

MEASURE_HISTOGRAMS_RIGHT = _histograms_sql(right=True)

AUTO_RANGE_EDGES = f"""
    SELECT measure, position::INT AS position, a + position * (b - a) / 49 AS edge
    FROM (SELECT *, unnest(range(50)) AS position FROM {USUAL_RANGES})
"""

TIMES_IN_EPOCH_SECONDS = f"""
    SELECT uin, last_name, {", ".join(f"epoch({c})::BIGINT AS {c}" for c in TIME_COLUMNS)}
    FROM {VISITS}
"""

LOOSE_ARRIVAL_TIMES = f"""
    SELECT uin, toa AS toa_text, {loose("toa")} AS toa_loose FROM visit_log WHERE toa IS NOT NULL
"""

WRAPPED_MINUTES = f"""
    SELECT uin, last_name,
        {wrapped_minutes_sql(LATENESS)} AS lateness_wrapped, {wrapped_minutes_sql(DURATION)} AS duration_wrapped
    FROM {with_parsed_times("visit_log", lenient=True)}
"""
