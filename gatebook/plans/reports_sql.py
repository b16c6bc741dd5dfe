"""DuckDB SQL reference queries for the report plans."""

from gatebook.plans.shared_sql import (
    DURATION,
    LATENESS,
    VISITEE,
    VISITOR,
    VISITS,
    histogram,
    in_bin,
    raw_exports,
    summary,
    top_ten,
    with_parsed_times,
    wrapped_minutes_sql,
)

_COLUMNS = f"statistic, item, {VISITOR}, {VISITEE}, count"


def _ranking_sql(
    statistic: str, source: str, group_cols: str, lenient: bool = False
) -> str:
    return f"""
        SELECT '{statistic}' AS statistic,
            (row_number() OVER (ORDER BY count DESC, {group_cols}))::INT AS item, *
        FROM ({top_ten(source, group_cols, lenient)})
    """


def _suite_sql(
    source: str, lenient: bool = False, duration_bins: tuple = (0, 1200, 99)
) -> str:
    rankings = {
        "top_visitors": "first_name, last_name, middle_initial",
        "top_visitees": VISITEE,
        "top_pairs": f"{VISITOR}, {VISITEE}",
    }
    histograms = {
        "lateness": (
            wrapped_minutes_sql(LATENESS) if lenient else f"{LATENESS} / 60",
            -80,
            120,
            49,
        ),
        "duration": (
            wrapped_minutes_sql(DURATION) if lenient else f"{DURATION} / 60",
            *duration_bins,
        ),
        "party_size": ("total_people", 0, 200, 49),
    }
    queries = [
        _ranking_sql(name, source, cols, lenient) for name, cols in rankings.items()
    ] + [
        f"""SELECT '{name}_histogram' AS statistic, bin AS item, count
            FROM ({histogram(source, *spec, right=lenient)})"""
        for name, spec in histograms.items()
    ]
    return f"SELECT {_COLUMNS} FROM ({' UNION ALL BY NAME '.join(queries)})"


def _summary_stats_sql(statistic: str, expr: str) -> str:
    return f"""
        SELECT '{statistic}' AS statistic, unnest(['avg', 'max', 'min']) AS item,
            unnest([avg, max, min]) AS figure
        FROM ({summary("loaded", expr)})
    """


def _scaled_suite_sql(lenient: bool) -> str:
    """Build the report suite query for each scale factor.

    Replicating every record only multiplies the counts, so they are scaled directly.
    """
    return f"""
        WITH loaded AS MATERIALIZED {with_parsed_times(raw_exports(lenient), lenient)},
        counts AS (
            {_suite_sql("loaded", lenient)}
            UNION ALL BY NAME
            SELECT 'row_count' AS statistic, 0 AS item, count(*) AS count FROM loaded
        )
        SELECT * REPLACE (count * multiplier AS count)
        FROM (SELECT unnest([1, 2, 5, 10, 20]) AS multiplier, * FROM counts)
    """


REPORT_SUITE = f"WITH loaded AS MATERIALIZED {VISITS} {_suite_sql('loaded')}"

COMPLETE_KEY_REPORT = f"""
    WITH loaded AS MATERIALIZED {with_parsed_times(raw_exports(lenient=True), lenient=True)}
    {_suite_sql("loaded", lenient=True, duration_bins=(-80, 120, 49))}
"""

VISITOR_LOG_REPORT = f"""
    WITH loaded AS MATERIALIZED {with_parsed_times(raw_exports())},
    potus AS (FROM loaded WHERE visitee_last_name = 'POTUS'),
    counts AS ({_suite_sql("loaded")} UNION ALL BY NAME {_ranking_sql("top_visitors_of", "potus", VISITOR)})
    SELECT * REPLACE (item::VARCHAR AS item) FROM counts
    UNION ALL BY NAME {_summary_stats_sql("lateness_stats", LATENESS)}
    UNION ALL BY NAME {_summary_stats_sql("duration_stats", DURATION)}
    UNION ALL BY NAME {_summary_stats_sql("party_size_stats", "total_people")}
    UNION ALL BY NAME SELECT 'row_count' AS statistic, 'all' AS item, count(*) AS count FROM loaded
"""

SCALED_REPORT_SUITE = _scaled_suite_sql(lenient=False)

SCALED_COMPLETE_KEY_SUITE = _scaled_suite_sql(lenient=True)

RELEASE_DISTRIBUTION_DRIFT = f"""
    WITH loaded AS (SELECT *, file_name[:7] AS release_month FROM {with_parsed_times(raw_exports())}),
    measured AS (
        SELECT release_month AS month, unnest(['lateness', 'duration', 'party_size']) AS name,
            unnest([{LATENESS} / 60, {DURATION} / 60, total_people]) AS x
        FROM loaded
    ),
    bins AS (
        SELECT *, unnest(range(n)) AS bin
        FROM (VALUES ('lateness', -80, 120, 49), ('duration', 0, 1200, 99),
            ('party_size', 0, 200, 49)) ranges(measure, low, high, n)
    ),
    counted AS (
        SELECT release_month, measure, bin::INT AS bin,
            low + bin * (high - low) / n AS lo, low + (bin + 1) * (high - low) / n AS hi,
            count(*) FILTER (month = release_month) AS count,
            count(*) FILTER (month < release_month) AS earlier_count
        FROM (SELECT DISTINCT release_month FROM loaded), (
            FROM bins LEFT JOIN measured ON name = measure AND {in_bin("x", "low", "high", "n")}
        )
        GROUP BY ALL
    ),
    gaps AS (
        SELECT *, abs(count / nullif(sum(count) OVER whole, 0)
            - earlier_count / nullif(sum(earlier_count) OVER whole, 0)) AS gap
        FROM counted WINDOW whole AS (PARTITION BY release_month, measure)
    )
    SELECT * EXCLUDE (gap), sum(gap) OVER (PARTITION BY release_month, measure) / 2 AS distance
    FROM gaps
"""
