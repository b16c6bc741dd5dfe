"""Tests that compare sketch-based approximations with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from gatebook.analyses.sketches import (
    find_frequent_visitees,
    build_monthly_visitor_sketches,
    estimate_distinct_visitors,
    estimate_visitors_per_visitee,
)
from gatebook.plans import sketches
from gatebook.plans.shared_sql import APPT_MONTH, LATENESS, VISITEE, VISITOR, VISITS
from gatebook.schema import RAW_RECORD_SCHEMA
from gatebook.sources.tables import visits
from tests.builders import make_df
from tests.comparison import connect_duckdb, collect_rows


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def exact(data_dir):
    return lambda query: connect_duckdb(data_dir).sql(query).fetchall()


@pytest.fixture(scope="module")
def visitors_by_month(exact):
    return exact(f"""
        SELECT {APPT_MONTH} AS month, list(to_json([{VISITOR}])) FROM {VISITS}
        WHERE last_name IS NOT NULL AND month IS NOT NULL GROUP BY ALL ORDER BY month
    """)


def about(exact_count):
    return pytest.approx(exact_count, rel=0.03, abs=1)


def test_visitors_per_visitee(spark, data_dir, exact):
    exact_rows = exact(f"""
        SELECT {VISITEE}, count(*), count(DISTINCT [{VISITOR}]) FROM visit_log
        WHERE last_name IS NOT NULL AND visitee_last_name IS NOT NULL GROUP BY ALL
    """)
    approx_rows = collect_rows(sketches.approx_visitors_per_visitee(spark, data_dir))
    assert {row[:3]: row[3] for row in approx_rows} == {
        row[:3]: about(row[3]) for row in exact_rows
    }


def test_same_value_in_different_name_columns_counts_as_distinct_visitors(spark):
    names = [{"first_name": "A"}, {"middle_initial": "A"}, {"first_name": ""}, {}]
    rows = [
        {"last_name": "LEE", "visitee_last_name": "STONE", **name} for name in names
    ]
    assert (
        estimate_visitors_per_visitee(make_df(spark, RAW_RECORD_SCHEMA, rows))
        .first()
        .visitors
        == 4
    )


def test_cumulative_visitors(spark, data_dir, visitors_by_month):
    seen, expected = set(), []
    for month, visitors in visitors_by_month:
        seen.update(visitors)
        expected.append(
            (month, len(visitors), about(len(set(visitors))), about(len(seen)))
        )
    assert (
        sorted(collect_rows(sketches.approx_cumulative_visitors(spark, data_dir)))
        == expected
    )


def test_distinct_visitors_over_month_range(spark, data_dir, visitors_by_month):
    sketches_df = build_monthly_visitor_sketches(visits(spark, data_dir)).filter(
        "month(appt_month) IN (9, 10)"
    )
    exact_visitors = {
        v
        for month, visitors in visitors_by_month
        if month.month in (9, 10)
        for v in visitors
    }
    assert estimate_distinct_visitors(sketches_df).first().visitors == about(
        len(exact_visitors)
    )


def test_lateness_quantiles_are_within_rank_error_bound(spark, data_dir, exact):
    sorted_lateness_by_location = dict(exact(f"""
            SELECT meeting_location, list_sort(list({LATENESS} / 60)) FROM {VISITS}
            WHERE {LATENESS} IS NOT NULL GROUP BY ALL
        """))
    approx_rows = collect_rows(sketches.approx_lateness_quantiles(spark, data_dir))
    assert len(approx_rows) == 6 * len(sorted_lateness_by_location)
    for location, pct, arrivals, minutes in approx_rows:
        values = sorted_lateness_by_location[location]
        tolerance = 0.001 * arrivals + 1
        min_rank = bisect_left(values, minutes) + 1
        max_rank = bisect_right(values, minutes)
        assert arrivals == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= pct * arrivals / 100 <= max_rank + tolerance


def test_frequent_visitees(spark, data_dir, exact):
    exact_rows = exact(
        f"SELECT {VISITEE}, count(last_name) FROM visit_log GROUP BY ALL"
    )
    exact_counts = {row[:2]: row[2] for row in exact_rows}
    total = sum(exact_counts.values())
    result_df = sketches.approx_frequent_visitees(spark, data_dir)
    estimates = {row[:2]: row[2:] for row in collect_rows(result_df)}
    assert {
        visitee for visitee, count in exact_counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    for visitee, (estimate, total_rows) in estimates.items():
        assert total_rows == total and exact_counts[visitee] >= 0.004 * total
        assert abs(estimate - exact_counts[visitee]) <= 0.0005 * total


def test_frequent_visitees_when_cardinality_exceeds_sketch_capacity(spark):
    visitee_expr = (
        "string(CASE WHEN id % 200 = 0 THEN -1 WHEN id % 300 = 1 THEN -2 ELSE id END)"
    )
    log_df = spark.range(600_000).selectExpr(
        "'LEE' AS last_name",
        "string(NULL) AS visitee_first_name",
        f"{visitee_expr} AS visitee_last_name",
    )
    assert collect_rows(find_frequent_visitees(log_df)) == [
        (None, "-1", pytest.approx(3000, abs=300), 600_000)
    ]
