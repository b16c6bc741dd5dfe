"""Test the physical plan properties that the queries rely on to scale."""

import re

import pytest

from gatebook import LENIENT, STANDARD
from gatebook.plans.catalog import all_plans
from gatebook.schema import VISITOR
from gatebook.sources.exports import load_typed_exports
from gatebook.sources.tables import visit_log
from tests.comparison import get_physical_plan


@pytest.fixture
def executed(spark, data_root):
    def get_executed_plan(name):
        result = all_plans()[name](spark, str(data_root / "sf0.001"))
        result.collect()
        return get_physical_plan(result)

    return get_executed_plan


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", s))
        for s in re.findall(r"ReadSchema: struct<(.*?)>", plan)
    ]


def test_ranking_pushes_down_filter_and_shuffles_only_partial_counts(executed):
    plan = executed("top_visitors_of")
    assert "EqualTo(visitee_last_name,POTUS)" in plan
    assert get_scanned_columns(plan) == [{*VISITOR, "visitee_last_name"}]
    assert "TakeOrderedAndProject" in plan and "partial_count" in plan
    assert plan.count("Exchange") == 1


def test_histogram_prunes_scan_to_two_columns(executed):
    assert get_scanned_columns(executed("lateness_histogram")) == [
        {"toa", "appt_start"}
    ]


@pytest.mark.parametrize(
    ("name", "times"),
    [("report_suite", 3), ("visits_of_visitee", 2), ("arrivals_by_weekday_hour", 1)],
)
def test_each_timestamp_column_is_parsed_once(executed, name, times):
    assert executed(name).count("regexp_replace") == times


@pytest.mark.parametrize(
    ("name", "times"),
    [
        ("arrived_visits", 6),
        ("lateness_stats", 2),
        ("lateness_histogram", 2),
        ("arrivals_by_weekday_hour", 1),
    ],
)
def test_arrival_filter_is_pushed_down_to_scan(executed, name, times):
    plan = executed(name)
    assert "IsNotNull(toa)" in plan and plan.count("regexp_replace") == times


@pytest.mark.parametrize("name", ["top_visitors_per_visitee", "report_suite"])
def test_grouped_rankings_scan_once_and_limit_before_shuffle(executed, name):
    plan = executed(name)
    assert len(get_scanned_columns(plan)) == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "measure_percentiles",
        "histogram_auto_range",
        "lateness_by_visitee",
        "peak_booked_occupancy",
    ],
)
def test_two_level_aggregations_scan_log_once(executed, name):
    assert len(get_scanned_columns(executed(name))) == 1


@pytest.mark.parametrize("convention", [STANDARD, LENIENT])
def test_loader_codegen_stays_below_jit_method_size_limit(spark, tmp_path, convention):
    generated_code = get_physical_plan(
        load_typed_exports(spark, str(tmp_path), convention), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


def test_preview_returns_subset_of_visit_log(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    preview_df = all_plans()["preview_rows"](spark, data_dir)
    assert preview_df.count() == 20
    assert preview_df.exceptAll(visit_log(spark, data_dir)).collect() == []
