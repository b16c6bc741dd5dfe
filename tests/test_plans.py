"""Test every plan against its reference SQL on regular, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from gatebook.plans.catalog import all_plans
from tests.builders import EdgeCaseTables, write_tables
from tests.comparison import (
    assert_matches_sql,
    get_physical_plan,
    collect_rows,
    get_reference_sql,
)
from tests.scale import large_data_paths, written_plans

PLANS = all_plans()
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas"
)


@pytest.fixture(scope="module", params=["ordinary", "awkward", "empty"])
def kind(request):
    return request.param


@pytest.fixture(scope="module")
def data_dir(kind, data_root, tmp_path_factory):
    if kind == "ordinary":
        return str(data_root / "sf0.01")
    write_fn = EdgeCaseTables().write if kind == "awkward" else write_tables
    return str(write_fn(tmp_path_factory.mktemp(kind)))


@pytest.fixture(scope="module")
def runs(request, spark, kind, data_dir):
    """Return a completed future per selected plan. Plans run concurrently to use idle cores."""

    def run_plan(name):
        result = PLANS[name](spark, data_dir)
        return result, collect_rows(result)

    test_params = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    plan_names = [params["name"] for params in test_params if params["kind"] == kind]
    scale_context = large_data_paths(spark) if kind == "awkward" else nullcontext()
    with scale_context, written_plans() as captured_plans, ThreadPoolExecutor(
        max_workers=5
    ) as pool:
        futures = {name: pool.submit(run_plan, name) for name in plan_names}
    assert not list(filter(UNSCALABLE_OPERATOR_PATTERN.search, captured_plans))
    return futures


@pytest.mark.parametrize("name", PLANS)
def test_plan(runs, kind, data_dir, name):
    result, rows = runs[name].result()
    assert not UNSCALABLE_OPERATOR_PATTERN.search(get_physical_plan(result))
    if reference_sql := get_reference_sql(PLANS[name]):
        assert_matches_sql(result.dtypes, rows, reference_sql, data_dir)
    else:
        assert bool(rows) == (kind != "empty")
        assert all(value == value for row in rows for value in row), "found NaN"
