import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from gatebook.functions.bins import EdgeBins, EqualWidthBins
from gatebook.operators.histogram import histogram, summary
from tests.builders import make_df
from tests.comparison import assert_same_rows

VALUES = [quarters / 4 for quarters in range(-400, 5000)] + [math.inf, -math.inf]
RANGES = [(-80, 120, 49), (0, 1200, 99), (0, 200, 49), (2, 3, 1)]
UNEVEN_EDGES = (0, 1, 6, 24, 72.5)


@pytest.fixture(scope="module")
def numbers(spark):
    return make_df(spark, "x DOUBLE", [(value,) for value in [*VALUES, math.nan, None]])


def build_expected_rows(edges, closed):
    if closed == "left":
        counts = np.histogram(VALUES, edges)[0]
    else:
        counts = pd.cut(VALUES, edges).value_counts()
    return [
        (i, float(edges[i]), float(edges[i + 1]), int(count))
        for i, count in enumerate(counts)
    ]


@pytest.mark.parametrize("closed", ["left", "right"])
@pytest.mark.parametrize(("lo", "hi", "count"), RANGES)
def test_equal_width_bins_match_numpy_and_pandas(numbers, lo, hi, count, closed):
    result = histogram(numbers, col("x"), EqualWidthBins(lo, hi, count, closed))
    assert_same_rows(
        result, build_expected_rows(np.linspace(lo, hi, count + 1), closed)
    )


@pytest.mark.parametrize("closed", ["left", "right"])
def test_edge_bins_match_numpy_and_pandas(numbers, closed):
    result = histogram(numbers, col("x"), EdgeBins(UNEVEN_EDGES, closed))
    assert_same_rows(result, build_expected_rows(UNEVEN_EDGES, closed))


def test_group_without_in_range_values_has_zero_count_bins(spark):
    df = make_df(spark, "g STRING, x INT", [("a", 1), ("a", 1), (None, 9)])
    assert_same_rows(
        histogram(df, col("x"), EqualWidthBins(0, 2, 2), by=["g"]).drop("lo", "hi"),
        [("a", 0, 0), ("a", 1, 2), (None, 0, 0), (None, 1, 0)],
    )


def test_summary_of_all_null_column_returns_one_null_row(spark):
    assert_same_rows(
        summary(make_df(spark, "x INT", [(None,)]), col("x")), [(None, None, None)]
    )


@pytest.mark.parametrize(
    ("kind", "arguments"),
    [
        (EqualWidthBins, (0, 1, 0)),
        (EqualWidthBins, (2, 1, 3)),
        (EqualWidthBins, (0, 1, 3, "both")),
        (EdgeBins, ((1,),)),
        (EdgeBins, ((1, 1, 2),)),
    ],
)
def test_invalid_bins_raise_value_error(kind, arguments):
    with pytest.raises(ValueError):
        kind(*arguments)
