"""Test generic operators against brute force on small, skewed inputs with many partitions."""

import random
import statistics
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import asc, col, desc, expr, spark_partition_id

from gatebook.operators import rows as row_operators
from gatebook.operators.intervals import count_new_overlaps, sweep_intervals
from gatebook.operators.joins import join_null_safe, skew_join
from gatebook.operators.numbering import number_rows
from gatebook.operators.overlap import find_overlapping_sets
from gatebook.operators.quantiles import (
    add_cumulative_counts,
    median,
    percentile,
    value_counts,
)
from gatebook.operators.ranking import top_k_per_group
from gatebook.operators.rows import RowCountError, replicate_checked, union_by_position
from gatebook.operators.spellings import find_one_edit_edges
from gatebook.workspace import materialize
from tests.builders import make_df
from tests.comparison import (
    assert_same_rows,
    find_connected_components,
    grouped,
    get_physical_plan,
    collect_rows,
)

pytestmark = pytest.mark.usefixtures("as_at_scale")


@pytest.fixture
def chance():
    return random.Random(3)


@pytest.fixture
def skewed(chance):
    """Return ``(g, x)`` rows with unique ``x``, skewed toward two hot keys, one of them null."""
    groups = ["hot"] * 30 + [None] * 15 + [f"g{n}" for n in range(20)]
    return [(chance.choice(groups), x) for x in chance.sample(range(10_000), 900)]


def test_number_rows_is_consecutive_across_partitions(spark, skewed):
    df = make_df(spark, "g STRING, x INT", skewed).withColumn(
        "y", expr("nullif(x % 3, 0)")
    )
    expected = []
    for group, values in grouped(skewed).items():
        sorted_values = sorted(values, reverse=True)
        lead_values = [x % 3 or None for x in sorted_values[1:]] + [None]
        expected += [
            (group, x, i + 1, lead_values[i]) for i, x in enumerate(sorted_values)
        ]
    numbered_df = number_rows(df, [desc("x")], "n", ["g"], following={"next_y": "y"})
    assert_same_rows(numbered_df.drop("y"), expected)


def test_number_rows_without_groups(spark, skewed):
    numbered_df = number_rows(make_df(spark, "g STRING, x INT", skewed), ["x"], "n")
    assert_same_rows(
        numbered_df.select("n", "x"), enumerate(sorted(x for _, x in skewed), start=1)
    )


@pytest.mark.parametrize("threshold", ["1000", "2"])
def test_top_k_per_group_above_and_below_window_group_limit(
    spark, skewed, configure, threshold
):
    configure({"spark.sql.optimizer.windowGroupLimitThreshold": threshold})
    top_df = top_k_per_group(
        make_df(spark, "g STRING, x INT", skewed), ["g"], [asc("x")], 3
    )
    smallest = {group: sorted(values)[:3] for group, values in grouped(skewed).items()}
    assert_same_rows(
        top_df, [(g, x, i + 1) for g in smallest for i, x in enumerate(smallest[g])]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_skew_join_matches_unsalted_join(spark, skewed, how, null_safe):
    left_df = make_df(spark, "g STRING, x INT", skewed)
    right_rows = [("hot", 1), ("hot", 2), (None, 3), ("g1", 4), ("absent", 5)]
    right_df = make_df(spark, "g STRING, y INT", right_rows)
    expected_df = (
        join_null_safe(left_df, right_df, ["g"], how)
        if null_safe
        else left_df.join(right_df, "g", how)
    )
    assert_same_rows(
        skew_join(left_df, right_df, ["g"], how, null_safe=null_safe),
        collect_rows(expected_df),
    )


def test_salting_spreads_duplicate_rows_across_partitions(spark):
    duplicates_df = materialize(
        spark.range(0, 8000, numPartitions=8).selectExpr("1L AS id"), "copies"
    )
    joined_df = skew_join(duplicates_df, spark.range(5), ["id"])
    partition_sizes = Counter(
        pid for (pid,) in collect_rows(joined_df.select(spark_partition_id()))
    )
    assert sum(partition_sizes.values()) == 8000 and len(partition_sizes) >= 4
    assert "Broadcast" not in get_physical_plan(joined_df)


@pytest.mark.parametrize(("size", "broadcast"), [(10, True), (100_000, False)])
def test_skew_join_broadcasts_only_below_threshold(spark, configure, size, broadcast):
    configure({"spark.sql.autoBroadcastJoinThreshold": "50k"})
    joined_df = skew_join(
        spark.range(10**5), materialize(spark.range(size), "side"), ["id"]
    )
    assert ("Broadcast" in get_physical_plan(joined_df)) == broadcast


def test_percentiles_are_exact_across_buckets(spark, chance):
    def compute_quantiles(values):
        percentiles = (
            sorted(values)[(pct * len(values) - 1) // 100] for pct in (1, 37, 100)
        )
        return float(statistics.median(values)), *percentiles

    numbers = (chance.randint(-9, 9) * 1000 ** chance.randrange(5) for _ in range(400))
    rows = [(chance.choice(["a", None]), number) for number in numbers]
    rows += [("one", 5), ("two", 1), ("two", 4)]
    df = make_df(spark, "g STRING, x BIGINT", [*rows, ("no values", None)])
    counts_df = value_counts(df, ["g"], col("x"))
    result = (
        add_cumulative_counts(counts_df, ["g"])
        .groupBy("g")
        .agg(median(), *map(percentile, (1, 37, 100)))
    )
    assert_same_rows(
        result,
        [
            (group, *compute_quantiles(values))
            for group, values in grouped(rows).items()
        ],
    )


def test_sweep_counts_active_intervals_and_overlaps(spark, chance):
    def random_interval():
        start = datetime(2023, 3, 10) + timedelta(hours=6 * chance.randrange(30))
        return start, start + timedelta(hours=chance.choice([1, 6, 24, 60, 10**6]))

    intervals = {group: [random_interval() for _ in range(60)] for group in ("a", None)}
    rows = [(group, *interval) for group in intervals for interval in intervals[group]]
    sweep_df = sweep_intervals(
        make_df(spark, "g STRING, a TIMESTAMP_NTZ, b TIMESTAMP_NTZ", rows),
        ["g"],
        "a",
        "b",
    )
    sweep_rows = collect_rows(
        sweep_df.select("g", "instant", "in_force", count_new_overlaps())
    )
    overlaps = Counter()
    for group, instant, active_count, new_overlaps in sweep_rows:
        assert active_count == sum(a <= instant < b for a, b in intervals[group])
        overlaps[group] += new_overlaps
    for group in intervals:
        pairs = combinations(intervals[group], 2)
        assert overlaps[group] == sum(x[0] < y[1] and y[0] < x[1] for x, y in pairs)


@pytest.mark.parametrize(("min_shared", "small_set"), [(3, 6), (4, 32), (2, 0), (1, 3)])
def test_overlapping_sets_match_brute_force(spark, chance, min_shared, small_set):
    sets = {
        key: {
            int(chance.expovariate(0.12))
            for _ in range(chance.choice([1, 3, 4, 6, 12, 60]))
        }
        for key in [*(f"o{n:02d}" for n in range(70)), None]
    }
    df = make_df(
        spark,
        "name STRING, thing INT",
        [(k, item) for k in sets for item in sets[k]] * 2,
    )
    pairs_df = find_overlapping_sets(df, ["name"], ["thing"], min_shared, small_set)
    assert_same_rows(
        pairs_df.selectExpr("a.name AS a", "b.name AS b", "shared", "a_size", "b_size"),
        [
            (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
            for a, b in combinations(sets, 2)
            if len(sets[a] & sets[b]) >= min_shared
        ],
    )


@pytest.mark.parametrize("small_set", [0, 32])
def test_items_common_to_all_sets_do_not_explode_candidate_pairs(spark, small_set):
    """A self-join on the two items common to all sets would produce over a billion rows."""
    items_expr = "explode(array(-1, -2, id DIV 2))"
    df = spark.range(40_000).selectExpr("id", f"{items_expr} AS thing")
    assert find_overlapping_sets(df, ["id"], ["thing"], 3, small_set).count() == 20_000


def test_one_edit_edges_yield_same_components_as_brute_force(spark, chance):
    def is_within_one_edit(s, t):
        return any(
            s[:i] == t[:i]
            and (s[i + 1 :] in (t[i + 1 :], t[i:]) or s[i:] == t[i + 1 :])
            for i in range(len(s) + 1)
        )

    def random_word():
        prefix = chance.choice(["", "", "x" * 60])
        return prefix + "".join(chance.choices("ab𠮷é", k=chance.randint(1, 6)))

    words = list({(chance.choice(["p", None]), random_word()) for _ in range(400)})
    df = make_df(
        spark, "id BIGINT, g STRING, w STRING", [(n, *w) for n, w in enumerate(words)]
    )
    expected_edges = [
        (m, n)
        for (m, (g, s)), (n, (h, t)) in combinations(enumerate(words), 2)
        if g == h and is_within_one_edit(s, t)
    ]
    assert find_connected_components(
        collect_rows(find_one_edit_edges(df, "id", "w", ["g"]))
    ) == find_connected_components(expected_edges)


def test_union_by_position_uses_column_names_of_first_input(spark):
    first_df = make_df(spark, "a INT, b INT", [(1, 2)])
    second_df = make_df(spark, "b INT, a INT", [(1, 2)])
    union_df = union_by_position([first_df, second_df])
    assert union_df.columns == ["a", "b"] and collect_rows(union_df) == [(1, 2), (1, 2)]
    with pytest.raises(Exception, match="number of columns"):
        union_by_position([first_df, second_df.drop("a")])


def test_replicate_checked_validates_multiplier_and_row_count(spark, monkeypatch):
    assert replicate_checked(spark.range(4), 1).count() == 4
    with pytest.raises(ValueError):
        replicate_checked(spark.range(4), 0)
    monkeypatch.setattr(row_operators, "replicate", lambda df, _times: df)
    with pytest.raises(RowCountError):
        replicate_checked(spark.range(4), 2)
