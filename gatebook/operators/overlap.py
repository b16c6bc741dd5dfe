"""Exact set similarity join: find all pairs of sets that share at least ``t`` items.

A naive self-join on items would pair up all sets that contain a frequent item. Prefix filtering
avoids this: with items sorted by ascending frequency, the first ``j`` common items of two matching
sets come before the last ``t - j`` items of either (Wang, Li and Feng, SIGMOD 2012). Candidate
pairs are generated in two ways:

* Small sets are joined to each other on item pairs, so one shared frequent item is not a match.
* Sets for which that would add more rows than it saves are joined to all others on single items.

In both cases a set's suffix, its most frequent items, is excluded from the join. Suffix items are
looked up afterwards, and only for candidate pairs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
)

from gatebook.operators.joins import (
    HotKeys,
    fits_broadcast,
    find_frequent_keys,
    skew_join,
    explode_pair_tiles,
)
from gatebook.operators.ranking import top_k_per_group
from gatebook.session import get_shuffle_partitions
from gatebook.workspace import materialize

SMALL_SET_SIZE = 32
# A self-join is quadratic in a key's row count, so its blocks are much smaller than salt buckets.
SELF_JOIN_LANE = 250


def find_overlapping_sets(
    df: DataFrame,
    owner_cols: Sequence[str],
    item_cols: Sequence[str],
    min_shared: int,
    small_set_size: int = SMALL_SET_SIZE,
) -> DataFrame:
    """Return ``(a, b, shared, a_size, b_size)`` for owners sharing at least ``min_shared`` items.

    An owner's set is the distinct ``item_cols`` values in its rows. ``a`` and ``b`` are structs of
    ``owner_cols``, with ``a`` sorting first (nulls last). ``small_set_size`` is the maximum size of
    a set joined on item pairs; it does not affect the result.
    """
    if min_shared < 1:
        raise ValueError(f"min_shared must be at least 1, got {min_shared}")
    items_df = materialize(df.select(*owner_cols, *item_cols).distinct(), "held")
    owners_df, items_df = find_frequent_keys(
        items_df, owner_cols, "owner", "size", at_least=min_shared
    )
    items_df = materialize(items_df.drop(*owner_cols), "held")
    _, items_df = find_frequent_keys(items_df, item_cols, "item", "popularity")
    items_df = materialize(items_df.drop(*item_cols), "held")

    hot_owners = HotKeys(owners_df, ["owner"], weight="size")
    enriched_df = skew_join(
        items_df, _most_frequent_items(items_df, min_shared), ["owner"], hot=hot_owners
    )
    use_item_pairs = f"{min_shared} > 1 AND size <= least({small_set_size}, 2 * array_min(popular).popularity)"
    enriched_df = materialize(
        enriched_df.withColumn("by_two", expr(use_item_pairs)), "profiled"
    )
    candidates_df = _candidates_by_item(enriched_df, min_shared)
    if min_shared > 1:
        candidates_df = candidates_df.unionByName(
            _candidates_by_item_pair(enriched_df, min_shared)
        )
    pairs_df = _add_suffix_overlap(candidates_df, items_df).filter(
        col("shared") >= min_shared
    )
    return _attach_owner_names(materialize(pairs_df, "pairs"), owners_df, owner_cols)


def _most_frequent_items(items_df: DataFrame, k: int) -> DataFrame:
    """Return ``(owner, popular)``: the ``k`` most frequent items of owners with at least ``k``."""
    top_df = top_k_per_group(items_df, ["owner"], [desc("popularity"), desc("item")], k)
    sorted_items = sort_array(collect_list(struct("popularity", "item")), asc=False)
    return (
        top_df.groupBy("owner")
        .agg(sorted_items.alias("popular"))
        .filter(size("popular") == k)
    )


def _prefix_items(enriched_df: DataFrame, suffix_length: int) -> DataFrame:
    """Return each set's prefix items, up to the cutoff ``cut``, with the suffix in ``withheld``."""
    cutoff = f"popular[{suffix_length}]"
    suffix = f"slice(popular.item, 1, {suffix_length})"
    return enriched_df.filter(f"struct(popularity, item) <= {cutoff}").selectExpr(
        "owner",
        "item",
        "by_two",
        f"struct({cutoff} AS cut, owner, {suffix} AS withheld) AS offer",
    )


def _candidates_by_item(enriched_df: DataFrame, min_shared: int) -> DataFrame:
    prefix_df = _prefix_items(enriched_df, min_shared - 1).selectExpr(
        "item", "offer", "NOT by_two AS seeks"
    )
    return _count_prefix_matches(prefix_df, ["item"]).withColumnRenamed("count", "seen")


def _candidates_by_item_pair(enriched_df: DataFrame, min_shared: int) -> DataFrame:
    prefix_df = _prefix_items(enriched_df.filter("by_two"), min_shared - 2)
    item_pairs_df = (
        prefix_df.join(prefix_df.selectExpr("owner", "item AS second"), "owner")
        .filter("item < second")
        .selectExpr("item", "second", "offer", "true AS seeks")
    )
    matches_df = _count_prefix_matches(
        materialize(item_pairs_df, "offers"), ["item", "second"]
    )
    # Sets that share s prefix items match on s * (s - 1) / 2 item pairs; solve for s.
    return matches_df.selectExpr(
        "* EXCEPT (count)", "bigint(sqrt(2 * count)) + 1 AS seen"
    )


def _count_prefix_matches(prefix_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the matching keys of each pair of sets in which at least one is a probe (``seeks``).

    Returns ``(owner, other, withheld, count)``, where ``owner`` is the set with the earlier cutoff.
    The join finds every common item up to that cutoff, so only this set's suffix (``withheld``) can
    add to the overlap.
    """
    probe_df, build_df = tile_join_sides(prefix_df, keys)
    if fits_broadcast(build_df):
        # A small table is read by few tasks, but its self-join can still produce many rows.
        probe_df = probe_df.repartition(
            get_shuffle_partitions(prefix_df.sparkSession), "offer.owner"
        )
    return (
        probe_df.join(build_df, [*keys, "tile"])
        .filter("NOT both_seek OR offer.owner < partner.owner")
        .selectExpr(
            "least(offer, partner) AS early", "greatest(offer, partner).owner AS other"
        )
        .groupBy("early.owner", "other", "early.withheld")
        .count()
    )


def tile_join_sides(
    prefix_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the probe and build sides for each probed key, split into tiles of bounded size.

    A row is replicated only to join a whole additional block, so replication is small relative to
    the join output.
    """
    key_counts_df = prefix_df.groupBy(*keys).agg(
        count_if("seeks").alias("seeking"), count("*").alias("n")
    )
    probed_keys_df = materialize(
        key_counts_df.filter("seeking > 0 AND n > 1"), "sought"
    )
    hot_keys = HotKeys(probed_keys_df, keys, weight="n")
    prefix_df = skew_join(
        prefix_df, probed_keys_df, keys, hot=hot_keys, spread_by="offer.owner"
    )
    prefix_df = materialize(prefix_df, "offers")

    def explode_tiles(is_probe: bool) -> Column:
        block_counts = (ceil(col(name) / SELF_JOIN_LANE) for name in ("seeking", "n"))
        return explode_pair_tiles(
            keys, "offer.owner", lit(is_probe), *block_counts
        ).alias("tile")

    build_set = col("offer").alias("partner")
    both_probe = col("seeks").alias("both_seek")
    return (
        prefix_df.filter("seeks").select(*keys, explode_tiles(True), "offer"),
        prefix_df.select(*keys, explode_tiles(False), build_set, both_probe),
    )


def _add_suffix_overlap(candidates_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return ``(owner, other, shared)``: the prefix overlap (``seen``) plus shared suffix items."""
    suffix_df = candidates_df.selectExpr(
        "owner", "other", "seen", "explode_outer(withheld) AS item"
    )
    lookup_df = items_df.selectExpr("owner AS other", "item", "true AS found")
    return (
        skew_join(
            materialize(suffix_df, "candidates"), lookup_df, ["other", "item"], "left"
        )
        .groupBy("owner", "other")
        .agg((F.max("seen") + count("found")).alias("shared"))
    )


def _attach_owner_names(
    pairs_df: DataFrame, owners_df: DataFrame, owner_cols: Sequence[str]
) -> DataFrame:
    nulls_last = ", ".join(f"isnull({name}), {name}" for name in owner_cols)
    lookup_df = owners_df.selectExpr(
        "owner",
        f"struct(struct({nulls_last}), struct({', '.join(owner_cols)}) AS names, size)",
    )
    hot_keys = HotKeys(
        pairs_df.select(explode(array("owner", "other")).alias("end")), ["end"]
    )
    for id_col, side in (("owner", "x"), ("other", "y")):
        pairs_df = skew_join(
            pairs_df, lookup_df.toDF(id_col, side), [id_col], hot=hot_keys
        )
    return pairs_df.selectExpr(
        "least(x, y) AS x", "greatest(x, y) AS y", "shared"
    ).selectExpr(
        "x.names AS a", "y.names AS b", "shared", "x.size AS a_size", "y.size AS b_size"
    )
