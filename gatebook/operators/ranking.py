"""Grouped counts and top-k rankings.

Counts are partially aggregated before the shuffle, so a heavily skewed key costs only one shuffled
row per task. Ties are always broken by key, which makes every ranking deterministic.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, expr

from gatebook.operators.numbering import number_rows

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def count_non_null(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the non-null ``value_col`` values per group as ``count``. Null keys form groups too."""
    return df.groupBy(*keys).agg(count(value_col).alias("count"))


def count_complete_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows per group as ``count``, excluding groups with a null in any key."""
    return df.dropna(subset=list(keys)).groupBy(*keys).count()


def aggregate_grouping_sets(
    df: DataFrame,
    grouping_sets: Mapping[str, Sequence[str]],
    label_col: str,
    *agg_exprs: Column,
) -> DataFrame:
    """Aggregate over several named grouping sets with a single scan and shuffle.

    ``label_col`` identifies a row's grouping set, and ``complete`` indicates whether all of that
    set's keys are non-null. Keys outside the set are always null.
    """
    keys = list(
        dict.fromkeys(key for set_keys in grouping_sets.values() for key in set_keys)
    )
    label_cases, complete_cases = [], []
    for label, set_keys in grouping_sets.items():
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in set_keys
        )
        all_non_null = " AND ".join(f"`{key}` IS NOT NULL" for key in set_keys)
        label_cases.append(f"WHEN {grouping_id} THEN '{label}'")
        complete_cases.append(f"WHEN {grouping_id} THEN {all_non_null}")
    return df.groupingSets(list(grouping_sets.values()), *keys).agg(
        expr(f"CASE grouping_id() {' '.join(label_cases)} END").alias(label_col),
        expr(f"CASE grouping_id() {' '.join(complete_cases)} END").alias("complete"),
        *agg_exprs,
    )


def rank_order(keys: Sequence[str | Column]) -> list[Column]:
    """Return the sort order: ``count`` descending, then the keys ascending with nulls last."""
    return [desc("count"), *(asc_nulls_last(key) for key in keys)]


def top_k(counts_df: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` groups in rank order, using a per-task heap instead of a full sort."""
    return counts_df.orderBy(*rank_order(keys)).limit(k)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their rank in ``place``.

    Spark plans a filtered ``row_number`` as a window group limit on both sides of the shuffle, so
    each task emits at most ``k`` rows per group regardless of group size. If ``k`` exceeds the
    session's threshold for that optimization, this falls back to ``number_rows``.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    if k <= int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order)
        )
        return df.withColumn("place", row_number).filter(col("place") <= k)
    ranked_df = number_rows(df, order, "place", group_cols).filter(col("place") <= k)
    return ranked_df.withColumn("place", col("place").cast("int"))
