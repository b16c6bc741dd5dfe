"""Null-safe joins and salted joins for skewed keys."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cached_property
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from gatebook.session import get_shuffle_partitions
from gatebook.workspace import materialize

# Salting a key with fewer rows would cost more than it saves.
ROWS_PER_LANE = 2_000
# Salt buckets are hash-partitioned, so each partition needs several to balance the load.
_SALTS_PER_PARTITION = 4


class HotKeys:
    """Lazily detects the keys of a table that have more rows than fit in one salt bucket.

    A bucket holds a quarter of the average shuffle partition's rows, and at least
    ``ROWS_PER_LANE``. So there are never more than four hot keys per partition, and all are salted.
    If the input is already aggregated by key, ``weight`` names its row count column.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], weight: str | None = None
    ) -> None:
        self._rows = rows
        self._keys = keys
        self._weight = weight

    @cached_property
    def by_lanes(self) -> dict[int, list[int]]:
        """Hot key hashes grouped by salt count, a power of two sized to the key's row count."""
        row_count = F.sum(self._weight or lit(1)).alias("size")
        max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(
            self._rows.sparkSession
        )
        counts_df = self._rows.groupBy(xxhash64(*self._keys).alias("hash")).agg(
            row_count
        )
        top_keys = (
            counts_df.filter(col("size") > ROWS_PER_LANE)
            .orderBy(desc("size"))
            .take(max_salts)
        )
        hashes = defaultdict(list)
        if top_keys:
            bucket_size = max(
                ROWS_PER_LANE, self._rows.agg(row_count).first().size / max_salts
            )
            for key in top_keys:
                if key.size > bucket_size:
                    hashes[
                        min(2 ** ceil(log2(key.size / bucket_size)), max_salts)
                    ].append(key.hash)
        return dict(hashes)

    def lanes(self, keys: Sequence[str]) -> Column:
        """Return the salt count for ``keys``, whose types must match the counted key columns."""
        return salt_count_for_key(keys, self.by_lanes)


class NoHotKeys(HotKeys):
    """Skips hot key detection for a table whose keys are known to be unique."""

    def __init__(self) -> None:
        self.by_lanes = {}


def hot_keys_from_counts(
    counts_df: DataFrame, keys: Sequence[str], weight: str, total_rows: int
) -> HotKeys:
    """Find the hot keys from stored per-key counts, filtering out the other keys at the scan."""
    max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(counts_df.sparkSession)
    bucket_size = max(ROWS_PER_LANE, total_rows // max_salts)
    return HotKeys(counts_df.filter(col(weight) > bucket_size), keys, weight)


def salt_count_for_key(
    keys: Sequence[str], hashes_by_salt_count: Mapping[int, Sequence[int]]
) -> Column:
    """Return a key's salt count, built as one SQL string since ``isin`` calls the JVM per hash."""
    key_hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in keys)})"
    cases = " ".join(
        f"WHEN {key_hash_sql} IN ({', '.join(f'{value}L' for value in hashes)}) THEN {salt_count}"
        for salt_count, hashes in hashes_by_salt_count.items()
    )
    return expr(f"CASE {cases} ELSE 1 END" if cases else "1")


def explode_pair_tiles(
    group_cols: Sequence[str],
    member_col: str,
    is_probe: Column,
    probe_blocks: Column,
    build_blocks: Column,
) -> Column:
    """Explode a row into the IDs of its tiles, to distribute a pairwise join within a group.

    A group's probe rows are hashed into ``probe_blocks`` blocks and its build rows into
    ``build_blocks`` blocks. A tile pairs one block from each side, so every probe-build pair falls
    in exactly one tile. Each side is replicated once per block of the other, so there is no
    replication if the other side is small.
    """
    own_block = pmod(
        xxhash64(member_col), when(is_probe, probe_blocks).otherwise(build_blocks)
    )
    other_blocks = sequence(
        lit(0).cast("long"), when(is_probe, build_blocks).otherwise(probe_blocks) - 1
    )

    def get_tile_id(other_block: Column) -> Column:
        probe_tile = xxhash64(*group_cols, own_block, other_block)
        build_tile = xxhash64(*group_cols, other_block, own_block)
        return when(is_probe, probe_tile).otherwise(build_tile)

    return explode(transform(other_blocks, get_tile_id))


def join_null_safe(
    rows: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on same-named keys, with null-safe equality."""
    aliases = {key: f"_other_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def skew_join(
    rows: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    hot: HotKeys | None = None,
    spread_by: str | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join without sending a hot key of ``rows`` to one task.

    If ``right_df`` is below the session's broadcast threshold, it is broadcast. Otherwise, hot keys
    are salted and their matching rows in ``right_df`` are replicated for each salt. Adaptive query
    execution is not enough here: it splits a skewed partition only when neither side of the join
    comes directly from an aggregation.

    Args:
        hot: Hot keys to reuse across joins or to derive from a smaller table. By default they are
            detected in ``rows``, which takes an extra scan of its key columns.
        spread_by: The column to derive the salt from, which should vary within a key. By default
            the salt hashes the whole row and its input partition ID, which also spreads duplicate
            rows. Either way, a retried task assigns every row the same salt.
    """
    hot = hot or HotKeys(rows, keys)
    if fits_broadcast(right_df):
        right_df = broadcast(right_df)
    elif hot.by_lanes:
        salt_count = hot.lanes(keys)
        salt_hash = (
            F.hash(spread_by) if spread_by else F.hash("*", spark_partition_id())
        )
        rows = rows.withColumn(
            "_lane", when(salt_count > 1, pmod(salt_hash, salt_count)).otherwise(0)
        )
        right_df = right_df.withColumn(
            "_lane", explode(sequence(lit(0), salt_count - 1))
        )
        keys = [*keys, "_lane"]
    if null_safe:
        return join_null_safe(rows, right_df, keys, how).drop("_lane")
    return rows.join(right_df, list(keys), how).drop("_lane")


def find_frequent_keys(
    rows: DataFrame, keys: Sequence[str], id_col: str, count_col: str, at_least: int = 2
) -> tuple[DataFrame, DataFrame]:
    """Return the keys that occur ``at_least`` times or more, and the rows with those keys.

    Both results include the key's row count in ``count_col`` and a surrogate key in ``id_col``,
    which is cheaper to shuffle and sort than the key itself. ``rows`` is scanned twice.
    """
    counts_df = (
        rows.groupBy(*keys)
        .agg(count("*").alias(count_col))
        .filter(col(count_col) >= at_least)
    )
    keys_df = materialize(
        counts_df.withColumn(id_col, monotonically_increasing_id()), id_col
    )
    hot_keys = HotKeys(keys_df, keys, weight=count_col)
    return keys_df, skew_join(rows, keys_df, keys, hot=hot_keys, null_safe=True)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
