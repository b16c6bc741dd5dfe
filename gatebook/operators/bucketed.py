"""Tables bucketed by join key, so that repeated joins shuffle only the other side."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from gatebook.folders import HadoopFolder
from gatebook.operators.joins import HotKeys, fits_broadcast, salt_count_for_key
from gatebook.operators.rows import single_row_df
from gatebook.session import session_settings, get_shuffle_partitions
from gatebook.workspace import new_scratch_path

# Runs of consecutive rows share a bucket, which reduces the file count and improves compression.
ROWS_PER_RUN = 2**17
# A task holds one bucket's lookup results in memory, so bucket size must not grow with the table.
_RUNS_PER_BUCKET = 4
_BUCKETING_CONF = {
    # Allow a bucketed join when the table is bucketed by only one of the join keys.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Allow a task to write multiple buckets or partitions without sorting its rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}


class BucketedTable:
    """A table stored at ``path`` and bucketed by a hash of ``keys``.

    Hot keys are salted to spread their rows across buckets, and joins replicate the other side's
    matching rows once per salt value. Key comparison is null-safe.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ) -> None:
        self._keys = list(keys)
        layout = spark.read.schema("buckets INT, lanes STRING").parquet(
            f"{path}/layout"
        )
        self._layout, (self._buckets, salts_json) = layout, layout.first()
        self._lanes = salt_count_for_key(
            keys, {int(n): hashes for n, hashes in json.loads(salts_json).items()}
        )
        self._stored = _read_buckets(spark, schema, self._buckets, path)

    @staticmethod
    def write(
        rows: DataFrame, path: str, keys: Sequence[str], hot_keys: HotKeys | None = None
    ) -> None:
        """Shuffle ``rows`` once and write them as a bucketed table to the new folder ``path``."""
        spark = rows.sparkSession
        hot_keys = hot_keys or HotKeys(rows, keys)
        num_buckets = get_shuffle_partitions(spark)
        num_salts = hot_keys.lanes(keys)
        salt = when(
            num_salts > 1, pmod(F.hash("*", spark_partition_id()), num_salts)
        ).otherwise(0)
        salted_df = rows.withColumn("_slot", _slot(keys, salt)).repartition(
            num_buckets, "_slot"
        )
        layout = single_row_df(spark).select(
            lit(num_buckets).alias("buckets"),
            lit(json.dumps(hot_keys.by_lanes)).alias("lanes"),
        )
        _write_with_layout(salted_df, layout, num_buckets, path)

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner, left, semi or anti join on the keys without shuffling this table."""
        return self._join(other, how).drop("_slot")

    def without(self, other: DataFrame, path: str) -> BucketedTable:
        """Anti-join with ``other`` and write to the new folder ``path``, preserving bucketing."""
        remaining_df = self._join(other, "left_anti", may_broadcast=False)
        _write_with_layout(remaining_df, self._layout, self._buckets, path)
        return BucketedTable(
            remaining_df.sparkSession,
            path,
            remaining_df.drop("_slot").schema,
            self._keys,
        )

    def _join(
        self, other: DataFrame, how: str, may_broadcast: bool = True
    ) -> DataFrame:
        strategy = (
            "broadcast" if may_broadcast and fits_broadcast(other) else "shuffle_hash"
        )
        replicated_df = other.withColumn(
            "_lane", explode(sequence(lit(0), self._lanes - 1))
        )
        right_df = replicated_df.select(
            _slot(self._keys, col("_lane")).alias("_partner_slot"),
            struct(*self._keys).alias("_partner_key"),
            *(name for name in other.columns if name not in self._keys),
        )
        # Use between() because Spark would treat == as an equi-join key and shuffle on it.
        keys_match = struct(*self._keys).between(
            col("_partner_key"), col("_partner_key")
        )
        slots_match = col("_slot") == col("_partner_slot")
        joined_df = self._stored.join(
            right_df.hint(strategy), slots_match & keys_match, how
        )
        return joined_df.drop("_partner_slot", "_partner_key")


@contextmanager
def replaced_in_place(
    rows: DataFrame,
    columns: Sequence[str],
    look_up: Callable[[DataFrame], DataFrame],
    length: int | None = None,
) -> Iterator[DataFrame]:
    """Yield the wide DataFrame ``rows`` with ``columns`` replaced by the output of ``look_up``.

    The result is valid only inside the ``with`` block. The other columns are never shuffled or
    sorted: the tasks that read the rows assign row IDs and write them straight to buckets.
    ``look_up`` receives ``columns`` and the ``_row`` ID, which it must preserve, and only its
    output is shuffled for the join. Pass the row count as ``length`` to avoid a ``count()``.
    """
    spark = rows.sparkSession
    length = rows.count() if length is None else length
    num_buckets = max(
        get_shuffle_partitions(spark), ceil(length / ROWS_PER_RUN / _RUNS_PER_BUCKET)
    )
    run_id = expr(f"_row div {ROWS_PER_RUN}")
    indexed_df = rows.withColumn("_row", monotonically_increasing_id())
    scratch_dir = HadoopFolder(spark, new_scratch_path(spark, "in-place"))
    with scratch_dir.while_needed(), session_settings(spark, _BUCKETING_CONF):
        _write_buckets(
            indexed_df.withColumn("_slot", run_id), num_buckets, scratch_dir.path
        )
        bucketed_df = _read_buckets(
            spark, indexed_df.schema, num_buckets, scratch_dir.path
        )
        lookup_df = look_up(bucketed_df.select("_row", *columns)).withColumn(
            "_slot", run_id
        )
        joined_df = bucketed_df.drop(*columns).join(
            lookup_df.hint("shuffle_hash"), ["_slot", "_row"]
        )
        yield joined_df.drop("_slot", "_row")


def _slot(keys: Sequence[str], salt: Column) -> Column:
    return xxhash64(*keys, salt)


def _write_with_layout(
    df: DataFrame, layout: DataFrame, num_buckets: int, path: str
) -> None:
    layout.write.parquet(f"{path}/layout")
    _write_buckets(df, num_buckets, path)


def _write_buckets(df: DataFrame, num_buckets: int, path: str) -> None:
    spark = df.sparkSession
    with _temp_table_name(spark) as table_name:
        writer = df.write.bucketBy(num_buckets, "_slot")
        writer.saveAsTable(
            table_name, format="parquet", path=HadoopFolder(spark, f"{path}/rows").uri()
        )


def _read_buckets(
    spark: SparkSession, schema: StructType, num_buckets: int, path: str
) -> DataFrame:
    columns_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    location = (
        HadoopFolder(spark, f"{path}/rows")
        .uri()
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({columns_ddl}, _slot BIGINT) USING parquet
            CLUSTERED BY (_slot) INTO {num_buckets} BUCKETS LOCATION '{location}'"""
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. Dropping an external table keeps its files.
    """
    table_name = f"gatebook_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
