"""An immutable key set, hash-partitioned so that small lookups scan little data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from gatebook.folders import HadoopFolder
from gatebook.operators.joins import join_null_safe
from gatebook.session import get_shuffle_partitions


class PartitionedKeySet:
    """The distinct rows of ``keys_df``, stored in one directory per hash bucket.

    Keys are written to ``path`` unless a previous run has already written them, and are immutable
    from then on. Key comparison is null-safe.
    """

    def __init__(self, spark: SparkSession, path: str, keys_df: DataFrame) -> None:
        def write_buckets(target_path: str) -> None:
            num_buckets = get_shuffle_partitions(spark)
            bucketed_df = keys_df.distinct().withColumn(
                "bucket", _bucket_id(keys_df.columns, num_buckets)
            )
            bucketed_df.write.partitionBy("bucket").parquet(
                f"{target_path}/{num_buckets}"
            )

        root_dir = HadoopFolder(spark, path)
        root_dir.build_once(write_buckets)
        (num_buckets,) = root_dir.names()
        self._folder = root_dir / num_buckets
        self._buckets = int(num_buckets)
        self._schema = keys_df.schema

    def near(self, df: DataFrame) -> DataFrame:
        """Return the stored keys in the buckets ``df`` hashes to. No other bucket is listed or read."""
        bucket_rows = (
            df.select(_bucket_id(self._schema.names, self._buckets))
            .distinct()
            .collect()
        )
        dir_names = {f"bucket={bucket}" for (bucket,) in bucket_rows}.intersection(
            self._folder.names()
        )
        paths = ((self._folder / name).path for name in sorted(dir_names))
        return df.sparkSession.read.schema(self._schema).parquet(*paths)

    def strangers(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the set. ``df`` is evaluated several times."""
        key_cols = self._schema.names
        matched_keys_df = join_null_safe(self.near(df), df, key_cols, "left_semi")
        return join_null_safe(df, matched_keys_df, key_cols, "left_anti")


def _bucket_id(key_cols: Sequence[str], num_buckets: int) -> Column:
    """Compute a bucket ID matching Spark's hash partitioning, so one task writes each bucket."""
    return pmod(F.hash(*key_cols), lit(num_buckets))
