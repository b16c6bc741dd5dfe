"""A Parquet table with atomic, idempotent upserts by key."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, min_by, struct
from pyspark.sql.types import StructType

from gatebook.folders import HadoopFolder
from gatebook.operators.joins import NoHotKeys, skew_join
from gatebook.operators.rows import union_by_name

_COMMIT_NAME_PATTERN = re.compile(r"(\d{10})-(snapshot|changes)")


class KeyedTable:
    """A merge-on-read table: the latest ``<n>-snapshot`` in ``path`` plus later ``<n>-changes``.

    Each write goes to a new directory and is visible only once Spark adds the ``_SUCCESS`` marker,
    so readers never see partial writes and a failed job can be rerun. The cost of an upsert depends
    on the batch size, not the table size; after ``compact_after`` upserts, the changes are compacted
    into a new snapshot. The table supports one writer at a time and never deletes files.

    For each key, the last write wins. If ``greatest`` lists ordering columns, the row that sorts
    last by them wins instead, regardless of write order. Set ``unique`` if keys are guaranteed to be
    unique even in ``replace``; reads then skip hot-key detection on the snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key_cols: Sequence[str],
        compact_after: int = 16,
        greatest: Sequence[str] = (),
        unique: bool = False,
    ) -> None:
        self._spark = spark
        self._folder = HadoopFolder(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._keys = list(key_cols)
        self._compact_after = compact_after
        self._greatest = greatest
        self._unique = unique

    def exists(self) -> bool:
        return bool(self._live())

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first write."""
        active_paths = self._live()
        if len(active_paths) < 2:
            return self._scan(active_paths)
        values = struct(
            *(name for name in self._schema.names if name not in self._keys)
        )
        if self._greatest:
            latest_values = max_by(values, struct(*self._greatest)).alias("_values")
            by_key = self._scan(active_paths).groupBy(*self._keys)
            return (
                by_key.agg(latest_values)
                .select(*self._keys, "_values.*")
                .select(*self._schema.names)
            )
        snapshot_path, *change_paths = active_paths
        changes_df = union_by_name(
            self._scan([path]).withColumn("_age", lit(age))
            for age, path in enumerate(reversed(change_paths))
        )
        latest_df = changes_df.groupBy(*self._keys).agg(
            min_by(values, "_age").alias("_values")
        )
        unchanged_df = skew_join(
            self._scan([snapshot_path]).withColumn(
                "_position", col("_metadata.row_index")
            ),
            self._scan(change_paths).select(*self._keys),
            self._keys,
            "left_anti",
            hot=NoHotKeys() if self._unique else None,
            spread_by="_position",
            null_safe=True,
        ).drop("_position")
        return unchanged_df.unionByName(latest_df.select(*self._keys, "_values.*"))

    def versions(self) -> DataFrame:
        """Return current rows and superseded rows not yet compacted. Unlike ``read``, a plain scan."""
        return self._scan(self._live())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._commit(df, "snapshot")

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. Keys must be unique within ``df``."""
        num_commits = len(self._live())
        self._commit(df, "changes" if num_commits else "snapshot")
        if num_commits >= self._compact_after:
            self.compact()

    def compact(self) -> None:
        """Merge pending changes into a new snapshot, so that reads are a plain scan again."""
        if len(self._live()) > 1:
            self.replace(self.read())

    def superseded(self) -> list[str]:
        """Return the commit paths older than the latest snapshot, for a retention job to delete."""
        active_paths = self._live()
        paths = ((self._folder / name).path for name in self._commit_names())
        return [path for path in paths if active_paths and path < active_paths[0]]

    def _commit_names(self) -> list[str]:
        return [
            name
            for name in self._folder.names()
            if _COMMIT_NAME_PATTERN.fullmatch(name)
        ]

    def _live(self) -> list[str]:
        """Return the paths of the latest committed snapshot and the changes committed after it."""
        active_paths = []
        for name in reversed(self._commit_names()):
            if (self._folder / name / "_SUCCESS").exists():
                active_paths.append((self._folder / name).path)
                if name.endswith("snapshot"):
                    break
        return active_paths[::-1]

    def _scan(self, paths: list[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _commit(self, df: DataFrame, commit_type: str) -> None:
        commit_ids = (
            int(_COMMIT_NAME_PATTERN.fullmatch(name)[1])
            for name in self._commit_names()
        )
        commit_dir = (
            self._folder / f"{max(commit_ids, default=0) + 1:010d}-{commit_type}"
        )
        writer = df.select(*self._schema.names).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            commit_dir.path
        )
