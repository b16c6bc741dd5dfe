"""A Parquet table with atomic, idempotent partition overwrites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gatebook.folders import HadoopFolder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionedTable:
    """A table stored as ``version=<n>/<column>=<value>``; reads use each partition's latest version.

    Each write is staged and renamed to its version only when complete, so readers never see partial
    writes. The table supports one writer at a time and never deletes files. ``partition_col`` must
    be a numeric or date column. Disable ``rebalance`` to avoid a shuffle when the input partitions
    are already well sized.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_col: str,
        rebalance: bool = True,
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._column = partition_col
        self._rebalance = rebalance
        self._folder = HadoopFolder(spark, path)

    def replace(self, df: DataFrame, *partition_values: object) -> None:
        """Overwrite the partitions present in ``df``, and those listed in ``partition_values``.

        A listed partition with no rows in ``df`` is cleared. Rebalancing writes a small partition
        as a single file and splits a large one across many tasks.
        """
        version = len(self._folder.names())
        staging_dir = self._folder / f"_attempt-{version}"
        df = df.to(self._schema)
        if self._rebalance:
            df = df.hint("rebalance", self._column)
        df.write.partitionBy(self._column).parquet(staging_dir.path)
        for value in partition_values:
            partition_dir = (
                staging_dir
                / f"{self._column}={_NULL_PARTITION if value is None else value}"
            )
            if not partition_dir.exists():
                partition_dir.create()
        staging_dir.move_to(self._folder / f"version={version:010d}")

    def read(self) -> DataFrame:
        """Return the current rows. Filters on the partition column enable partition pruning."""
        reader = self._spark.read.schema(self._schema)
        if current_paths := self._current():
            reader = reader.option("basePath", self._folder.path)
        return reader.parquet(*current_paths).select(*self._schema.names)

    def superseded(self) -> list[str]:
        """Return the paths of overwritten partitions, for a retention job to delete."""
        return sorted({path for _, path in self._partitions()} - set(self._current()))

    def _current(self) -> list[str]:
        return list(dict(self._partitions()).values())

    def _partitions(self) -> list[tuple[str, str]]:
        version_dirs = (
            self._folder / n for n in self._folder.names() if n.startswith("version=")
        )
        return [
            (name, (version_dir / name).path)
            for version_dir in version_dirs
            for name in version_dir.names()
            if name.startswith(f"{self._column}=")
        ]
