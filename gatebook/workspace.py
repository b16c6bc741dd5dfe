"""Helpers for caching intermediate results and materializing them so they survive executor loss.

Materialized results are written to the shared directory set in ``spark.checkpoint.dir``, under a
per-application scratch directory that is deleted when the application exits.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from gatebook.folders import HadoopFolder
from gatebook.session import is_local

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
_SCRATCH_DIR_NAME = f"gatebook-{uuid.uuid4().hex}"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in this application's scratch directory."""
    scratch_dir = HadoopFolder(spark, get_shared_dir(spark)) / _SCRATCH_DIR_NAME
    with suppress(FileExistsError):
        scratch_dir.create(temporary=True)
    return f"{scratch_dir.path}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read it back.

    This truncates the lineage, freezes generated IDs, and gives the planner accurate size
    statistics, so it broadcasts the table only if below ``spark.sql.autoBroadcastJoinThreshold``.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in executor memory, spilling to disk, for the duration of the block.

    A DataFrame that the caller has already cached is not unpersisted on exit.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
