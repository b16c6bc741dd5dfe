"""Streaming file source for an inbox folder."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

MAX_FILES_PER_BATCH = 10_000


def create_inbox_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataStreamReader:
    """Create a recursive file stream reader that processes a backlog in bounded micro-batches.

    By default Spark skips files that are a week older than the newest it has seen, which would
    silently drop a late-arriving file that kept its original modification time.
    """
    return spark.readStream.schema(schema).options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )
