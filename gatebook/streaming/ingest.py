"""Exactly-once ingestion of CSV files as releases are published."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from gatebook.conventions import STANDARD, Convention
from gatebook.sources.exports import stream_exports
from gatebook.streaming.launch import start_query


class ExportIngest:
    """Appends the typed records of new files in ``inbox`` to ``<folder>/table``.

    The checkpoint tracks processed files and the sink's metadata log tracks committed output, so
    a restart neither skips nor duplicates a file. Move files into the inbox atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        folder: str,
        convention: Convention = STANDARD,
    ) -> None:
        self._spark = spark
        self._table = f"{folder}/table"
        self._checkpoint = f"{folder}/checkpoint"
        self._records = stream_exports(spark, inbox, convention)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start ingesting new files. See ``start_query`` for ``interval``."""
        writer = self._records.writeStream.format("parquet").option("path", self._table)
        return start_query(self._spark, writer, self._checkpoint, interval)

    def records(self) -> DataFrame:
        """Return the typed records ingested so far, each with its ``file_name``."""
        return self._spark.read.schema(self._records.schema).parquet(self._table)

    def summary(self) -> DataFrame:
        """Return each file's record count, arrival count and range of appointment start times."""
        by_file = self.records().groupBy("file_name")
        return by_file.agg(
            count("*").alias("records"),
            count("toa").alias("arrivals"),
            F.min("appt_start").alias("first_start"),
            F.max("appt_start").alias("last_start"),
        )
