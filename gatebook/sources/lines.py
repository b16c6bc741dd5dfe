"""Read a folder of CSV files as lines, separating headers from records.

A file's header is its first non-blank line. Spark's CSV reader cannot be relied on to find it,
because it also skips tab-only lines, which do not count as blank. Lines are instead read with a
text scan that splits large files across tasks and needs no shuffle.

A file restored from the archive may consist of several chunks, which are read as one file.
"""

import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

from gatebook.functions.csv_text import is_blank
from gatebook.sources.inbox import create_inbox_reader

# Recursively match plain or compressed CSV files, and part files restored from the archive.
FILE_OPTIONS = {
    "recursiveFileLookup": True,
    "pathGlobFilter": "{*.csv,*.CSV,*.csv.gz,*.csv.bz2,part-*.txt}",
}
_PIECE_PATH_PATTERN = r"/piece=(\d+)/part-[^/]*\.txt\z"
# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_ROW_POSITION_MASK = 2**33 - 1
_UNSPLIT_PARTITION_BYTES = 2**44


def file_name() -> Column:
    """Return the input file's name or, for a restored file, the name it was archived under."""
    path = col("_metadata.file_path")
    partition_value = substring_index(substring_index(path, "/file_name=", -1), "/", 1)
    archived_name = when(path.contains("/file_name="), _percent_decode(partition_value))
    return _percent_decode(archived_name.otherwise(col("_metadata.file_name"))).alias(
        "file_name"
    )


def file_path() -> Column:
    """Return the input file's path, which is the same for all chunks of a restored file."""
    return regexp_replace("_metadata.file_path", _PIECE_PATH_PATTERN, "").alias(
        "file_path"
    )


def piece() -> Column:
    """Return the index of the chunk being read, or 0 if the file is not chunked."""
    chunk_index = regexp_extract(
        "_metadata.file_path", _PIECE_PATH_PATTERN, 1
    ).try_cast("long")
    return coalesce(chunk_index, lit(0)).alias("piece")


def read_record_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(file_name, file_path, line)`` rows, skipping blank lines and each file's header."""
    lines = _read_one_split_per_partition(spark, folder)
    position = monotonically_increasing_id().bitwiseAND(_ROW_POSITION_MASK)
    records = lines.withColumn("position", position).filter(
        (col("position") > 0) | ~_is_first_split()
    )
    return records.select(file_name(), file_path(), "line")


def stream_record_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``(file_name, line)`` rows from new files, skipping blank lines and headers.

    Spark exposes no row position for streams, so headers are dropped from Arrow batches instead.
    """

    def drop_headers(batches: Iterator) -> Iterator:
        previous_path = None
        for batch in filter(len, batches):
            paths = batch["opens"].to_numpy(zero_copy_only=False)
            is_header = batch["opens"].is_valid().to_numpy(zero_copy_only=False)
            is_header[0] &= paths[0] != previous_path
            is_header[1:] &= paths[1:] != paths[:-1]
            previous_path = paths[-1]
            yield batch.filter(~is_header).drop_columns("opens")

    raw_lines = (
        create_inbox_reader(spark, "value STRING").options(**FILE_OPTIONS).text(folder)
    )
    first_split_path = when(_is_first_split(), col("_metadata.file_path")).alias(
        "opens"
    )
    lines = _drop_blank_lines(raw_lines).select(file_name(), "line", first_split_path)
    return lines.mapInArrow(drop_headers, "file_name STRING, line STRING")


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file's header as ``(file_path, line)``. Each task stops once it finds the header."""
    lines = _read_one_split_per_partition(
        spark, folder, _UNSPLIT_PARTITION_BYTES
    ).filter(piece() == 0)
    return _take_first_per_partition(lines.select(file_path(), "line"))


def _take_first_per_partition(df: DataFrame) -> DataFrame:
    """Take each partition's first row by keeping only the LocalLimit node of a ``limit(1)`` plan."""
    spark = df.sparkSession
    local_limit = df.limit(1)._jdf.queryExecution().analyzed().child()
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, local_limit), spark)


def _read_one_split_per_partition(
    spark: SparkSession, folder: str, split_bytes: int | None = None
) -> DataFrame:
    """Read the non-blank lines so that each partition holds a single split of a single file.

    Spark packs splits together unless the file open cost equals the partition size. A scan takes
    that setting from the session that defined it, so the scan is defined in a cloned session and
    passed back through a global temp view.
    """
    scan_session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    split_bytes = split_bytes or spark.conf.get("spark.sql.files.maxPartitionBytes")
    scan_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    scan_session.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    scan_session.conf.unset("spark.sql.files.maxPartitionNum")
    view_name = f"lines_{uuid.uuid4().hex}"
    _drop_blank_lines(
        scan_session.read.options(**FILE_OPTIONS).text(folder)
    ).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _drop_blank_lines(df: DataFrame) -> DataFrame:
    return df.filter(~is_blank("value")).select("_metadata", col("value").alias("line"))


def _is_first_split() -> Column:
    return (col("_metadata.file_block_start") == 0) & (piece() == 0)


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
