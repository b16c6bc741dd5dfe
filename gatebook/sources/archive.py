"""The line archive: published CSV files stored as ``(file_name, line_no, line_text)`` rows.

A file's first non-blank line is its header; the remaining non-blank lines are its records.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    when,
)

from gatebook.functions.csv_text import is_blank
from gatebook.operators.numbering import number_rows
from gatebook.session import get_shuffle_partitions
from gatebook.sources.lines import FILE_OPTIONS, file_name, file_path, piece
from gatebook.workspace import materialize

_MIN_CHUNK_LINES = 5_000
_MAX_CHUNK_LINES = 2_000_000


def archive_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of CSV files as numbered lines. File names must be unique.

    The chunks of a restored file are read as one file. Spark strips a file's byte-order mark.
    """
    lines = (
        spark.read.options(**FILE_OPTIONS)
        .text(folder)
        .select(
            file_name(),
            file_path(),
            piece(),
            "_metadata.file_block_start",
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        )
    )
    sort_columns = ["file_path", "piece", "file_block_start", "position"]
    numbered = number_rows(lines, sort_columns, "line_no", group=["file_name"])
    path_counts = numbered.groupBy("file_name").agg(
        count_distinct("file_path").alias("paths")
    )
    if duplicate := path_counts.filter("paths > 1").first():
        raise ValueError(
            f"{folder} has {duplicate.paths} files named {duplicate.file_name}"
        )
    return numbered.select("file_name", "line_no", "line_text")


def restore_exports(
    lines: DataFrame,
    folder: str,
    subfolders: Sequence[str] = (),
    lines_per_piece: int | None = None,
) -> None:
    """Write the archived lines, unchanged and in order, as CSV files in a new folder.

    Each file is written to ``file_name=<name>/piece=0/``, under one partition directory per
    ``subfolders`` column. A chunk (``piece``) is written by a single task, so long files are split
    into several, by default about four per shuffle partition. Concatenating the chunks reproduces
    the file, and the first chunk contains the header.
    """
    total_lines, max_line_no = lines.selectExpr(
        "count(*)", "coalesce(max(line_no), 0)"
    ).first()
    if lines_per_piece is None:
        target_lines = total_lines // (4 * get_shuffle_partitions(lines.sparkSession))
        lines_per_piece = min(max(target_lines, _MIN_CHUNK_LINES), _MAX_CHUNK_LINES)
    file_keys = [*subfolders, "file_name"]
    header_line_no = lit(1)
    if max_line_no > lines_per_piece:
        late_headers = _get_header_line_numbers(lines, file_keys).filter(
            col("line_no") > lines_per_piece
        )
        late_headers = materialize(
            late_headers.withColumnRenamed("line_no", "header"), "headers"
        )
        lines = lines.join(late_headers, file_keys, "left")
        header_line_no = coalesce("header", header_line_no)
    # Readers strip a byte-order mark at the start of a chunk, so put that line in the previous one.
    bom_offset = col("line_text").startswith("\ufeff").cast("int")
    chunk_index = call_function(
        "div", col("line_no") - 1 - bom_offset, lit(lines_per_piece)
    )
    chunk_index = when(col("line_no") > header_line_no, chunk_index).otherwise(0)
    lines = lines.select(*file_keys, chunk_index.alias("piece"), "line_no", "line_text")
    partition_keys = [*file_keys, "piece"]
    sorted_lines = (
        lines.repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys, "line_no")
        .drop("line_no")
    )
    sorted_lines.write.partitionBy(*partition_keys).text(folder, compression="none")


def record_lines(lines: DataFrame) -> DataFrame:
    """Return the archived lines, excluding blank lines and headers."""
    non_blank = lines.filter(~is_blank("line_text"))
    headers = materialize(_get_header_line_numbers(lines, ["file_name"]), "headers")
    return non_blank.join(headers, ["file_name", "line_no"], "left_anti")


def count_data_lines(lines: DataFrame) -> int:
    non_blank = lines.filter(~is_blank("line_text"))
    return non_blank.agg(count("*") - count_distinct("file_name")).first()[0]


def _get_header_line_numbers(lines: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    return (
        lines.filter(~is_blank("line_text"))
        .groupBy(*file_keys)
        .agg(F.min("line_no").alias("line_no"))
    )
