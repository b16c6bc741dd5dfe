"""Read a folder of published CSV files as one table.

Records never span lines, so Spark can split a large file across tasks. Blank lines and each file's
header are skipped, short lines are padded with nulls and extra fields are dropped.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    from_csv,
    lit,
    lower,
    transform,
    translate,
)

from gatebook.conventions import STANDARD, Convention
from gatebook.functions.csv_text import header_fields
from gatebook.operators.joins import skew_join
from gatebook.schema import RECORD_COLUMNS, UPPER_HEADERS
from gatebook.sources.lines import read_headers, read_record_lines, stream_record_lines
from gatebook.sources.records import to_raw_records, to_typed_records
from gatebook.workspace import materialize

_CSV_OPTIONS = {"mode": "PERMISSIVE", "escape": '"'}


def scan_exports(
    spark: SparkSession,
    folder: str,
    convention: Convention = STANDARD,
    by_name: bool = False,
) -> DataFrame:
    """Read ``file_name`` and the raw record for each line, leaving timestamps as strings.

    Fields are mapped by position, so column names do not depend on how a header is spelled.
    Use ``by_name`` for schema drift, where releases reorder, add or drop columns. Each column is
    then matched by its header, ignoring case, spaces and underscores, and is null in files that
    lack it. If a header name is duplicated, the first occurrence is used.
    """
    return to_raw_records(read_raw_fields(spark, folder, by_name), convention)


def load_typed_exports(
    spark: SparkSession,
    folder: str,
    convention: Convention = STANDARD,
    by_name: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Read the files as typed visits. See ``scan_exports`` and ``parse_records`` for the options."""
    return to_typed_records(
        read_raw_fields(spark, folder, by_name).drop("file_name"), convention, strict
    )


def stream_exports(
    spark: SparkSession, folder: str, convention: Convention = STANDARD
) -> DataFrame:
    """Stream ``file_name`` and the typed record for each line as new files arrive."""
    return to_typed_records(
        _parse_by_position(stream_record_lines(spark, folder)), convention
    )


def read_raw_fields(
    spark: SparkSession, folder: str, by_name: bool = False
) -> DataFrame:
    """Read ``file_name`` and the 27 fields as unquoted strings."""
    lines = read_record_lines(spark, folder)
    return (
        _parse_by_name(lines, read_headers(spark, folder))
        if by_name
        else _parse_by_position(lines)
    )


def _parse_csv_line(column_names: Iterable[str]) -> Column:
    schema = ", ".join(f"{name} STRING" for name in column_names)
    return from_csv("line", schema, _CSV_OPTIONS).alias("fields")


def _parse_by_position(lines: DataFrame) -> DataFrame:
    return lines.select("file_name", _parse_csv_line(RECORD_COLUMNS)).select(
        "file_name", "fields.*"
    )


def _parse_by_name(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse all layouts in one scan by joining each line to its file's column positions."""
    layouts = materialize(_get_column_positions(headers), "layouts")
    (num_fields,) = layouts.selectExpr(
        "greatest(max(array_max(positions)), 0) + 1"
    ).first()
    return (
        skew_join(lines, layouts, ["file_path"])
        .select(
            "file_name",
            "positions",
            _parse_csv_line(f"field_{i}" for i in range(num_fields)),
        )
        .selectExpr("file_name", "positions", "array(fields.*) AS fields")
        .selectExpr(
            "file_name",
            *(
                f"get(fields, get(positions, {i})) AS {name}"
                for i, name in enumerate(RECORD_COLUMNS)
            ),
        )
    )


def _get_column_positions(headers: DataFrame) -> DataFrame:
    """Return each record column's zero-based index in each file's header, or -1 if missing."""

    def normalize_name(name: Column) -> Column:
        return lower(translate(name, " _", ""))

    positions = transform(
        lit(list(UPPER_HEADERS.values())),
        lambda header: array_position("names", normalize_name(header)).cast("int") - 1,
    )
    parsed_headers = headers.withColumn(
        "names", transform(header_fields("line"), normalize_name)
    )
    return parsed_headers.select("file_path", positions.alias("positions")).hint(
        "rebalance"
    )
