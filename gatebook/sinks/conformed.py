"""Conform releases with differing column layouts and timestamp formats into one typed table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    size,
    struct,
    when,
)

from gatebook.conventions import Convention
from gatebook.functions.text import NA_VALUES, null_if_missing
from gatebook.functions.times import parse_time
from gatebook.operators.rows import union_by_name
from gatebook.schema import RECORD_COLUMNS, TIME_COLUMNS
from gatebook.sources.exports import read_raw_fields
from gatebook.sources.records import to_typed_records

_FALLBACK_FORMATS = ("slash_seconds", "slash_short_year", "iso")
# Each timestamp column's primary format, followed by the fallback formats seen in releases.
TIME_FORMATS_BY_COLUMN = {
    name: (
        *(("gate", "slash") if name == "toa" else ("slash", "gate")),
        *_FALLBACK_FORMATS,
    )
    for name in TIME_COLUMNS
}


@dataclass(frozen=True)
class ConformResult:
    """The written records, and ``(origin, file_name, column_name, text)`` per unparseable timestamp."""

    records: DataFrame
    unreadable: DataFrame


def conform_exports(
    spark: SparkSession,
    source_dirs: Mapping[str, str],
    path: str,
    types: Mapping[str, str] | None = None,
    time_formats: Mapping[str, Sequence[str]] | None = None,
) -> ConformResult:
    """Load the CSV files in ``source_dirs`` by header name and write two tables to a new ``path``.

    Each record is tagged with its ``file_name`` and its ``source_dirs`` key as ``origin``.
    ``recovered`` counts its timestamps parsed with a fallback format, and ``unreadable`` counts
    those that matched no format. ``types`` and ``time_formats`` correspond to ``Convention.types``
    and ``Convention.time_forms``; the formats default to ``TIME_FORMATS_BY_COLUMN``.
    """
    formats_by_column = TIME_FORMATS_BY_COLUMN | dict(time_formats or {})
    primary_convention = Convention(
        missing_words=NA_VALUES,
        unescape_quotes=True,
        time_forms={name: formats[:1] for name, formats in formats_by_column.items()},
        types=types or {},
    )
    raw_times = struct(*(null_if_missing(name).alias(name) for name in TIME_COLUMNS))
    raw_df = union_by_name(
        read_raw_fields(spark, source_dir, by_name=True).withColumn(
            "origin", lit(origin)
        )
        for origin, source_dir in source_dirs.items()
    )
    fallback_exprs = {
        name: coalesce(name, parse_time(col("texts")[name], formats[1:]))
        for name, formats in formats_by_column.items()
    }
    conformed_df = (
        to_typed_records(raw_df.withColumn("texts", raw_times), primary_convention)
        .withColumn("unusual", size(_unparsed_times()))
        .withColumns(fallback_exprs)
        .withColumn("unread", _unparsed_times())
        .select(
            "origin",
            "file_name",
            *RECORD_COLUMNS,
            (col("unusual") - size("unread")).alias("recovered"),
            size("unread").alias("unreadable"),
            "unread",
        )
    )
    stored_df = _write_and_reload(conformed_df, f"{path}/records")
    unparsed_df = stored_df.filter("unreadable > 0").select(
        "origin", "file_name", inline("unread")
    )
    return ConformResult(
        stored_df.drop("unread"), _write_and_reload(unparsed_df, f"{path}/unreadable")
    )


def _unparsed_times() -> Column:
    """Return an array of ``(column_name, text)`` for non-null timestamp strings not yet parsed."""

    def build_entry(name: str) -> Column:
        raw_value = col("texts")[name]
        entry = struct(lit(name).alias("column_name"), raw_value.alias("text"))
        return when(isnull(name) & raw_value.isNotNull(), entry)

    return array_compact(array(*map(build_entry, TIME_COLUMNS)))


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
