"""Shuffle-free helpers to union, replicate, unpivot and filter rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_repeat, explode, lit, when


class RowCountError(RuntimeError):
    """Raised when a job produces more or fewer rows than expected."""


def check_row_count(label: str, actual: int, expected: int) -> None:
    if actual != expected:
        raise RowCountError(f"{label}: expected {expected} rows, found {actual}")


def union_by_position(
    tables: Sequence[DataFrame], column_names: Sequence[str] = ()
) -> DataFrame:
    """Union tables of equal width by position. ``column_names`` defaults to the first table's."""
    column_names = column_names or tables[0].columns
    return reduce(DataFrame.union, (table.toDF(*column_names) for table in tables))


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def replicate(rows: DataFrame, multiplier: int) -> DataFrame:
    """Repeat every row ``multiplier`` times."""
    if multiplier < 1:
        raise ValueError(f"the multiplier must be at least 1, got {multiplier}")
    if multiplier == 1:
        return rows
    copies = explode(array_repeat(lit(True), multiplier))
    return rows.withColumn("_copy", copies).drop("_copy")


def replicate_checked(rows: DataFrame, multiplier: int) -> DataFrame:
    """Run ``replicate`` and verify that the result has ``multiplier`` times as many rows."""
    replicated_df = replicate(rows, multiplier)
    check_row_count(
        f"replication by {multiplier}", replicated_df.count(), multiplier * rows.count()
    )
    return replicated_df


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns, such as parsed timestamps, without predicate pushdown.

    Catalyst pushes a plain filter below a projection by inlining the projection's expressions, so
    each timestamp would be reparsed for every reference. A generator is not pushed down. Use a
    plain ``where`` for stored columns, so that the filter reaches the scan.
    """
    filter_generator = explode(when(condition, array(lit(True))))
    return rows.withColumn("_kept", filter_generator).drop("_kept")


def stack_measures(
    rows: DataFrame, measures: Mapping[str, Column], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to ``(*id_cols, measure, value)`` so all measures can be processed in one pass."""
    wide_df = rows.select(
        *id_cols, *(value.alias(name) for name, value in measures.items())
    )
    return wide_df.unpivot(list(id_cols), list(measures), "measure", "value")


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns."""
    return spark.range(1, numPartitions=1).select()


def values_df(spark: SparkSession, column: str, values: Iterable) -> DataFrame:
    """Return a one-column DataFrame of a few literals, used to include groups that have no data."""
    return single_row_df(spark).select(explode(lit(list(values))).alias(column))
