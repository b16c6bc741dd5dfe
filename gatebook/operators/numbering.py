"""Distributed row numbering for groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from gatebook.workspace import materialize

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = 2**33 - 1


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    output_col: str,
    group: Sequence[str] = (),
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``output_col``, each row's 1-based position in its group, equivalent to ``row_number``.

    ``following`` maps additional output columns to source columns read from the group's next row,
    equivalent to ``lead``. ``order`` must have no ties within a group.

    A plain window would send a whole group to one task. Instead, rows are range-partitioned evenly
    and numbered within each partition. Only a partition's last group can continue into the next, so
    correcting for the boundaries takes one row per partition, and only those rows are broadcast.
    """
    following = following or {}
    partitioned_df = df.repartitionByRange(*group, *order).withColumns(
        {
            "_slice": spark_partition_id(),
            "_group": _pack_columns(group),
            "_values": _pack_columns(list(following.values())),
        }
    )
    if group or following:
        window = Window.partitionBy(*group, "_slice").orderBy(*order)
        local_exprs = {
            output_col: row_number().over(window),
            "_next": lead("_values").over(window),
        }
    else:
        partitioned_df = partitioned_df.sortWithinPartitions(*order)
        local_exprs = {
            output_col: monotonically_increasing_id().bitwiseAND(_POSITION_MASK) + 1
        }
    numbered_df = materialize(partitioned_df.withColumns(local_exprs), "numbered")

    row_offset = when(col("_group") == col("_group_before"), col("_rows_before"))
    next_partition_values = when(
        col("_group") == col("_after._group"), col("_after._values")
    )
    next_values = coalesce("_next", next_partition_values)
    return numbered_df.join(
        broadcast(_partition_boundaries(numbered_df, output_col)), "_slice"
    ).select(
        *df.columns,
        (col(output_col) + coalesce(row_offset, lit(0))).alias(output_col),
        *(next_values[source].alias(target) for target, source in following.items()),
    )


def _pack_columns(columns: Sequence[str]) -> Column:
    """Pack the columns into a non-null struct, even if ``columns`` is empty."""
    return struct(lit(True).alias("_present"), *columns)


def _partition_boundaries(numbered_df: DataFrame, row_number_col: str) -> DataFrame:
    """Return one row of boundary information per partition.

    It holds the previous partition's last group, that group's cumulative row count, and the next
    partition's first row.
    """
    bounds_df = numbered_df.groupBy("_slice").agg(
        F.min(struct("_group", row_number_col, "_values")).alias("head"),
        F.max(struct("_group", row_number_col)).alias("tail"),
    )
    tail_rows = F.sum(col("tail")[row_number_col]).over(
        Window.partitionBy("tail._group").orderBy("_slice")
    )
    partition_order = Window.orderBy("_slice")
    return bounds_df.withColumn("tail_rows", tail_rows).select(
        "_slice",
        lag("tail._group").over(partition_order).alias("_group_before"),
        lag("tail_rows").over(partition_order).alias("_rows_before"),
        lead("head").over(partition_order).alias("_after"),
    )
