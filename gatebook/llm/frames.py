"""DataFrame helpers shared by several operators."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, max_by, pmod, struct, xxhash64

from gatebook.folders import HadoopFolder
from gatebook.session import session_settings
from gatebook.workspace import new_scratch_path

TableWriter = Callable[[DataFrame, str], DataFrame]

# A hash table with this many rows of a few numeric columns takes tens of megabytes.
BROADCAST_ROWS = 500_000
_LOW_FOOTPRINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back, with small Arrow batches and shuffle cleanup."""
    with session_settings(df.sparkSession, _LOW_FOOTPRINT_CONF):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch folder for the lifetime of the application."""
    return write_table(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[TableWriter]:
    """Yield a writer like ``store`` whose tables are deleted when the context exits."""
    with HadoopFolder(
        spark, new_scratch_path(spark, "interim")
    ).while_needed() as folder:
        yield lambda df, label: write_table(
            df, f"{folder.path}/{label}-{uuid.uuid4().hex}"
        )


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized table of fixed-width rows if it is small enough."""
    row_count = df.count() if row_count is None else row_count
    return broadcast(df) if row_count <= BROADCAST_ROWS else df


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", value: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``value`` for each key.

    Ids are normally unique, so the id column is checked first. If it has no duplicates, the values
    are never shuffled.
    """
    df = df.filter(col(key).isNotNull())
    if df.select(key).groupBy(key).count().filter("count > 1").count() == 0:
        return df
    max_row = max_by("row", struct(col("row")[value])).alias("row")
    return (
        df.select(key, struct("*").alias("row"))
        .groupBy(key)
        .agg(max_row)
        .select("row.*")
    )


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample at most ``size`` rows by hashing a unique key, independent of partitioning.

    Rows are prefiltered on the hash, so the task that applies the limit receives only about twice
    that many.
    """
    fraction = (2 * size + 100) / max(1, df.count())
    uniform_hash = pmod(xxhash64(key, lit("sample")), lit(2**53)) / 2**53
    return df.filter(uniform_hash < fraction).orderBy(uniform_hash, key).limit(size)


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(col("doc_id").cast("long"), col("text").cast("string"))


def exclude_documents(docs_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join ``docs_df`` with ``rejected_df`` on ``doc_id``, keeping all document columns."""
    ids_df = broadcast_if_small(store(rejected_df.select("doc_id"), "rejected"))
    return docs_df.join(ids_df, docs_df["doc_id"] == ids_df["doc_id"], "left_anti")


def unpack_row_struct(
    df: DataFrame, field_names: Sequence[str], new_columns: Mapping[str, Column]
) -> DataFrame:
    """Select ``field_names`` from the ``row`` struct, then replace or append ``new_columns``.

    Operators pack the caller's columns into that struct to avoid name collisions with their own.
    """
    columns = {name: col("row")[name] for name in field_names} | dict(new_columns)
    return df.select(*(column.alias(name) for name, column in columns.items()))
