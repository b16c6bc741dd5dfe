"""Helpers for building small test corpora from synthetic words."""

import random
import re
import string

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = ("ka", "lo", "mi", "Ne", "ro", "su", "té", "va", "Öl", "zu", "schaft", "i")


def generate_words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(count)]


def generate_text(count: int, seed: int) -> str:
    return " ".join(generate_words(count, seed))


def extract_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(spark: SparkSession, rows: list[tuple], *extra_columns: str) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame plus ``extra_columns``, each filled with its name."""
    docs = table(spark, rows, "doc_id long, text string")
    return docs.selectExpr("*", *(f"'{name}' AS `{name}`" for name in extra_columns))


def fetch_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    connection = duckdb.connect()
    for name in (
        "documents",
        "labels",
        "benchmark",
        "pages",
        "embeddings",
        "conversations",
    ):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection.sql(statement).fetchall()
