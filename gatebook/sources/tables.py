"""Readers for the tables stored at ``<data_dir>/<name>.parquet``.

Schemas are declared explicitly, so opening a table does not read any Parquet footers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from gatebook.conventions import STANDARD, Convention
from gatebook.schema import RAW_RECORD_SCHEMA, TYPED_RECORD_SCHEMA
from gatebook.sources.archive import restore_exports
from gatebook.sources.records import parse_records
from gatebook.workspace import new_scratch_path


def _table(
    record_schema: StructType | None = None, **leading_columns: DataType
) -> StructType:
    return StructType(
        [
            *(StructField(*column) for column in leading_columns.items()),
            *(record_schema or ()),
        ]
    )


VISIT_LOG_SCHEMA = _table(RAW_RECORD_SCHEMA, release_id=LongType())
VISIT_FEED_SCHEMA = _table(
    TYPED_RECORD_SCHEMA, message_id=LongType(), sent_at=TimestampNTZType()
)
VISIT_AMENDMENTS_SCHEMA = _table(
    RAW_RECORD_SCHEMA,
    amendment_id=LongType(),
    issued_at=TimestampNTZType(),
    withdrawn=BooleanType(),
)
EXPORT_LINES_SCHEMA = _table(
    file_name=StringType(),
    line_no=LongType(),
    release_id=LongType(),
    line_text=StringType(),
)
BADGE_LOANS_SCHEMA = RAW_RECORD_SCHEMA[:10]
MONTHLY_RELEASES_SCHEMA = _table(
    release_id=LongType(),
    covers_month=DateType(),
    published_on=DateType(),
    url=StringType(),
)


def visit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the released records with their ``release_id``, leaving timestamps as strings."""
    return _read_table(spark, data_dir, "visit_log", VISIT_LOG_SCHEMA)


def visits(
    spark: SparkSession, data_dir: str, convention: Convention = STANDARD
) -> DataFrame:
    """Read the typed released records. Only the columns that a query uses are read and parsed."""
    return parse_records(visit_log(spark, data_dir), convention)


def read_visits_with_arrival(
    spark: SparkSession, data_dir: str, convention: Convention = STANDARD
) -> DataFrame:
    """Read the ``visits`` with a non-null raw ``toa``. Filtering before parsing allows pushdown."""
    return parse_records(
        visit_log(spark, data_dir).filter("toa IS NOT NULL"), convention
    )


def visit_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unreleased typed records as messages. Resent messages share a ``message_id``."""
    return _read_table(spark, data_dir, "visit_feed", VISIT_FEED_SCHEMA)


def visit_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the amendments, each holding a full record. Resent ones share an ``amendment_id``."""
    return _read_table(spark, data_dir, "visit_amendments", VISIT_AMENDMENTS_SCHEMA)


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of published CSV files, one row per line."""
    return _read_table(spark, data_dir, "export_lines", EXPORT_LINES_SCHEMA)


def restore_export_archive(
    spark: SparkSession, data_dir: str, archive: str = "export_lines"
) -> str:
    """Restore an archive as CSV files in a new shared scratch folder and return its path.

    ``archive`` can also be ``drifted_export_lines``, whose schema varies from file to file.
    """
    folder = new_scratch_path(spark, "exports")
    restore_exports(_read_table(spark, data_dir, archive, EXPORT_LINES_SCHEMA), folder)
    return folder


def badge_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the badges lent at the gates, which use the first ten raw record columns."""
    return _read_table(spark, data_dir, "badge_loans", BADGE_LOANS_SCHEMA)


def monthly_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the release metadata, one row per published month."""
    return _read_table(spark, data_dir, "monthly_releases", MONTHLY_RELEASES_SCHEMA)


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
