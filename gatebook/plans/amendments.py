"""Plans for amendments to the released visit log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull

from gatebook.analyses import amendments
from gatebook.schema import RECORD_COLUMNS
from gatebook.sinks.amended_log import AmendedLog
from gatebook.sources.tables import monthly_releases, visit_amendments, visit_log
from gatebook.streaming.amendments import start_amendment_stream
from gatebook.streaming.backfill import backfill_rows
from gatebook.workspace import new_scratch_path


def amendment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amendment with its validity period."""
    return amendments.amendment_history(visit_amendments(spark, data_dir))


def amendment_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amendment as an insert, update or delete, with its changed columns."""
    return amendments.build_change_feed(
        visit_log(spark, data_dir), visit_amendments(spark, data_dir)
    )


def log_as_of(spark: SparkSession, data_dir: str, day: date | None = None) -> DataFrame:
    """Return a snapshot of the log as of ``day``, which defaults to the latest release date."""
    releases_df = monthly_releases(spark, data_dir)
    day = day or releases_df.agg(F.max("published_on")).first()[0] or date.max
    log_df = visit_log(spark, data_dir)
    amendments_df = visit_amendments(spark, data_dir)
    return amendments.get_log_as_of(log_df, releases_df, amendments_df, day)


def merge_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the log, merge all amendments into it, and return the merged table."""
    log = _store_log(spark, data_dir)
    log.apply(visit_amendments(spark, data_dir))
    return log.records().drop("release_id")


def stream_apply_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the log, stream the amendments into it, and return its amended rows."""
    log = _store_log(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "amendments")
    backfill_rows(
        visit_amendments(spark, data_dir),
        scratch_dir,
        lambda stream_df: start_amendment_stream(
            stream_df, log, f"{scratch_dir}/checkpoint"
        ),
    )
    return (
        log.records()
        .filter(isnotnull("amendment_id"))
        .select("amendment_id", *RECORD_COLUMNS)
    )


def _store_log(spark: SparkSession, data_dir: str) -> AmendedLog:
    log = AmendedLog(spark, new_scratch_path(spark, "log"))
    log.initialize(visit_log(spark, data_dir))
    return log
