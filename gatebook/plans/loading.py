"""Plans that ingest the published CSV files and persist the visit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gatebook.conventions import LENIENT
from gatebook.schema import VISITEE, VISITOR
from gatebook.sinks import conformed
from gatebook.sinks.monthly_table import MonthlyTable
from gatebook.sinks.strict_load import load_strict
from gatebook.sinks.warehouse import VisitWarehouse
from gatebook.sources import tables
from gatebook.sources.exports import load_typed_exports, scan_exports
from gatebook.streaming.backfill import backfill_exports
from gatebook.workspace import new_scratch_path


def csv_scan_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV files into one raw table by column position, adding the source file name."""
    return scan_exports(spark, tables.restore_export_archive(spark, data_dir))


def csv_scan_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV files into one raw table by header name, parsing values leniently."""
    return scan_exports(
        spark, tables.restore_export_archive(spark, data_dir), LENIENT, by_name=True
    )


def load_visit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into one typed visit table."""
    return load_typed_exports(spark, tables.restore_export_archive(spark, data_dir))


def load_visit_log_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed table with null tokens as null, numeric badges and lenient arrival time parsing."""
    return load_typed_exports(
        spark, tables.restore_export_archive(spark, data_dir), LENIENT
    )


def strict_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid CSV records and return the quarantined lines with their rejection reasons."""
    lines = tables.export_lines(spark, data_dir)
    return load_strict(lines, new_scratch_path(spark, "strict-load")).quarantine


def incremental_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV files into a table in publication order and return a per-file summary."""
    lines = tables.export_lines(spark, data_dir)
    releases = tables.monthly_releases(spark, data_dir)
    return backfill_exports(
        lines, releases, new_scratch_path(spark, "ingest")
    ).summary()


def publish_monthly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed log partitioned by month, refresh the latest month and summarize each month."""
    visits = tables.visits(spark, data_dir)
    table = MonthlyTable(spark, new_scratch_path(spark, "monthly"))
    table.publish(visits)
    table.publish_month(visits, table.read().agg(F.max("appt_month")).first()[0])
    return table.summary()


def conform_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform both CSV directories to one typed schema, handling layout and timestamp format drift."""
    archives = ("export_lines", "drifted_export_lines")
    source_dirs = {
        name: tables.restore_export_archive(spark, data_dir, name) for name in archives
    }
    output_path = new_scratch_path(spark, "conformed")
    return conformed.conform_exports(
        spark, source_dirs, output_path, {"total_people": "bigint"}
    ).records


def build_visit_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the visit and person tables, latest release last, and return visits joined to names."""
    log_df = tables.visit_log(spark, data_dir)
    is_latest_release = col("release_id") == (
        log_df.agg(F.max("release_id")).first()[0] or 0
    )
    warehouse = VisitWarehouse(spark, new_scratch_path(spark, "warehouse"))
    for batch_filter in (~is_latest_release, is_latest_release):
        warehouse.load(log_df.filter(batch_filter))
    hot_ids = warehouse.check()
    visitor_cols = ["visitor_id", *VISITOR]
    visitee_cols = ["visitee_id", *VISITEE]
    output_cols = [
        "release_id",
        "uin",
        *visitor_cols,
        "visitor_since",
        *visitee_cols,
        "visitee_since",
    ]
    return warehouse.named_visits(hot_ids).select(*output_cols)
