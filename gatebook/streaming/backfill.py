"""Backfill a streaming job from historical data.

The history is copied unchanged to the job's inbox in a few deliveries, and the job runs to
completion after each one. This bounds the batch size and leaves a checkpoint from which live
ingestion can continue. An interrupted backfill resumes when rerun on the same folder.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id, ntile
from pyspark.sql.streaming import StreamingQuery

from gatebook.folders import HadoopFolder
from gatebook.operators.joins import HotKeys, skew_join
from gatebook.sources.archive import restore_exports
from gatebook.sources.inbox import create_inbox_reader
from gatebook.streaming.ingest import ExportIngest
from gatebook.workspace import materialize

DEFAULT_NUM_DELIVERIES = 3


def backfill_rows(
    df: DataFrame,
    folder: str,
    start: Callable[[DataFrame], StreamingQuery],
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> None:
    """Deliver all of ``df`` to ``<folder>/inbox``, calling ``start`` after each delivery.

    Rows are assigned round-robin, so deliveries are evenly sized regardless of data skew.
    """
    with_delivery = df.withColumn(
        "delivery", monotonically_increasing_id() % num_deliveries
    )
    reader = create_inbox_reader(df.sparkSession, df.schema)
    _process_staged_deliveries(
        HadoopFolder(df.sparkSession, folder),
        stage=with_delivery.write.partitionBy("delivery").parquet,
        start=lambda inbox: start(reader.parquet(inbox)),
    )


def backfill_exports(
    lines: DataFrame,
    releases: DataFrame,
    folder: str,
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> ExportIngest:
    """Ingest the archived files in publication order, with files from unlisted releases last."""
    spark = lines.sparkSession

    def stage(path: str) -> None:
        restore_exports(
            _assign_deliveries(lines, releases, num_deliveries),
            path,
            subfolders=["delivery"],
        )

    def create_job(inbox: str) -> ExportIngest:
        return ExportIngest(spark, inbox, folder)

    return create_job(
        _process_staged_deliveries(
            HadoopFolder(spark, folder), stage, lambda inbox: create_job(inbox).start()
        )
    )


def _assign_deliveries(
    lines: DataFrame, releases: DataFrame, num_deliveries: int
) -> DataFrame:
    """Add each file's ``delivery`` to its lines. Only ``releases`` is sorted in a single task."""
    delivery_number = ntile(num_deliveries).over(
        Window.orderBy("published_on", "release_id")
    )
    files = materialize(
        lines.groupBy("file_name", "release_id")
        .count()
        .join(
            releases.select("release_id", delivery_number.alias("turn")),
            "release_id",
            "left",
        )
        .groupBy("file_name")
        .agg(
            coalesce(F.min("turn"), lit(num_deliveries + 1)).alias("delivery"),
            F.sum("count").alias("lines"),
        ),
        "files",
    )
    hot_keys = HotKeys(files, ["file_name"], weight="lines")
    return skew_join(lines, files, ["file_name"], hot=hot_keys, spread_by="line_no")


def _process_staged_deliveries(
    folder: HadoopFolder,
    stage: Callable[[str], None],
    start: Callable[[str], StreamingQuery],
) -> str:
    """Move each staged delivery to the inbox and run the job on it. Return the inbox path.

    If none are pending the job still runs once, in case it was interrupted during the last one.
    """
    staging = folder / "staging" / "ready"
    inbox = folder / "inbox"
    staging.build_once(stage)
    if not inbox.exists():
        inbox.create()
    pending = [name for name in staging.names() if name.startswith("delivery=")]
    for name in sorted(pending, key=lambda name: int(name.removeprefix("delivery="))):
        (staging / name).move_to(inbox / name)
        start(inbox.path).awaitTermination()
    if not pending:
        start(inbox.path).awaitTermination()
    return inbox.path
