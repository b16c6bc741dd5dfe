"""Start streaming queries with shared trigger and state store defaults."""

from threading import Lock

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gatebook.session import is_local, session_settings

# State never expires, so use RocksDB to keep it on executor disks rather than on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = Lock()


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that resumes from ``checkpoint``.

    With a trigger ``interval`` such as ``"1 minute"``, it runs until stopped. Without one, it
    processes the available data and terminates, which suits scheduled runs. A query copies the
    session config at startup, so defaults for unset state options are applied only while it starts.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    defaults = dict(_STATE_STORE_DEFAULTS)
    if is_local(spark):
        # State partitions are never coalesced, and the default of 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _query_start_lock:
        missing_settings = {
            key: defaults[key] for key in defaults if not spark.conf.get(key, None)
        }
        with session_settings(spark, missing_settings):
            return (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**trigger)
                .start()
            )
