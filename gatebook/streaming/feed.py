"""Streaming aggregations over the live feed of visit messages.

Messages can be duplicated or arrive hours or days late. These jobs use no watermark, so late data
is never dropped. Each job keeps running totals in the state store, and each micro-batch writes the
updated totals rather than increments. Replaying a batch after a crash is therefore idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, lag, window
from pyspark.sql.streaming import StreamingQuery

from gatebook.analyses.distributions import LATENESS_BINS
from gatebook.analyses.rankings import PAIR_NAME_COLUMNS, DEFAULT_TOP_K, count_visits
from gatebook.analyses.records import arrivals
from gatebook.functions.bins import Bins
from gatebook.functions.measures import has_visitor, lateness_minutes
from gatebook.operators.histogram import count_bins, fill_empty_bins
from gatebook.operators.ranking import top_k
from gatebook.schema import VISITOR
from gatebook.sinks.key_set import PartitionedKeySet
from gatebook.sinks.keyed_table import KeyedTable
from gatebook.streaming.launch import start_query
from gatebook.workspace import cached


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate messages by ``message_id``, however late the duplicates arrive.

    Streaming ``dropDuplicates`` shuffles every duplicate to the task that owns the id, so messages
    are first deduplicated map-side, without state or a shuffle. A heavily duplicated message then
    sends that task only one row per Arrow batch, and each id is stored in state once.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["message_id"]
            yield batch.take(pc.index_in(ids.unique(), value_set=ids))

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates(
        ["message_id"]
    )


def _build_string_schema(column_names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} STRING" for name in column_names)


class FeedJob(ABC):
    """Base class for feed jobs. A new instance resumes from the table and checkpoint in ``folder``.

    Attributes:
        reads: The feed columns that the job requires, in addition to ``message_id``.
        schema: The schema of the output table.
        keys: The primary key columns of the output table.
    """

    reads: tuple[str, ...]
    schema: str
    keys: tuple[str, ...]
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._checkpoint = f"{folder}/checkpoint"
        self.table = KeyedTable(spark, f"{folder}/table", self.schema, self.keys)

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start consuming the ``feed`` stream. See ``start_query`` for ``interval``."""
        totals = self.totals(
            deduplicate_messages(feed.select("message_id", *self.reads))
        )
        writer = totals.writeStream.outputMode(self.output_mode)
        writer = writer.foreachBatch(lambda updates, _batch_id: self.store(updates))
        return start_query(self._spark, writer, self._checkpoint, interval)

    @abstractmethod
    def totals(self, messages: DataFrame) -> DataFrame:
        """Define the streaming aggregation."""

    def store(self, updates: DataFrame) -> None:
        """Write the totals updated by a micro-batch to the table."""
        self.table.upsert(updates)

    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""
        return self.table.read()


class TopPairs(FeedJob):
    """Maintains the ``k`` most frequent visitor-visitee pairs."""

    reads = keys = PAIR_NAME_COLUMNS
    schema = f"{_build_string_schema(PAIR_NAME_COLUMNS)}, count BIGINT"

    def __init__(
        self, spark: SparkSession, folder: str, k: int = DEFAULT_TOP_K
    ) -> None:
        super().__init__(spark, folder)
        self._k = k

    def totals(self, messages: DataFrame) -> DataFrame:
        return count_visits(messages, PAIR_NAME_COLUMNS)

    def store(self, updates: DataFrame) -> None:
        """Merge the updates into the stored top k. Counts only grow, so no other pair can qualify."""
        candidates = top_k(updates, PAIR_NAME_COLUMNS, self._k).unionByName(
            self.table.read()
        )
        latest_counts = candidates.groupBy(*PAIR_NAME_COLUMNS).agg(
            F.max("count").alias("count")
        )
        self.table.replace(top_k(latest_counts, PAIR_NAME_COLUMNS, self._k))


class LatenessHistogram(FeedJob):
    """Maintains a histogram of lateness in minutes."""

    reads = ("toa", "appt_start")
    schema = "bin INT, lo DOUBLE, hi DOUBLE, count BIGINT"
    keys = ("bin",)
    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, folder: str, bins: Bins = LATENESS_BINS
    ) -> None:
        super().__init__(spark, folder)
        self._bins = bins

    def totals(self, messages: DataFrame) -> DataFrame:
        return count_bins(messages, lateness_minutes(), self._bins)

    def store(self, updates: DataFrame) -> None:
        self.table.replace(fill_empty_bins(updates, self._bins.edge_array()))

    def result(self) -> DataFrame:
        histogram = self.table.read()
        return (
            histogram
            if self.table.exists()
            else fill_empty_bins(histogram, self._bins.edge_array())
        )


class HourlyArrivals(FeedJob):
    """Counts arrivals, late visitors and messages delayed over an hour, per gate and clock hour."""

    reads = ("poa", "toa", "appt_start", "sent_at")
    schema = (
        "poa STRING, hour_start TIMESTAMP_NTZ, "
        "arrivals BIGINT, late_visitors BIGINT, delayed_messages BIGINT"
    )
    keys = ("poa", "hour_start")

    def totals(self, messages: DataFrame) -> DataFrame:
        return (
            messages.filter(isnotnull("toa"))
            .groupBy("poa", window("toa", "1 hour")["start"].alias("hour_start"))
            .agg(
                count("*").alias("arrivals"),
                expr("count_if(toa > appt_start) AS late_visitors"),
                expr("count_if(sent_at > toa + INTERVAL 1 HOUR) AS delayed_messages"),
            )
        )


class FirstTimeVisitors(FeedJob):
    """Tracks arriving visitors who have no arrival in the typed ``released`` log.

    The set of known visitors is persisted on the first run and never updated. Each micro-batch
    reads only the buckets that its own visitors hash to.
    """

    reads = (*VISITOR, "toa")
    schema = (
        f"{_build_string_schema(VISITOR)}, first_arrival TIMESTAMP_NTZ, arrivals BIGINT"
    )
    keys = VISITOR

    def __init__(self, spark: SparkSession, folder: str, released: DataFrame) -> None:
        super().__init__(spark, folder)
        known_visitors = arrivals(released.filter(has_visitor())).select(*VISITOR)
        self._known = PartitionedKeySet(
            spark, f"{folder}/known-visitors", known_visitors
        )

    def totals(self, messages: DataFrame) -> DataFrame:
        return (
            messages.filter(has_visitor() & isnotnull("toa"))
            .groupBy(*VISITOR)
            .agg(F.min("toa").alias("first_arrival"), count("*").alias("arrivals"))
        )

    def store(self, updates: DataFrame) -> None:
        """Upsert the visitors who are not in the known set.

        Counting gives Spark the batch size, so a small batch avoids shuffling the known visitors.
        """
        with cached(updates):
            if updates.count():
                self.table.upsert(self._known.strangers(updates))


class ArrivalWaves(FeedJob):
    """Sessionizes each party's arrivals, splitting on gaps of more than ``gap_minutes``.

    State is kept in tumbling windows as long as the gap, so arrivals in one window always share a
    session. These windows only grow and are partially aggregated before the shuffle. Spark's
    session windows would send all of a party's arrivals to one task and, without a watermark,
    re-emit every session in every micro-batch.
    """

    reads = ("uin", "toa")
    schema = (
        "uin STRING, slot TIMESTAMP_NTZ, "
        "first_arrival TIMESTAMP_NTZ, last_arrival TIMESTAMP_NTZ, arrivals BIGINT"
    )
    keys = ("uin", "slot")

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 15) -> None:
        super().__init__(spark, folder)
        self._gap = f"{gap_minutes} minutes"

    def totals(self, messages: DataFrame) -> DataFrame:
        return (
            messages.dropna(subset=["uin", "toa"])
            .groupBy("uin", window("toa", self._gap)["start"].alias("slot"))
            .agg(
                F.min("toa").alias("first_arrival"),
                F.max("toa").alias("last_arrival"),
                count("*").alias("arrivals"),
            )
        )

    def result(self) -> DataFrame:
        """Merge adjacent windows into sessions on read, so a late message can bridge two sessions.

        The number of windows per party is bounded regardless of its size: 96 a day at 15 minutes.
        """
        party_window = Window.partitionBy("uin").orderBy("slot")
        arrival_gap = col("first_arrival") - lag("last_arrival").over(party_window)
        return (
            self.table.read()
            .withColumn("opens_wave", arrival_gap > expr(f"INTERVAL {self._gap}"))
            .withColumn("wave", count_if("opens_wave").over(party_window))
            .groupBy("uin", "wave")
            .agg(
                F.min("first_arrival").alias("first_arrival"),
                F.max("last_arrival").alias("last_arrival"),
                F.sum("arrivals").alias("arrivals"),
            )
            .drop("wave")
        )
