"""Streaming jobs under restarts, crashes, resends and very late deliveries."""

import os
from datetime import datetime, timedelta
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gatebook.sinks.amended_log import AmendedLog
from gatebook.sources.inbox import create_inbox_reader
from gatebook.sources.tables import (
    VISIT_AMENDMENTS_SCHEMA,
    VISIT_FEED_SCHEMA,
    VISIT_LOG_SCHEMA,
)
from gatebook.streaming.amendments import start_amendment_stream
from gatebook.streaming.backfill import backfill_rows
from gatebook.streaming.feed import (
    ArrivalWaves,
    FirstTimeVisitors,
    HourlyArrivals,
    LatenessHistogram,
    TopPairs,
)
from gatebook.streaming.ingest import ExportIngest
from gatebook.streaming.launch import start_query
from tests.builders import make_arrow_table, make_df, write_csv
from tests.comparison import assert_same_rows

NINE_AM = datetime(2023, 6, 1, 9)


def at(minutes):
    return NINE_AM + timedelta(minutes=minutes)


def make_message(number, minutes=0, last_name="ALDER"):
    times = {"sent_at": at(minutes), "toa": at(minutes), "appt_start": NINE_AM}
    return {"message_id": number, "uin": "U1", "last_name": last_name, **times}


@pytest.fixture
def deliver(spark, tmp_path):
    """Put messages into the inbox, run a new instance of the job on it, and give its result."""
    inbox, numbers = tmp_path / "inbox", count()
    inbox.mkdir()

    def run(kind, *messages, **parameters):
        if messages:
            pq.write_table(
                make_arrow_table(VISIT_FEED_SCHEMA, messages),
                inbox / f"{next(numbers)}.parquet",
            )
        job = kind(spark, str(tmp_path / "job"), **parameters)
        job.start(
            create_inbox_reader(spark, VISIT_FEED_SCHEMA).parquet(str(inbox))
        ).awaitTermination()
        return job.result()

    return run


def test_a_late_message_unites_two_waves(deliver):
    waves = deliver(
        ArrivalWaves, make_message(1, 1), make_message(2, 31), make_message(3, 10**6)
    )
    last = ("U1", at(10**6), at(10**6), 1)
    assert_same_rows(waves, [("U1", at(1), at(1), 1), ("U1", at(31), at(31), 1), last])
    waves = deliver(ArrivalWaves, make_message(4, 16), make_message(1, 1))
    assert_same_rows(waves, [("U1", at(1), at(31), 3), last])


def test_a_flood_of_one_message_is_thinned_before_the_only_store_of_ids(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    flood = [make_message(2**60)] * 500 + [
        make_message(2**60 + 1),
        make_message(2**60),
        make_message(3),
    ]
    pq.write_table(make_arrow_table(VISIT_FEED_SCHEMA, flood), inbox / "flood.parquet")
    job = HourlyArrivals(spark, str(tmp_path / "job"))
    query = job.start(create_inbox_reader(spark, VISIT_FEED_SCHEMA).parquet(str(inbox)))
    query.awaitTermination()
    stores = query.recentProgress[0].stateOperators
    (ids,) = (store for store in stores if store.operatorName == "dedupe")
    assert (ids.numRowsTotal, ids.customMetrics["numDroppedDuplicateRows"]) == (3, 0)
    assert_same_rows(job.result().select("arrivals"), [(3,)])


def test_a_pair_outside_the_top_keeps_its_count(deliver):
    def leader(*messages):
        return deliver(TopPairs, *messages, k=1).select("last_name", "count")

    birch = [make_message(number, last_name="BIRCH") for number in (7, 8, 9)]
    assert_same_rows(
        leader(make_message(1), make_message(2), *birch[:2], birch[0]), [("ALDER", 2)]
    )
    assert_same_rows(leader(birch[2], make_message(1)), [("BIRCH", 3)])


@pytest.mark.parametrize(
    ("kind", "column"),
    [
        (HourlyArrivals, "arrivals"),
        (TopPairs, "count"),
        (LatenessHistogram, "count"),
        (ArrivalWaves, "arrivals"),
        (FirstTimeVisitors, "arrivals"),
    ],
)
def test_a_batch_replayed_after_a_crash_counts_once(spark, deliver, kind, column):
    class CrashesAfterStoring(kind):
        def store(self, changed):
            super().store(changed)
            raise RuntimeError("power cut")

    if kind is FirstTimeVisitors:
        deliver = partial(
            deliver,
            released=make_df(spark, VISIT_FEED_SCHEMA, [make_message(0, 0, "BIRCH")]),
        )
    deliver(kind, make_message(1))
    with pytest.raises(StreamingQueryException, match="power cut"):
        deliver(CrashesAfterStoring, make_message(2), make_message(3), make_message(1))
    result = deliver(kind, make_message(3), make_message(4))
    assert_same_rows(result.select(column).filter(f"{column} > 0"), [(4,)])


def test_amendments_replayed_after_a_crash_apply_once(spark, tmp_path):
    class CrashesAfterApplying(AmendedLog):
        def apply(self, amendments):
            super().apply(amendments)
            raise RuntimeError("power cut")

    def follow(kind, *amendments):
        rows = [
            {"amendment_id": n, "issued_at": at(n), "uin": uin} for n, uin in amendments
        ]
        pq.write_table(
            make_arrow_table(VISIT_AMENDMENTS_SCHEMA, rows),
            inbox / f"{kind.__name__}.parquet",
        )
        log = kind(spark, str(tmp_path / "log"))
        log.initialize(make_df(spark, VISIT_LOG_SCHEMA, [{"uin": "U0"}, {"uin": "U1"}]))
        stream = create_inbox_reader(spark, VISIT_AMENDMENTS_SCHEMA).parquet(str(inbox))
        start_amendment_stream(
            stream, log, str(tmp_path / "checkpoint")
        ).awaitTermination()
        return log

    inbox = tmp_path / "inbox"
    inbox.mkdir()
    with pytest.raises(StreamingQueryException, match="power cut"):
        follow(CrashesAfterApplying, (5, "U1"), (6, "U2"), (7, None))
    log = follow(AmendedLog, (1, "U1"), (8, "U2"))
    assert_same_rows(
        log.records().select("uin", "amendment_id"),
        [("U0", None), ("U1", 5), ("U2", 8)],
    )
    assert_same_rows(log.rejected().select("amendment_id"), [(7,)])


def test_a_stopped_backfill_goes_on_where_it_was(spark, tmp_path):
    starts, table = count(1), str(tmp_path / "table")

    def start(stream):
        if next(starts) in (2, 3):
            raise RuntimeError("power cut")
        return start_query(
            spark,
            stream.writeStream.option("path", table),
            str(tmp_path / "checkpoint"),
        )

    unreadable = spark.range(9).selectExpr(
        "if(id = 5, raise_error('power cut'), id) AS id"
    )
    for rows in (unreadable, spark.range(9), spark.range(9)):
        with pytest.raises(Exception, match="power cut"):
            backfill_rows(rows, str(tmp_path), start)
    backfill_rows(spark.range(9), str(tmp_path), start)
    assert_same_rows(spark.read.parquet(table), [(number,) for number in range(9)])


def test_starting_a_job_leaves_the_session_settings_alone(spark, deliver):
    before = spark.conf.getAll
    deliver(HourlyArrivals)
    assert spark.conf.getAll == before


def test_each_file_is_ingested_once_even_if_it_looks_old(spark, tmp_path):
    def ingest():
        job = ExportIngest(spark, str(inbox), str(tmp_path / "job"))
        job.start().awaitTermination()
        return job.records().select("file_name", "last_name")

    inbox = tmp_path / "inbox"
    inbox.mkdir()
    write_csv(inbox / "july.csv", "ALDER", "ALDER")
    july = [("july.csv", "ALDER")] * 2
    assert_same_rows(ingest(), july)
    write_csv(inbox / "june.csv", "BIRCH")
    os.utime(inbox / "june.csv", (10**9, 10**9))
    for _ in range(2):
        assert_same_rows(ingest(), [*july, ("june.csv", "BIRCH")])
