"""Tests for table sinks under reruns, write failures and out-of-order updates."""

from datetime import date, datetime
from pathlib import Path

import pytest

from gatebook.analyses.amendments import get_log_as_of
from gatebook.operators.rows import RowCountError
from gatebook.plans.loading import build_visit_warehouse
from gatebook.schema import VISITEE, VISITOR
from gatebook.sinks.amended_log import AmendedLog
from gatebook.sinks.keyed_table import KeyedTable
from gatebook.sinks.monthly_table import MonthlyTable
from gatebook.sinks.strict_load import load_strict
from gatebook.sinks.warehouse import VisitWarehouse
from gatebook.sources.records import parse_records
from gatebook.sources.tables import (
    EXPORT_LINES_SCHEMA,
    MONTHLY_RELEASES_SCHEMA,
    VISIT_AMENDMENTS_SCHEMA,
    VISIT_LOG_SCHEMA,
)
from tests.builders import UPPER_HEADER, EdgeCaseTables, make_csv_line, make_df
from tests.comparison import assert_same_rows, connect_duckdb

KEY_VALUE_SCHEMA = "k STRING, v INT"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, ["k"], compact_after=3
    )


def test_latest_upsert_wins_before_and_after_compaction(spark, table):
    assert not table.exists() and table.read().collect() == []
    table.replace(
        make_df(
            spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 1), ("b", 1), ("b", 1), (None, 1)]
        )
    )
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 2), (None, 2)]))
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", None)]))
    expected_rows = [("a", None), ("b", 1), ("b", 1), (None, 2)]
    assert_same_rows(table.read(), expected_rows)
    assert table.superseded() == []

    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("c", 4)]))
    assert_same_rows(table.versions(), [*expected_rows, ("c", 4)])
    assert len(table.superseded()) == 4
    assert all(Path(path).exists() for path in table.superseded())


def test_failed_write_leaves_table_unchanged(spark, table):
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    failing_df = spark.range(8).selectExpr(
        "'a' AS k", "int(if(id = 7, raise_error('lost'), id)) AS v"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert_same_rows(table.read(), [("a", 1)])
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def make_amendment(amendment_id, day, uin, total_people=None, withdrawn=None):
    return {
        "amendment_id": amendment_id,
        "issued_at": datetime(2023, 7, day),
        "withdrawn": withdrawn,
        "uin": uin,
        "total_people": total_people,
    }


def test_stale_and_replayed_amendments_do_not_overwrite_newer_ones(spark, tmp_path):
    uins = ["KEPT", "KEPT", "CHANGED", "CHANGED", "GONE", "BACK", None]
    released_df = make_df(
        spark, VISIT_LOG_SCHEMA, [{"release_id": 1, "uin": uin} for uin in uins]
    )
    newer_batch = [
        make_amendment(1, 20, "CHANGED", 5),
        make_amendment(2, 20, "GONE", withdrawn=True),
        make_amendment(9, 20, "BACK", 6),
        make_amendment(4, 20, None, 7),
    ]
    older_batch = [
        make_amendment(5, 13, "CHANGED", 1),
        make_amendment(6, 13, "GONE", 2),
        make_amendment(7, 20, "BACK", withdrawn=True),
        make_amendment(8, 13, "NEW", 3),
    ]
    for batch in (newer_batch, older_batch, newer_batch + older_batch):
        log = AmendedLog(spark, str(tmp_path))
        log.initialize(released_df)
        log.apply(make_df(spark, VISIT_AMENDMENTS_SCHEMA, batch))
        if batch is newer_batch:
            log.compact()
    assert_same_rows(
        log.records().select("uin", "total_people", "amendment_id"),
        [("KEPT", None, None)] * 2
        + [(None, None, None), ("CHANGED", 5, 1), ("BACK", 6, 9), ("NEW", 3, 8)],
    )
    assert_same_rows(log.rejected().select("amendment_id"), [(4,)])


def test_applying_amendments_requires_initialized_log(spark, tmp_path):
    with pytest.raises(RuntimeError, match="initialize"):
        AmendedLog(spark, str(tmp_path)).apply(
            make_df(spark, VISIT_AMENDMENTS_SCHEMA, [])
        )


def test_log_as_of_excludes_later_releases_and_amendments(spark):
    log_df = make_df(
        spark, VISIT_LOG_SCHEMA, [{"release_id": n, "uin": f"U{n}"} for n in (1, 1, 2)]
    )
    release_rows = [
        {"release_id": n, "published_on": date(2023, 7, 12 + n)} for n in (1, 2)
    ]
    amendment_rows = [
        make_amendment(1, 13, "U1", 5),
        make_amendment(2, 14, "U1", withdrawn=True),
    ]
    releases_df = make_df(spark, MONTHLY_RELEASES_SCHEMA, release_rows)
    amendments_df = make_df(spark, VISIT_AMENDMENTS_SCHEMA, amendment_rows)
    for day, expected in {12: [], 13: [("U1", 5)], 14: [("U2", None)]}.items():
        snapshot_df = get_log_as_of(
            log_df, releases_df, amendments_df, date(2023, 7, day)
        )
        assert_same_rows(snapshot_df.select("uin", "total_people"), expected)


def test_publish_month_overwrites_only_target_partition(spark, tmp_path):
    def make_visits(*start_times):
        rows = [{"release_id": 1, "appt_start": start} for start in start_times]
        return parse_records(make_df(spark, VISIT_LOG_SCHEMA, rows))

    def list_june_files():
        return sorted(tmp_path.glob("*/appt_month=2022-06-01/*"))

    table = MonthlyTable(spark, str(tmp_path))
    for _ in range(2):
        table.publish(make_visits("6/1/2022 9:00", "7/1/2022 9:00", "junk", None))
    files_before = list_june_files()
    revised_df = make_visits(
        "6/2/2022 9:00", "6/3/2022 9:00", "7/2/2022 9:00", "7/31/2022 23:59", None
    )
    table.publish_month(revised_df, date(2022, 7, 15))
    monthly_counts = [(date(2022, 6, 1), 1), (date(2022, 7, 1), 2)]
    assert_same_rows(
        table.summary().select("appt_month", "records"), [*monthly_counts, (None, 2)]
    )
    table.publish_month(revised_df, None)
    assert_same_rows(
        table.summary().select("appt_month", "records"), [*monthly_counts, (None, 1)]
    )
    assert files_before and list_june_files() == files_before


def test_publish_month_with_empty_input_clears_partition(spark, tmp_path):
    rows = [
        {"release_id": 1, "appt_start": f"{month}/1/2022 9:00"} for month in (6, 7, 99)
    ]
    visits_df = parse_records(make_df(spark, VISIT_LOG_SCHEMA, rows))
    table = MonthlyTable(spark, str(tmp_path))
    table.publish(visits_df)
    table.publish_month(visits_df.limit(0), date(2022, 7, 1))
    assert_same_rows(table.read().select("appt_month"), [(date(2022, 6, 1),), (None,)])
    table.publish_month(visits_df.limit(0), None)
    assert_same_rows(table.read().select("appt_month"), [(date(2022, 6, 1),)])
    assert len(table.superseded()) == 2


def test_surrogate_keys_are_stable_across_crash_reload_and_backfill(
    spark, tmp_path, monkeypatch
):
    def make_release(release_id, *last_names):
        rows = [
            {"release_id": release_id, "last_name": n, "visitee_last_name": n}
            for n in last_names
        ]
        return make_df(spark, VISIT_LOG_SCHEMA, rows)

    def simulate_crash(_df):
        raise RuntimeError("power cut")

    warehouse = VisitWarehouse(spark, str(tmp_path))
    warehouse.load(make_release(2, "BIRCH", "BIRCH", None))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(warehouse.visits, "replace", simulate_crash)
        warehouse.load(make_release(1, "ALDER", "BIRCH"))
    warehouse.load(
        make_release(1, "ALDER", "BIRCH").union(make_release(2, "BIRCH", "BIRCH", None))
    )
    warehouse.check()
    columns = ("release_id", "visitor_id", "last_name", "visitor_since", "visitee_id")
    assert_same_rows(
        warehouse.named_visits().select(*columns),
        [(1, 2, "ALDER", 1, 2), (1, 1, "BIRCH", 1, 1), (2, None, None, None, None)]
        + [(2, 1, "BIRCH", 1, 1)] * 2,
    )
    warehouse.visitors.table.replace(
        warehouse.visitors.table.read().filter("visitor_id = 1")
    )
    with pytest.raises(RowCountError):
        warehouse.check()


def test_warehouse_accepts_empty_input_null_names_and_duplicate_rows_but_not_duplicate_ids(
    spark, tmp_path
):
    warehouse = VisitWarehouse(spark, str(tmp_path))
    warehouse.load(make_df(spark, VISIT_LOG_SCHEMA, []))
    assert warehouse.named_visits(warehouse.check()).isEmpty()
    # Synthetic names. An empty last name creates a dimension row; a null last name does not.
    names = [("ANN", None), (None, None), ("ANN", ""), (None, "ALDER"), (None, "ALDER")]
    rows = [
        {"release_id": 1, "first_name": first, "last_name": last}
        for first, last in names
    ]
    warehouse.load(make_df(spark, VISIT_LOG_SCHEMA, rows))
    columns = ("visitor_id", "first_name", "last_name")
    visitor_table = warehouse.visitors.table
    assert_same_rows(
        visitor_table.read().select(*columns), [(1, None, "ALDER"), (2, "ANN", "")]
    )
    assert_same_rows(
        warehouse.named_visits(warehouse.check()).select(*columns),
        [(None, None, None), (1, None, "ALDER")] * 2 + [(2, "ANN", "")],
    )
    visitor_table.upsert(
        visitor_table.read().filter("visitor_id = 1").replace("ALDER", "BIRCH")
    )
    with pytest.raises(RowCountError, match="visitor_id .* found 1"):
        warehouse.check()


@pytest.mark.usefixtures("as_at_scale")
def test_registering_earlier_release_returns_each_id_once_without_broadcast(
    spark, tmp_path
):
    visitor_dim = VisitWarehouse(spark, str(tmp_path)).visitors
    visitor_dim.register(
        make_df(spark, VISIT_LOG_SCHEMA, [{"release_id": 2, "last_name": "BIRCH"}])
    )
    earlier_rows = [{"release_id": 1, "last_name": name} for name in ("ALDER", "BIRCH")]
    ids_df = visitor_dim.register(make_df(spark, VISIT_LOG_SCHEMA, earlier_rows)).ids
    assert_same_rows(
        ids_df.select("visitor_id", "last_name"), [(1, "BIRCH"), (2, "ALDER")]
    )
    assert_same_rows(
        visitor_dim.table.read().select("visitor_id", "visitor_since"), [(1, 1), (2, 1)]
    )


@pytest.mark.usefixtures("as_at_scale")
def test_warehouse_round_trips_visit_log(spark, tmp_path):
    data_dir = str(EdgeCaseTables().write(tmp_path))
    warehouse_rows = build_visit_warehouse(spark, data_dir).collect()
    name_cols_by_role = {"visitor": VISITOR, "visitee": VISITEE}
    expected_cols_sql = ", ".join(
        f"if({name_cols[-1]} IS NULL, NULL, {expr})"
        for name_cols in name_cols_by_role.values()
        for expr in (
            *name_cols,
            f"min(release_id) OVER (PARTITION BY {', '.join(name_cols)})",
        )
    )
    assert_same_rows(
        [(*row[:2], *row[3:7], *row[8:]) for row in warehouse_rows],
        connect_duckdb(data_dir)
        .sql(f"SELECT release_id, uin, {expected_cols_sql} FROM visit_log")
        .fetchall(),
    )
    for role, name_cols in name_cols_by_role.items():
        ids, natural_keys = zip(
            *{
                (row[f"{role}_id"], tuple(row[c] for c in name_cols))
                for row in warehouse_rows
            }
        )
        assert len(ids) == len(set(ids)) == len(set(natural_keys))


def test_strict_load_casts_valid_records_and_quarantines_invalid_ones(spark, tmp_path):
    # Synthetic lines; all but the first are intentionally malformed.
    csv_lines = [
        make_csv_line(
            total_people=2, appt_start="6/1/2022 9:00", appt_end="N/A", toa="NO SCAN"
        ),
        make_csv_line(total_people="two", appt_end="soon"),
        make_csv_line(last_entry="soon"),
        "ALDER,ANN",
    ]
    rows = [
        ("a.csv", n, 1, text)
        for n, text in enumerate(["", UPPER_HEADER, *csv_lines], start=1)
    ]
    result = load_strict(
        make_df(spark, EXPORT_LINES_SCHEMA, rows), str(tmp_path / "load")
    )
    assert_same_rows(
        result.accepted.select(
            "line_no", "total_people", "appt_start", "appt_end", "toa"
        ),
        [(3, 2, datetime(2022, 6, 1, 9), None, None)],
    )
    assert_same_rows(
        result.quarantine.drop("file_name"),
        [
            (4, "appt_end", csv_lines[1]),
            (5, "total_people", csv_lines[2]),
            (6, "field_count", csv_lines[3]),
        ],
    )
