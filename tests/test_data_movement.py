"""Shuffle and scan costs of expensive jobs with auto-broadcast disabled. All data is synthetic."""

import random
import re
from datetime import date, datetime

import pytest

from gatebook.analyses.amendments import build_change_feed, get_log_as_of
from gatebook.operators.graph.bipartite import (
    LEFT,
    RIGHT,
    BipartiteGraph,
    shortest_distances,
    pagerank_gains,
)
from gatebook.operators.joins import HotKeys
from gatebook.operators.overlap import tile_join_sides
from gatebook.plans import loading, quality
from gatebook.schema import VISITOR
from gatebook.sinks.amended_log import AmendedLog
from gatebook.sinks.key_set import PartitionedKeySet
from gatebook.sinks.warehouse import VisitWarehouse
from gatebook.sources.tables import (
    MONTHLY_RELEASES_SCHEMA,
    VISIT_AMENDMENTS_SCHEMA,
    VISIT_LOG_SCHEMA,
)
from gatebook.workspace import materialize
from tests.builders import make_df
from tests.comparison import assert_same_rows, get_physical_plan
from tests.scale import count_rows_read, get_shuffle_write_bytes, written_plans

pytestmark = pytest.mark.usefixtures("as_at_scale")


def assert_bucketed_joins_avoid_shuffle(plans: list[str]) -> None:
    """Assert that every bucketed table scan feeds a join with no shuffle or sort in between."""
    nodes = re.findall(
        r"Join|Exchange|Sort |FileScan parquet [\w.]*gatebook_", "\n".join(plans)
    )
    scan_parents = [
        nodes[n - 1] for n, node in enumerate(nodes) if node.startswith("FileScan")
    ]
    assert set(scan_parents) == {"Join"}


def test_salts_every_hot_key_when_there_are_many(spark, configure):
    configure({"spark.sql.shuffle.partitions": "600"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    counts = spark.range(3000, numPartitions=1).selectExpr(
        "id", "if(id < 1200, 10000, 1) AS n"
    )
    salted_keys = counts.filter(HotKeys(counts, ["id"], weight="n").lanes(["id"]) > 1)
    assert_same_rows(salted_keys.selectExpr("count(*)", "max(id)"), [(1200, 1199)])


def test_tiled_join_replicates_candidates_only_for_additional_query_blocks(spark):
    df = spark.range(200).selectExpr("id % 2 AS item", "struct(id AS owner) AS offer")
    queries, candidates = tile_join_sides(
        df.selectExpr("*", "offer.owner = 1 AS seeks"), ["item"]
    )
    assert_same_rows(candidates.groupBy("item").count(), [(1, 100)])
    assert candidates.groupBy("tile").count().filter("count > 10").isEmpty()
    assert queries.join(candidates, ["item", "tile"]).count() == 100


def test_amendments_do_not_shuffle_or_rewrite_stored_log(spark, tmp_path):
    uins = [*[None] * 100, *["HOT"] * 100, *map(str, range(100))]
    log = AmendedLog(spark, str(tmp_path))
    rows = [{"uin": uin, "post": str(n)} for n, uin in enumerate(uins)]
    log.initialize(make_df(spark, VISIT_LOG_SCHEMA, rows))
    files = sorted(tmp_path.glob("released/rows/*.parquet"))
    skewed_df = spark.read.parquet(*map(str, files)).filter(
        "uin IS NULL OR uin = 'HOT'"
    )
    assert (
        skewed_df.groupBy("uin", "_metadata.file_name")
        .count()
        .filter("count > 50")
        .isEmpty()
    )

    amendment = {"amendment_id": 1, "issued_at": datetime(2023, 7, 1), "uin": "HOT"}
    with written_plans() as plans:
        log.apply(make_df(spark, VISIT_AMENDMENTS_SCHEMA, [amendment]))
    records = log.records()
    assert len(records.collect()) == 201
    assert not any("FileScan" in plan for plan in plans)
    assert_bucketed_joins_avoid_shuffle([get_physical_plan(records)])
    assert sorted(tmp_path.glob("released/rows/*.parquet")) == files


NOTE_BYTES = 4_000


@pytest.fixture
def noted_log(spark, tmp_path):
    """Return a 600-record visit log with a long, incompressible ``meeting_room`` in each row."""
    rng = random.Random(1)
    rows = [
        {
            "release_id": n % 2,
            "uin": str(n),
            "last_name": rng.choice([None, "HOT", str(n)]),
            "visitee_last_name": rng.choice([None, "HOT", str(n % 50)]),
            "meeting_room": rng.randbytes(NOTE_BYTES // 2).hex(),
        }
        for n in range(600)
    ]
    make_df(spark, VISIT_LOG_SCHEMA, rows).write.parquet(str(tmp_path / "log"))
    return spark.read.parquet(str(tmp_path / "log"))


def test_warehouse_load_shuffles_names_but_not_full_rows(
    spark, tmp_path, noted_log, monkeypatch
):
    monkeypatch.setattr("gatebook.operators.bucketed.ROWS_PER_RUN", 8, raising=False)
    warehouse = VisitWarehouse(spark, str(tmp_path / "warehouse"))
    bytes_before = get_shuffle_write_bytes(spark)
    warehouse.load(noted_log)
    assert (
        0
        < get_shuffle_write_bytes(spark) - bytes_before
        < noted_log.count() * NOTE_BYTES / 5
    )
    assert_same_rows(
        warehouse.named_visits().select(*noted_log.columns), noted_log.collect()
    )


def test_warehouse_counts_names_and_ids_only_once(spark, tmp_path):
    rows = [{"release_id": 1, "last_name": "HOT", "visitee_last_name": "HOT"}] * 2000
    make_df(spark, VISIT_LOG_SCHEMA, rows).write.parquet(
        str(tmp_path / "visit_log.parquet")
    )
    rows_read = count_rows_read(
        spark, lambda: loading.build_visit_warehouse(spark, str(tmp_path)).collect()
    )
    # Scans: find the latest release (1), register names (2), write (3), validate (2), read back (1).
    assert rows_read // len(rows) == 9


def test_incremental_batch_looks_up_only_its_own_dimension_rows(
    spark, tmp_path, noted_log
):
    dimension = VisitWarehouse(spark, str(tmp_path / "warehouse")).visitors
    dimension.register(noted_log)
    next_batch = [{"release_id": 2, "last_name": name} for name in ("HOT", "NEW", None)]
    ids = dimension.register(make_df(spark, VISIT_LOG_SCHEMA, next_batch)).ids
    stored_ids = (
        dimension.table.read()
        .filter("last_name IN ('HOT', 'NEW')")
        .select(*ids.columns)
    )
    assert_same_rows(ids, stored_ids.collect())
    assert 2 <= count_rows_read(spark, ids.collect) <= 4
    assert count_rows_read(spark, dimension.table.read) == 0


def test_warehouse_salts_hot_and_null_names(spark, tmp_path, noted_log):
    warehouse = VisitWarehouse(spark, str(tmp_path / "warehouse"))
    with written_plans() as plans:
        warehouse.load(noted_log)
    is_skewed = "last_name IS NULL OR last_name = 'HOT'"
    name_hashes = (
        noted_log.filter(is_skewed)
        .selectExpr(f"xxhash64({', '.join(VISITOR)})")
        .distinct()
    )
    assert all(str(name_hash) in plans[-1] for (name_hash,) in name_hashes.collect())
    hot_keys = warehouse.check()
    skewed_df = warehouse.named_visits(hot_keys).filter(is_skewed)
    salted_df = skewed_df.filter(hot_keys["visitor_id"].lanes(["visitor_id"]) > 1)
    assert salted_df.count() == noted_log.filter(is_skewed).count()
    plan = get_physical_plan(
        warehouse.named_visits(hot_keys).select("uin", "last_name", "visitee_since")
    )
    assert "_lane" in plan and "meeting_room" not in plan


def make_party_size_amendments(spark, log):
    """Build amendments that set ``total_people`` on the first twenty records."""
    overrides = {"issued_at": datetime(2023, 7, 1), "total_people": 2}
    records = log.filter("int(uin) < 20").drop("release_id").collect()
    rows = [
        {**row.asDict(), **overrides, "amendment_id": int(row.uin)} for row in records
    ]
    return make_df(spark, VISIT_AMENDMENTS_SCHEMA, rows)


def test_change_feed_shuffles_only_amended_records(spark, noted_log):
    amendments = make_party_size_amendments(spark, noted_log)
    bytes_before = get_shuffle_write_bytes(spark)
    changes = build_change_feed(noted_log, amendments).select(
        "prior_rows", "action", "changed_columns"
    )
    assert_same_rows(changes, [(1, "update", ["total_people"])] * 20)
    assert (
        0
        < get_shuffle_write_bytes(spark) - bytes_before
        < noted_log.count() * NOTE_BYTES / 2
    )


def test_as_of_snapshot_shuffles_only_amended_records(spark, noted_log, configure):
    as_of_date = date(2023, 7, 1)
    release_rows = [{"release_id": n, "published_on": as_of_date} for n in (0, 1)]
    releases = materialize(
        make_df(spark, MONTHLY_RELEASES_SCHEMA, release_rows).coalesce(1), "releases"
    )
    # High enough to broadcast the releases table, which is small at any scale, but not the amended keys.
    configure({"spark.sql.autoBroadcastJoinThreshold": "600"})
    amendments = make_party_size_amendments(spark, noted_log)
    bytes_before = get_shuffle_write_bytes(spark)
    snapshot = get_log_as_of(noted_log, releases, amendments, as_of_date)
    expected = noted_log.selectExpr("uin", "meeting_room", "if(int(uin) < 20, 2, NULL)")
    assert_same_rows(
        snapshot.select("uin", "meeting_room", "total_people"), expected.collect()
    )
    assert (
        0
        < get_shuffle_write_bytes(spark) - bytes_before
        < noted_log.count() * NOTE_BYTES / 2
    )


def test_saturated_key_filter_does_not_change_results(spark, noted_log, monkeypatch):
    monkeypatch.setattr("gatebook.operators.key_filter.MAX_WORDS", 1)
    as_of_date = date(2023, 7, 1)
    amendments = make_party_size_amendments(spark, noted_log)
    release_rows = [{"release_id": n, "published_on": as_of_date} for n in (0, 1)]
    snapshot = get_log_as_of(
        noted_log,
        make_df(spark, MONTHLY_RELEASES_SCHEMA, release_rows),
        amendments,
        as_of_date,
    )
    expected = [(str(n), n if n < 20 else None) for n in range(600)]
    assert_same_rows(snapshot.select("uin", "amendment_id"), expected)
    changes = build_change_feed(noted_log, amendments).select(
        "amendment_id", "prior_rows"
    )
    assert_same_rows(changes, [(n, 1) for n in range(20)])


def make_graph(spark, edges):
    schema = f"{LEFT} BIGINT, {RIGHT} BIGINT, weight BIGINT, members BIGINT"
    return BipartiteGraph(make_df(spark, schema, [(a, b, 1, 1) for a, b in edges]))


def test_pagerank_shuffles_only_ranks(spark):
    rng = random.Random(1)
    graph = make_graph(
        spark, {(n, -rng.choice([1, 1, 2, 3, 4])) for n in [*range(60)] * 2}
    )
    with written_plans() as plans:
        pagerank_gains(graph, iterations=3, damping=0.85)
    assert_bucketed_joins_avoid_shuffle(plans)


def test_bfs_scans_fewer_edges_in_later_iterations(spark):
    graph = make_graph(spark, [(n, -n - step) for n in range(1, 9) for step in (0, 1)])
    with written_plans() as plans:
        distances = shortest_distances(graph, make_df(spark, "node BIGINT", [(-1,)]))
    assert_same_rows(distances, [(n, n) for n in range(1, 9)])
    assert_bucketed_joins_avoid_shuffle(plans)
    scanned_paths = re.findall(r"file:[^\]]*/rows", "\n".join(plans))
    first_count, last_count = (
        spark.read.parquet(scanned_paths[n]).count() for n in (0, -1)
    )
    assert first_count == 16 and last_count <= 4


def test_single_key_lookup_reads_one_bucket(spark, tmp_path):
    keys = make_df(spark, "name STRING", [(None,), *((str(n),) for n in range(400))])
    key_set = PartitionedKeySet(spark, str(tmp_path / "keys"), keys)
    assert 0 < key_set.near(keys.filter("name = '7'")).count() < 100
    lookup_keys = make_df(spark, "name STRING", [(None,), ("7",), ("new",)])
    assert_same_rows(key_set.strangers(lookup_keys), [("new",)])


def test_header_audit_does_not_sort_lines(spark, data_root):
    with written_plans() as plans:
        audit = quality.export_header_audit(spark, str(data_root / "sf0.001"))
    assert plans and not any("Sort" in plan for plan in plans)
    assert "LessThanOrEqual(line_no" in get_physical_plan(audit)
