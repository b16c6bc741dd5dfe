import numpy as np
import pytest

from gatebook.llm import plans
from gatebook.llm.neighbours import (
    CrossPolytopeHash,
    VectorIndex,
    hadamard_transform,
    compute_recall,
)
from tests.comparison import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.texts import fetch_sql_rows, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(rows: list[tuple], query_ids: list[int], k: int = 5) -> list[tuple]:
    ids = np.array([vec_id for vec_id, _ in rows])
    unit_vectors = np.array([vector / np.linalg.norm(vector) for _, vector in rows])
    neighbours = []
    for query_id in query_ids:
        scores = (unit_vectors * unit_vectors[ids == query_id]).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        neighbours += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        ]
    return neighbours


def test_hadamard_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert hadamard_transform(np.eye(8)) == pytest.approx(
        np.kron(h2, np.kron(h2, h2)) / np.sqrt(8)
    )


def test_probes_are_ordered_by_nearest_signed_axis():
    vectors = np.random.default_rng(1).normal(size=(50, 16))
    hash_family = CrossPolytopeHash(width=16, bits=5, tables=1)
    rotated = hash_family.rotate(vectors, 0, 0)
    assert rotated @ rotated.T == pytest.approx(vectors @ vectors.T)
    ranked_axes = np.argsort(-np.hstack([rotated, -rotated]), axis=1)
    assert (hash_family.probes(vectors, 3)[:, 0] == ranked_axes[:, :3]).all()


def test_concatenated_hashes_probe_each_bucket_once_in_consistent_order():
    vectors = np.random.default_rng(2).normal(size=(5, 16))
    hash_family = CrossPolytopeHash(width=16, bits=8, tables=2)
    all_probes = hash_family.probes(vectors, 999)
    assert (np.sort(all_probes.reshape(5, -1)) == np.arange(512)).all()
    assert (all_probes[:, :, :7] == hash_family.probes(vectors, 7)).all()


def test_nearest_vectors_meets_recall_target_with_exact_scores(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = fetch_sql_rows("SELECT vec_id, embedding FROM embeddings", data_dir)
    exact = brute_force_knn(rows, [vec_id for vec_id, _ in rows if vec_id % 50 == 0])
    actual = {
        (q, v): score
        for q, _, v, score in collect_rows(plans.nearest_vectors(spark, data_dir))
    }
    errors = [abs(actual[q, v] - score) for q, _, v, score in exact if (q, v) in actual]
    assert (
        len(actual) == len(exact)
        and len(errors) >= 0.9 * len(exact)
        and max(errors) < 1e-14
    )


def test_skewed_bucket_is_split_and_tuning_generalizes_beyond_sample(
    spark, as_at_scale, monkeypatch
):
    monkeypatch.setattr("gatebook.llm.neighbours.BLOCK_ROWS", 128)
    vectors = np.random.default_rng(3).normal(size=(1500, 24))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index = VectorIndex(table(spark, rows, VECTORS_SCHEMA))
    queries = table(spark, rows[:600], VECTORS_SCHEMA)
    num_probes = index.tune(queries)
    approx = index.search(queries, probes=num_probes)
    exact = index.exact_search(queries)
    assert_same_rows(exact, brute_force_knn(rows, list(range(600))))
    assert num_probes < 2**index.hash.bits / 4 and compute_recall(approx, exact) >= 0.9
    assert_same_rows(
        approx.filter("query_id % 3 = 0"),
        collect_rows(exact.filter("query_id % 3 = 0")),
    )


def test_exact_search_with_single_query_block_avoids_shuffling_vectors(
    spark, monkeypatch
):
    monkeypatch.setattr("gatebook.llm.neighbours.BLOCK_ROWS", 16)
    vectors = np.random.default_rng(4).normal(size=(600, 8)).astype(np.float32)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    index = VectorIndex(table(spark, rows, "vec_id long, embedding array<float>"))
    actual = index.exact_search(table(spark, rows[:16], VECTORS_SCHEMA))
    assert "FlatMapGroupsInArrow" not in get_physical_plan(actual)
    assert_same_rows(actual, brute_force_knn(rows, list(range(16))))


def test_handles_edge_case_rows(spark):
    valid_rows = [(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [0.0, 2.0]), (3, [1.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *valid_rows[:3],
        valid_rows[0],
        (3, [1e300]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors = table(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS buckets", "2 AS score"
    )
    assert_same_rows(
        VectorIndex(vectors).search(vectors, probes=1),
        brute_force_knn(valid_rows, range(4)),
    )


def test_handles_empty_input(spark):
    vectors = table(spark, [], VECTORS_SCHEMA)
    assert VectorIndex(vectors).search(vectors).count() == 0
