import random
from itertools import combinations
from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import expr

from gatebook.llm import near_dedup
from gatebook.llm.minhash import (
    HASHES_PER_BATCH,
    SimilarityConfig,
    filter_candidate_pairs,
)
from gatebook.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.comparison import assert_same_rows, find_connected_components
from tests.llm.texts import documents, generate_text, generate_words, extract_words


def brute_force_near_dedup(rows: list[tuple], width: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = extract_words(text)
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    edges = [(doc_id, doc_id) for doc_id in shingles]
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            edges.append((a, b))
    return [
        (doc_id, len(shingles[doc_id]), min(component), doc_id == min(component))
        for component in find_connected_components(edges)
        for doc_id in component
    ]


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return words


def test_groups_match_brute_force_when_buckets_are_split(
    spark, as_at_scale, monkeypatch
):
    monkeypatch.setattr("gatebook.llm.near_dedup.BLOCK_DOCUMENTS", 8)
    rng, texts = random.Random(1), []
    texts += [
        apply_random_edits(generate_words(120, 1), rng.randint(0, 5), rng)
        for _ in range(150)
    ]
    texts += [
        generate_words(60, 2) + generate_words(rng.randint(4, 14), n)
        for n in range(10, 70)
    ]
    revision = generate_words(100, 3)
    for _ in range(25):
        texts.append(revision := apply_random_edits(revision, 2, rng))
    at_threshold = generate_words(103, 4)
    below_threshold = generate_words(103, 5)
    texts += [at_threshold, at_threshold[:83], below_threshold, below_threshold[:82]]
    ids = rng.sample(range(-500, 500), len(texts))
    rows = [(doc_id, " ".join(words)) for doc_id, words in zip(ids, texts)]

    expected = brute_force_near_dedup(rows, 4)
    component = {row[0]: row[2] for row in expected}
    assert (
        component[ids[-4]] == component[ids[-3]]
        and component[ids[-2]] != component[ids[-1]]
    )
    assert_same_rows(
        find_near_duplicate_groups(documents(spark, rows), SimilarityConfig(4)),
        expected,
    )


def test_candidate_pairs_scale_linearly_for_templated_documents(spark, monkeypatch):
    template = generate_text(140, 1)
    original_fn = near_dedup._sides_of_crowds
    stats = {}
    rows = [(n, f"{template} {generate_text(25, n + 2)}") for n in range(3000)]
    rows.append((3000, f"{rows[-1][1]} extra"))

    def spy(hot_buckets, *args):
        join_sides = original_fn(hot_buckets, *args)
        pairs = join_sides.groupBy("bucket").agg(
            expr("count_if(seeks) * count_if(NOT seeks) AS n")
        )
        stats.update(
            members=hot_buckets.count(), pairs=sum(row.n for row in pairs.collect())
        )
        return join_sides

    monkeypatch.setattr(near_dedup, "_sides_of_crowds", spy)
    groups = find_near_duplicate_groups(documents(spark, rows))
    assert_same_rows(
        groups.filter("NOT kept").select("doc_id", "component_id"), [(3000, 2999)]
    )
    assert stats["members"] > 10 * len(rows) and stats["pairs"] <= 2 * stats["members"]


def test_handles_edge_case_rows(spark):
    long_text = generate_text(300_000, 6)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One two"),
        (5, "one\tTWO "),
        (6, "Öl"),
        (7, "öl"),
    ]
    rows += [
        (8, long_text),
        (9, f"{long_text} and more"),
        (10, "la " * 9),
        (11, "la " * 90),
        (12, "la la"),
    ]
    docs = documents(
        spark, [*rows, (None, long_text), (4, "One two"), (12, "a")], "label", "kept"
    )
    assert_same_rows(find_near_duplicate_groups(docs), brute_force_near_dedup(rows, 5))


def test_empty_input_preserves_columns(spark):
    deduplicated = drop_near_duplicates(documents(spark, [], "kept"))
    assert (deduplicated.columns, deduplicated.count()) == (
        ["doc_id", "text", "kept"],
        0,
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_false_negative_rate_at_threshold_is_within_miss_probability(threshold):
    config = SimilarityConfig(threshold=threshold, miss_probability=1e-4)
    batch_pmf = [
        comb(HASHES_PER_BATCH, m)
        * threshold**m
        * (1 - threshold) ** (HASHES_PER_BATCH - m)
        for m in range(HASHES_PER_BATCH + 1)
    ]
    unpruned_mass = np.ones(1)
    for min_matches in config.least_matches():
        unpruned_mass = np.convolve(unpruned_mass, batch_pmf)
        unpruned_mass[:min_matches] = 0
    lsh_miss_probability = (1 - threshold**config.band_hashes) ** config.bands
    assert lsh_miss_probability + 1 - unpruned_mass.sum() <= config.miss_probability


def test_prunes_dissimilar_pairs_and_keeps_similar_pairs():
    rng = np.random.default_rng(1)
    similarities = np.repeat([1.0, 0.8, 0.5], [1, 500, 500])[:, None]
    signatures = (rng.random((1001, 256)) >= similarities).astype(np.uint16)
    candidates = np.arange(1, 1001)
    _, retained = filter_candidate_pairs(
        signatures, candidates * 0, candidates, SimilarityConfig().least_matches()
    )
    assert list(retained) == list(range(1, 501))
