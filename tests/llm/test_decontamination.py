import numpy as np
import pyarrow as pa
import pytest

from gatebook.llm import plans, plans_sql
from gatebook.llm.decontamination import (
    NgramIndex,
    drop_contaminated,
    find_contamination,
    remove_benchmark_spans,
)
from gatebook.llm.words import ALPHANUMERIC, TokenizedTexts, ngram_hashes
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    documents,
    generate_text,
    fetch_sql_rows,
    table,
    extract_words,
)

# The benchmark items are synthetic.
QUESTION = generate_text(30, 1)
QUESTION_PREFIX = " ".join(QUESTION.split()[:13])
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (9, QUESTION),
    (10, QUESTION_PREFIX),
    (11, "Two, words"),
    (12, None),
    (13, "?!"),
]
BENCHMARK_ITEMS += [(None, "unlisted item")]
DOCS = [
    (1, f"{generate_text(40, 2)} {QUESTION.replace(' ', ' - ').replace('k', 'K')} end"),
    (2, " ".join(QUESTION.split()[1:13])),
    (3, f"{generate_text(38, 3)} two_words"),
    (4, f"{generate_text(39, 3)} TWO\nWORDS"),
    (5, "it ends with two"),
    (6, "words begin the next"),
    (7, None),
    (8, ""),
    (9, f"{generate_text(400_000, 4)} {QUESTION_PREFIX} two words"),
    (10, "an unlisted item."),
]


def brute_force_contamination() -> list[tuple]:
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    rows = []
    ids_by_ngram = {}
    for item_id, text in BENCHMARK_ITEMS:
        words = extract_words(text, pattern)
        for start in range(max(len(words) - 12, bool(words))):
            ids_by_ngram.setdefault(tuple(words[start : start + 13]), set()).add(
                item_id
            )
    for doc_id, text in DOCS:
        words = extract_words(text, pattern)
        hit_positions = set()
        matched_ids = set()
        for width in set(map(len, ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if item_ids := ids_by_ngram.get(tuple(words[start : start + width])):
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids - {None}
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids)),
                contaminated,
            )
        )
    return rows


@pytest.fixture
def benchmark(spark):
    return table(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [2**25, 900])
def test_matches_brute_force_with_single_or_multiple_broadcasts(
    spark, benchmark, monkeypatch, block_bytes
):
    monkeypatch.setattr("gatebook.llm.decontamination.BLOCK_BYTES", block_bytes)
    docs = documents(
        spark, [*DOCS, DOCS[0], (None, QUESTION)], "n_hit", "spans"
    ).coalesce(1)
    assert_same_rows(
        find_contamination(docs, benchmark).drop("spans"), brute_force_contamination()
    )


def test_ngrams_do_not_cross_document_boundaries(spark, benchmark):
    docs = documents(spark, DOCS[4:6]).coalesce(1)
    assert find_contamination(docs, benchmark).filter("n_hit > 0").count() == 0


def test_hash_collision_is_not_a_match():
    words = TokenizedTexts(pa.array(["some text"]), ALPHANUMERIC)
    collisions = {"ngram": ["other words", "some text"], "item_id_list": [["1"], ["2"]]}
    collisions |= {
        "width": [2, 2],
        "hash": np.repeat(ngram_hashes(words.hashes(), 2), 2),
    }
    index = NgramIndex(pa.table(collisions))
    assert index.occurrences(words).T.tolist() == [[0, 2, 1]]


def test_removes_contaminated_documents_or_only_matching_spans(spark, benchmark):
    rows = [(1, "Été: two words, two words; fin two words"), (2, "clean"), (3, None)]
    docs = documents(spark, rows, "spans")
    assert_same_rows(
        drop_contaminated(docs, benchmark), [(*row, "spans") for row in rows[1:]]
    )
    cleaned = remove_benchmark_spans(docs, benchmark).select(
        "doc_id", "text", "removed_words"
    )
    assert_same_rows(cleaned, [(1, "Été: ; fin ", 6), (2, "clean", 0), (3, None, 0)])


def test_handles_empty_input(spark, benchmark):
    docs = documents(spark, [(1, QUESTION)])
    assert_same_rows(
        find_contamination(docs, benchmark.limit(0)), [(1, 30, 0, [], [], False)]
    )
    assert find_contamination(docs.limit(0), benchmark).count() == 0


def test_benchmark_overlap_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = fetch_sql_rows(plans_sql.BENCHMARK_OVERLAP, data_dir)
    assert any(row[-1] for row in expected)
    assert_same_rows(plans.benchmark_overlap(spark, data_dir), expected)
