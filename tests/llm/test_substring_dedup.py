import numpy as np
import pyarrow as pa
import pytest

from gatebook.llm.substring_dedup import (
    GEAR_TABLE,
    GEAR_SHIFT,
    ChunkingConfig,
    find_cut_points,
    compute_gear_hashes,
    remove_repeated_passages,
)
from gatebook.llm.words import IDENTITY_TABLE, CHUNK_BYTES, TokenizedTexts
from tests.llm.texts import documents, generate_text, generate_words


def test_gear_hashes_match_naive_rolling_hash():
    data = np.frombuffer(generate_text(40, 1).encode(), np.uint8)
    expected = []
    rolling_hash = 0
    for byte in data:
        rolling_hash = ((rolling_hash << GEAR_SHIFT) + int(GEAR_TABLE[byte])) % 2**32
        expected.append(rolling_hash)
    assert list(compute_gear_hashes(data)) == expected[CHUNK_BYTES - 1 :]


def test_insertion_changes_only_nearby_cut_points():
    words = generate_words(400, 2)
    cuts_before, cuts_after = (
        set(
            find_cut_points(
                TokenizedTexts(pa.array([" ".join(text)]), folding=IDENTITY_TABLE), 8
            )
        )
        for text in (words, [*words[:200], "put", "in", "here", *words[200:]])
    )
    realigned_cuts = {cut - 3 * (cut >= 203) for cut in cuts_after}
    assert all(abs(cut - 200) <= 12 for cut in cuts_before ^ realigned_cuts)
    assert set(np.diff(sorted(cuts_before))) == set(range(1, 9))


def test_removes_exactly_the_duplicate_passages_of_at_least_fifty_words(
    spark, as_at_scale
):
    rows, duplicate_spans = [], {}
    for i in range(300):
        length = (50, 51, 120, 49, 30, 12)[i % 6]
        passage = generate_words(length, i)
        for doc_id in (i, 1000 + i):
            filler = [f"{word}{doc_id}" for word in generate_words(60, -doc_id - 1)]
            rows.append(
                (
                    doc_id,
                    " ".join(
                        [*filler[: doc_id % 61], *passage, *filler[doc_id % 61 :]]
                    ),
                )
            )
        if length >= 50:
            duplicate_spans[1000 + i] = ((1000 + i) % 61, length)

    texts = dict(rows)
    result = remove_repeated_passages(documents(spark, rows).repartition(5)).collect()
    assert {row.doc_id for row in result if row.removed_words} == set(duplicate_spans)
    for row in result:
        words = texts[row.doc_id].split()
        if row.doc_id in duplicate_spans:
            (span,), (start, length) = row.removed_spans, duplicate_spans[row.doc_id]
            assert start <= span.start_word <= start + 7
            assert start + length - 12 <= span.end_word <= start + length
            assert row.text.split() == words[: span.start_word] + words[span.end_word :]
        else:
            assert row.text == texts[row.doc_id]


def test_detects_duplicate_when_its_halves_appear_in_separate_earlier_documents(spark):
    rows = []
    for n in range(0, 160, 4):
        words = generate_words(50, n)
        for doc_id, part in enumerate([words[:36], words[14:], words, words], start=n):
            filler = [f"{word}{doc_id}" for word in generate_words(40, -doc_id - 1)]
            rows.append((doc_id, " ".join([*filler[:20], *part, *filler[20:]])))
    modified_df = remove_repeated_passages(documents(spark, rows)).filter(
        "removed_words > 0"
    )
    assert {row.doc_id for row in modified_df.collect()} >= set(range(3, 160, 4))


def test_handles_edge_case_rows(spark):
    long_text = generate_text(400_000, 3)
    repetitive_text = f"{generate_text(80, 4)}\n" * 3
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (5, long_text),
        (5, long_text),
        (6, f" {long_text}\n"),
    ]
    rows += [
        (7, repetitive_text),
        (8, "la " * 500),
        (9, "la " * 70),
        (None, long_text),
        (10, "a"),
        (10, "b"),
    ]
    docs = documents(spark, rows, "spans", "row", "removed_words", "a.b")
    result = remove_repeated_passages(docs)
    assert result.columns == [*docs.columns, "removed_spans"]
    rows_by_id = {row.doc_id: row for row in result.collect()}
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == {
        **dict(rows[:5]),
        **{6: " \n", 7: repetitive_text, 8: "la " * 500, 9: " ", 10: "b"},
    }
    assert (rows_by_id[6].removed_words, rows_by_id[6].spans, rows_by_id[6]["a.b"]) == (
        400_000,
        "spans",
        "a.b",
    )
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_config_rejects_window_too_large_for_min_words():
    with pytest.raises(ValueError):
        ChunkingConfig(min_words=20, window=8)
