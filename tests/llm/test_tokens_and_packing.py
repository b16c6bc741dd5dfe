import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gatebook.llm.packing import (
    assemble_sequences,
    best_two_fit,
    pack_documents,
    assign_pieces_to_sequences,
)
from gatebook.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
)
from gatebook.llm.tokens import DEFAULT_TOKENIZER, Encoder, broadcast_tokenizer
from tests.comparison import assert_same_rows, grouped
from tests.llm.texts import documents, generate_text, table

EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "\r\n",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
]
EDGE_CASE_FRAGMENTS += [
    "word",
    "Été",
    "'s",
    "'",
    "ll",
    "12",
    ".",
    "語",
    "😀",
    "\x00",
    "<|endoftext|>",
    "\u1680",
]
TEXTS = [None, "", " \n", "same", "same", generate_text(60_000, 1)]
TEXTS += [generate_text(n % 40, n) for n in range(200)]


def get_tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode(texts: list[str | None], name: str = DEFAULT_TOKENIZER) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(spark, name):
    rng = random.Random(1)
    encoder = Encoder(broadcast_tokenizer(spark, get_tokenizer_path(name)))
    random_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30)))
        for _ in range(3000)
    ]
    for texts in ([*random_texts, *TEXTS, "x" * 20_000], [None], ["", "a"], ["ab", ""]):
        encoded, expected = encoder.encode(pa.array(texts, pa.string())), encode(
            texts, name
        )
        assert [list(ids) for ids in encoded] == expected
        assert list(encoded.lengths()) == list(map(len, expected))


def test_length_histogram_quantiles_and_truncation_totals(spark, monkeypatch):
    monkeypatch.setattr("gatebook.llm.token_counts.BLOCK_LENGTHS", 16)
    lengths = sorted(map(len, encode(TEXTS)))
    histogram = compute_length_histogram(
        documents(spark, [(None, text) for text in TEXTS], "n_tokens")
    )
    expected = [
        (
            length,
            count,
            sum(n >= length for n in lengths),
            sum(n for n in lengths if n >= length),
            sum(min(n, length) for n in lengths),
            sum(n <= length for n in lengths) / len(lengths),
            len(lengths),
            sum(lengths),
        )
        for length, count in Counter(lengths).items()
    ]
    assert_same_rows(histogram, expected)

    probabilities = [0.0, 0.1, 0.5, 0.99, 1.0]
    limits = [0, 1, 37, 1024, 10**9]
    quantiles = (
        np.quantile(lengths, probabilities, method="inverted_cdf").astype(int).tolist()
    )
    assert_same_rows(
        compute_length_quantiles(histogram, probabilities),
        zip(probabilities, quantiles),
    )
    retained_tokens = {limit: sum(min(n, limit) for n in lengths) for limit in limits}
    assert_same_rows(
        compute_truncation_totals(histogram, limits),
        [
            (
                k,
                sum(n > k for n in lengths),
                retained_tokens[k],
                sum(lengths) - retained_tokens[k],
            )
            for k in limits
        ],
    )


def test_handles_empty_input(spark):
    histogram = compute_length_histogram(documents(spark, []))
    assert histogram.count() == 0
    assert_same_rows(compute_length_quantiles(histogram, [0.5]), [(0.5, None)])
    assert_same_rows(compute_truncation_totals(histogram, [8]), [(8, 0, 0, 0)])
    assert pack_documents(documents(spark, [])).count() == 0


def pack_naively(lengths: list[int], capacity: int) -> list[list[int]]:
    unpacked, sequences = sorted(lengths, reverse=True), []
    while unpacked:
        sequence = []
        for length in list(unpacked):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                unpacked.remove(length)
        gap = capacity - sum(sequence[:-1])
        pairs = [
            pair
            for pair in combinations(unpacked, 2)
            if sequence[-1] < sum(pair) <= gap
        ]
        if len(sequence) > 1 and pairs:
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            unpacked = sorted([*unpacked, sequence.pop()], reverse=True)
            for length in pair:
                sequence.append(length)
                unpacked.remove(length)
        sequences.append(sorted(sequence))
    return sequences


def pack_from_plan(lengths: list[int], capacity: int) -> list[list[int]]:
    plan = best_two_fit(Counter(lengths), capacity)
    return [
        sorted(sequence.elements())
        for sequence, repeats in plan
        for _ in range(repeats)
    ]


def test_histogram_based_plan_matches_naive_packing():
    rng = random.Random(2)
    for _ in range(300):
        capacity = rng.randint(1, 60)
        sizes = [rng.randint(1, capacity) for _ in range(rng.randint(1, 12))]
        lengths = rng.choices(sizes, k=rng.randint(0, 60))
        assert pack_from_plan(lengths, capacity) == pack_naively(lengths, capacity)


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert pack_from_plan([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


def test_documents_can_be_reconstructed_from_packed_sequences(
    spark, as_at_scale, monkeypatch
):
    monkeypatch.setattr("gatebook.llm.frames.BROADCAST_ROWS", 0)
    rows = list(enumerate(TEXTS))
    docs = documents(spark, [*rows, rows[3], (None, "no id")], "length", "offset")
    packed_df = pack_documents(docs, capacity=64)
    pieces = sorted(packed_df.collect())
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    assert sorted(sequences) == list(
        range(len(pack_from_plan([piece.length for piece in pieces], 64)))
    )
    assert all(len(row.ids) == 4 * row.length <= 4 * 64 for row in sequences.values())
    pieces_by_doc = grouped((piece.doc_id, piece) for piece in pieces)
    for doc_pieces, expected in zip(pieces_by_doc.values(), encode(TEXTS), strict=True):
        ids = []
        for index, piece in enumerate(doc_pieces):
            assert (piece.piece, piece.start) == (index, len(ids))
            assert piece.length == 64 or index == 0
            stored_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
            ids += list(stored_ids[piece.offset : piece.offset + piece.length])
        assert ids == [*expected, 2]


def test_piece_exceeding_capacity_raises(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        assign_pieces_to_sequences(
            table(spark, [(1, 0, 9), (2, 0, 8)], "doc_id long, piece int, length long"),
            8,
        )
