import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gatebook.llm import parcels
from gatebook.llm.words import TokenizedTexts, span_hashes, ngram_hashes
from tests.llm.texts import extract_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aB \n\t\x00\x1cé\u00a0語", max_size=60), min_size=1
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_words_and_hashes_match_regex_tokenization(texts):
    words = TokenizedTexts(pa.array(["sliced off", *texts], pa.string()).slice(1))
    expected = [word.encode() for text in texts for word in extract_words(text)]
    assert words.spellings().to_pylist() == expected
    assert list(words.counts) == [len(extract_words(text)) for text in texts]
    hashes = words.hashes()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_long_words_differing_in_suffix_or_chunk_order_have_distinct_hashes():
    a, b = "a" * 8, "b" * 8
    words = TokenizedTexts(
        pa.array([f"{a}{a}{b} {a}{b}{a} {'x' * 5000}y {'x' * 5000}z"])
    )
    assert len(set(words.hashes())) == 4


def test_span_hashes_match_ngram_hashes():
    hashes = TokenizedTexts(pa.array(["one two three four five"])).hashes()
    assert list(span_hashes(hashes, np.arange(3), np.full(3, 3))) == list(
        ngram_hashes(hashes, 3)
    )


def test_records_round_trip_through_shard_blocks():
    records = np.array([[0, -1, 2**62, 7, 7], [1, 2, 3, 4, 5]])
    blocks = parcels.blocks_to_table(
        [parcels.post("numbers", records, np.array([3, 1, 3, 1, 9]))]
    )
    assert blocks["shard"].to_pylist() == [1, 3, 9]
    assert parcels.read_all_records(blocks.slice(1, 1), "numbers", 2).tolist() == [
        [0, 2**62],
        [1, 3],
    ]
    assert parcels.read_all_records(blocks, "other", 2).shape == (2, 0)
    assert len(parcels.post("numbers", records[:, :0], np.array([], int))) == 0
