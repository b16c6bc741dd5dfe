"""Storage layout of a Katz model, and the integer encoding of its words and n-grams."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gatebook.llm.arrays import HASH_MULTIPLIER, mix64, counts_to_offsets, concat_ranges
from gatebook.llm.words import TokenizedTexts

# Frequent words get rank-based token ids because small integers compress well. Others use a hash.
START = 0
END = 1
FIRST_RANKED = 2
FIRST_HASHED = 2**62
PROBABILITY, BACKOFF = "probability", "backoff"


class KatzModel:
    """A Katz backoff model stored under ``path`` by ``train``.

    - ``vocabulary``: ``(word, hash, token, count)`` for every word, plus an end token with no word.
    - ``ngrams/length=N/kind=K``: ``(w1 .. wN, count, value)``, where ``value`` is the log10 of the
      n-gram's probability or of its backoff weight as a history.
    - ``summary``: the attributes below.

    Attributes:
        order: Number of tokens in the longest n-gram.
        tokens, types: Total and distinct training token counts, including one end token per text.
        unknown: Log10 probability of an out-of-vocabulary word, assuming ``types + 1`` such words.
        frequent_from: Per n-gram length, the minimum count that leaves few enough entries to
            broadcast.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        summary = spark.read.parquet(f"{path}/summary").first()
        self.order, self.tokens, self.types, self.unknown, self.frequent_from = summary

    def vocabulary(self) -> DataFrame:
        schema = "word string, hash long, token long, count long"
        return self.spark.read.schema(schema).parquet(f"{self.path}/vocabulary")

    def table(self, length: int, kind: str) -> DataFrame:
        schema = ", ".join(
            [*(f"{name} long" for name in get_token_columns(length)), "count long"]
        )
        reader = self.spark.read.schema(f"{schema}, value double")
        return reader.parquet(get_table_path(self.path, length, kind))


def get_table_path(path: str, length: int, kind: str) -> str:
    return f"{path}/ngrams/length={length}/kind={kind}"


def get_token_columns(length: int) -> list[str]:
    return [f"w{position}" for position in range(1, length + 1)]


def collect_ranked_words(vocabulary_df: DataFrame) -> np.ndarray:
    """Collect the hashes and counts of the ranked words as a 2-row array, ordered by token id."""
    ranked_df = vocabulary_df.where(
        col("token").between(FIRST_RANKED, FIRST_HASHED - 1)
    )
    table = ranked_df.select("token", "hash", "count").toArrow().sort_by("token")
    return np.stack([table["hash"].to_numpy(), table["count"].to_numpy()])


def hash_words(words: TokenizedTexts) -> np.ndarray:
    return (words.hashes() >> np.uint64(2)).view(np.int64) + FIRST_HASHED


def build_ngrams(words: TokenizedTexts, ranked: pd.Index, length: int) -> np.ndarray:
    """Build a token id matrix with one n-gram column per word and per end of text.

    The last row holds the current token, and earlier rows hold its history, padded with ``START``.
    """
    hashes = hash_words(words)
    ranks = ranked.get_indexer(hashes)
    text_starts = counts_to_offsets(words.counts + length)
    padded = np.full(text_starts[-1], START, np.int64)
    tokens = np.where(ranks >= 0, ranks + FIRST_RANKED, hashes)
    padded[concat_ranges(text_starts[:-1] + length - 1, words.counts)] = tokens
    padded[text_starts[1:] - 1] = END
    starts = concat_ranges(text_starts[:-1], words.counts + 1)
    return np.stack([padded[starts + offset] for offset in range(length)])


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each column to a 64-bit key used to shard, count and look up n-grams."""
    keys = np.zeros(ngrams.shape[1], np.uint64)
    for tokens in ngrams:
        keys = mix64(keys + HASH_MULTIPLIER + tokens.astype(np.uint64))
    return keys
