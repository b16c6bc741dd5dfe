"""Train a Katz model: count n-grams, apply Good-Turing discounts and normalise backoff weights."""

from collections.abc import Mapping
from functools import partial
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    lit,
    row_number,
    when,
)

from gatebook.llm.arrays import Batches, slice_batches
from gatebook.llm.frames import interim_tables, write_table
from gatebook.llm.katz.model import (
    BACKOFF,
    END,
    FIRST_RANKED,
    PROBABILITY,
    KatzModel,
    hash_ngrams,
    build_ngrams,
    collect_ranked_words,
    get_table_path,
    get_token_columns,
    hash_words,
)
from gatebook.llm.parcels import (
    BLOCK_SCHEMA,
    read_all_records,
    apply_per_shard,
    post,
    compute_shard_count,
)
from gatebook.llm.words import TokenizedTexts
from gatebook.operators.rows import single_row_df
from gatebook.workspace import new_scratch_path

MAX_DISCOUNTED_COUNT = 5
# Maximum number of entries broadcast per table. The most frequent are chosen, as they are hot keys.
FREQUENT_ENTRIES = 250_000


def train(docs: DataFrame, order: int = 2, path: str | None = None) -> KatzModel:
    """Train a model on the ``text`` column of ``docs`` and write it to the new directory ``path``.

    Without a path, the model is kept only for the lifetime of the application. Texts are split on
    ASCII whitespace, A-Z is lower-cased, and one end token is appended per text. Rows are not
    deduplicated, and a null or blank text contains only the end token. Other columns are ignored.

    The probability mass freed by unigram discounting is shared among unseen words, whose number is
    assumed to be the vocabulary size plus one. With no training rows, they get all of the mass. If
    discounting frees no mass for a history, its count is incremented by one so that no text has
    zero probability.
    """
    if order < 1:
        raise ValueError(f"the order must be at least 1, got {order}")
    spark = docs.sparkSession
    texts = docs.select(col("text").cast("string"))
    path = path or new_scratch_path(spark, "language-model")
    with interim_tables(spark) as interim:
        word_counts = texts.mapInArrow(
            _count_words, "hash long, word binary, count long"
        )
        word_counts = interim(
            word_counts.groupBy("hash", "word").agg(F.sum("count").alias("count")),
            "words",
        )
        spectrum = FrequencySpectrum(word_counts)
        vocabulary = write_table(
            _build_vocabulary(word_counts, spectrum.frequent_from), f"{path}/vocabulary"
        )
        ranked = spark.sparkContext.broadcast(collect_ranked_words(vocabulary)[0])

        pseudocount = 0 if spectrum.freed else 1
        unseen_mass = (spectrum.freed + pseudocount) / (spectrum.total + pseudocount)
        log_prob = F.log10(spectrum.discounted() / (spectrum.total + pseudocount))
        unigrams = vocabulary.select(
            col("token").alias("w1"), "count", log_prob.alias("value")
        )
        lower_order = write_table(unigrams, get_table_path(path, 1, PROBABILITY))
        spectra = [spectrum]
        for length in range(2, order + 1):
            counts = interim(
                _count_ngrams(texts, ranked, length, spectrum.total), "counts"
            )
            spectra.append(FrequencySpectrum(counts))
            lower_order = _estimate_probabilities(counts, lower_order, spectra, path)

    summary = single_row_df(spark).select(
        lit(order).alias("order"),
        lit(spectrum.total).cast("long").alias("tokens"),
        lit(spectrum.entries).cast("long").alias("types"),
        lit(log10(unseen_mass / (spectrum.entries + 1))).alias("unknown"),
        lit([s.frequent_from for s in spectra]).alias("frequent_from"),
    )
    write_table(summary, f"{path}/summary")
    return KatzModel(spark, path)


def compute_good_turing_ratios(counts_of_counts: Mapping[int, int]) -> dict[int, float]:
    """Return the discount ratio for each small count, given the number of entries per count.

    A count is not discounted if its ratio is undefined or outside (0, 1), as on tiny corpora.
    """
    cutoff = MAX_DISCOUNTED_COUNT
    singletons = counts_of_counts.get(1, 0)
    correction = (
        (cutoff + 1) * counts_of_counts.get(cutoff + 1, 0) / singletons
        if singletons
        else 1
    )
    ratios = {}
    for count in range(1, cutoff + 1):
        if correction < 1 and counts_of_counts.get(count):
            raw_ratio = (
                (count + 1)
                * counts_of_counts.get(count + 1, 0)
                / (count * counts_of_counts[count])
            )
            ratios[count] = (raw_ratio - correction) / (1 - correction)
    return {count: ratio for count, ratio in ratios.items() if 0 < ratio < 1}


class FrequencySpectrum:
    """Statistics derived from a table's counts of counts.

    Counts are binned by their four most significant bits, so fewer than 500 rows are collected.

    Attributes:
        entries, total: The number of rows in the table, and the sum of their counts.
        freed: The part of ``total`` removed by discounting.
        frequent_from: A count threshold reached by at most ``FREQUENT_ENTRIES`` rows.
    """

    def __init__(self, counts: DataFrame) -> None:
        low_bits = "greatest(length(bin(count)) - 4, 0)"
        bin_floor = expr(f"shiftleft(shiftright(count, {low_bits}), {low_bits})")
        histogram = counts.groupBy("count").agg(F.count("*").alias("n"))
        bins = histogram.groupBy(bin_floor).agg(
            F.sum("n"), expr("sum(n * count)"), F.max("count")
        )
        bins = sorted(bins.collect(), reverse=True)
        counts_of_counts = {count: entries for count, entries, _, _ in bins}

        self._ratios = compute_good_turing_ratios(counts_of_counts)
        self.freed = sum(
            counts_of_counts[c] * c * (1 - ratio) for c, ratio in self._ratios.items()
        )
        self.entries = 0
        self.total = 0
        self.frequent_from = 2
        for _, entries, total, max_count in bins:
            self.entries, self.total = self.entries + entries, self.total + total
            if self.entries > FREQUENT_ENTRIES:
                self.frequent_from = max(self.frequent_from, max_count + 1)

    def discounted(self) -> Column:
        count = col("count")
        discount_cases = [
            when(count == c, c * ratio) for c, ratio in self._ratios.items()
        ]
        return coalesce(*discount_cases, count.cast("double"))


def _build_vocabulary(word_counts: DataFrame, frequent_from: int) -> DataFrame:
    """Assign token ids. Only the bounded set of frequent words is sorted, in a single task."""
    is_frequent = (col("count") >= frequent_from) & (col("hash") != END)
    rank = row_number().over(Window.orderBy(desc("count"), "hash")) - 1
    ranked = word_counts.where(is_frequent).withColumn(
        "token", (rank + FIRST_RANKED).cast("long")
    )
    vocabulary = ranked.union(
        word_counts.where(~is_frequent).withColumn("token", col("hash"))
    )
    return vocabulary.select(col("word").cast("string"), "hash", "token", "count")


def _estimate_probabilities(
    counts: DataFrame,
    lower_order: DataFrame,
    spectra: list[FrequencySpectrum],
    path: str,
) -> DataFrame:
    """Write the probabilities of the n-grams in ``counts`` and their histories' backoff weights."""
    length = len(spectra)
    discounted = spectra[-1].discounted()
    ngram_cols = get_token_columns(length)
    history_cols = ngram_cols[:-1]
    suffix_cols = ngram_cols[1:]
    join_lookup = partial(_skew_join, frequent_from=spectra[-2].frequent_from)

    with_lower_order = join_lookup(
        counts, lower_order.toDF(*suffix_cols, "count", "shorter"), suffix_cols
    )
    histories = with_lower_order.groupBy(*history_cols).agg(
        F.sum("count").alias("total"),
        F.sum(col("count") - discounted).alias("freed"),
        F.sum(F.pow(10.0, "shorter")).alias("covered"),
    )
    pseudocount = (col("freed") == 0).cast("int")
    leftover_mass = (col("freed") + pseudocount) / (col("total") + pseudocount)
    uncovered_mass = greatest(1 - col("covered"), lit(np.finfo(float).eps))
    histories = histories.select(
        *history_cols,
        col("total").alias("count"),
        F.log10(leftover_mass / uncovered_mass).alias("value"),
        (col("total") + pseudocount).alias("divisor"),
    )
    histories = write_table(histories, get_table_path(path, length - 1, BACKOFF))

    log_prob = F.log10(discounted / col("divisor")).alias("value")
    probabilities = join_lookup(counts, histories.drop("value"), history_cols).select(
        *ngram_cols, "count", log_prob
    )
    return write_table(probabilities, get_table_path(path, length, PROBABILITY))


def _skew_join(
    rows: DataFrame, table: DataFrame, keys: list[str], frequent_from: int
) -> DataFrame:
    """Join the last column of ``table``, broadcasting frequent entries and shuffling the rest.

    An entry matches no more rows than its count, so the shuffle join has no hot keys.
    """
    is_frequent = col("count") >= frequent_from
    value_col = table.columns[-1]
    frequent = broadcast(table.where(is_frequent).select(*keys, value_col))
    rare = table.where(~is_frequent).select(*keys, value_col)
    unmatched = rows.join(frequent, keys, "left_anti")
    return rows.join(frequent, keys).unionByName(unmatched.join(rare, keys))


def _count_words(batches: Batches) -> Batches:
    for docs in slice_batches(batches, size=2**22):
        words = TokenizedTexts(docs["text"])
        codes, hashes = pd.factorize(hash_words(words))
        distinct_words = (
            words.spellings()
            .take(_get_representative_indices(codes, len(hashes)))
            .cast(pa.binary())
        )
        yield pa.record_batch(
            {"hash": hashes, "word": distinct_words, "count": np.bincount(codes)}
        )
        end_token_row = {
            "hash": [END],
            "word": pa.nulls(1, pa.binary()),
            "count": [len(docs)],
        }
        yield pa.record_batch(end_token_row)


def _count_ngrams(
    texts: DataFrame, ranked: Broadcast, length: int, n_tokens: int
) -> DataFrame:
    """Return ``(w1 .. wN, count)``, pre-aggregating each batch so common n-grams cause no skew."""
    n_shards = compute_shard_count(texts.sparkSession, n_tokens)
    columns = [*get_token_columns(length), "count"]

    def count_batches(batches: Batches) -> Batches:
        rank_index = pd.Index(ranked.value)
        for docs in slice_batches(batches, size=2**22):
            ngram_counts, keys = _sum_ngram_counts(
                build_ngrams(TokenizedTexts(docs["text"]), rank_index, length)
            )
            yield post("counts", ngram_counts, keys % np.uint64(n_shards))

    def count_shard(shard: pa.Table) -> pa.Table:
        records = read_all_records(shard, "counts", length + 1)
        ngram_counts, _ = _sum_ngram_counts(records[:-1], records[-1])
        return pa.table(
            list(ngram_counts.take(np.argsort(ngram_counts[0]), axis=1)), columns
        )

    blocks = texts.mapInArrow(count_batches, BLOCK_SCHEMA)
    return apply_per_shard(
        blocks, n_shards, count_shard, ", ".join(f"{n} long" for n in columns)
    )


def _sum_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams with their counts as the last row, and their hash keys."""
    codes, keys = pd.factorize(hash_ngrams(ngrams))
    totals = np.bincount(codes, counts).astype(np.int64)
    return (
        np.vstack(
            [ngrams.take(_get_representative_indices(codes, len(keys)), axis=1), totals]
        ),
        keys,
    )


def _get_representative_indices(codes: np.ndarray, n_distinct: int) -> np.ndarray:
    indices = np.empty(n_distinct, np.int64)
    indices[codes] = np.arange(len(codes))
    return indices
