"""Learn a language-agnostic lexicon of abusive words and word prefixes from labelled texts.

Scoring a text with a lexicon trained on its own label would leak the target. Texts are therefore
split into folds, and one out-of-fold lexicon per fold is trained alongside the full lexicon.
"""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_count,
    bit_or,
    col,
    lit,
    octet_length,
    sqrt,
    try_divide,
    when,
)

from gatebook.llm.arrays import Batches, mix64, slice_batches, sorted_distinct
from gatebook.llm.words import (
    CHUNK_BYTES,
    LOWERCASE_TABLE,
    TokenizedTexts,
    build_byte_class_table,
)

NUM_FOLDS = 4
MAX_TERMS = 100_000
MIN_WEIGHT = 0.4
# A term must occur in toxic texts from at least this many families (near-duplicate hash buckets),
# because duplicates of one text are not independent evidence.
MIN_FAMILIES = 3

_WORD_CHARS = build_byte_class_table(
    string.ascii_letters + string.digits + "@$", beyond_ascii=True
)
# Lowercase and map leetspeak characters back to the letters they replace.
_DEOBFUSCATION_TABLE = LOWERCASE_TABLE.translate(
    bytes.maketrans(b"013457@$", b"oieastas")
)
_STEM_LENGTHS = range(3, CHUNK_BYTES + 1)
_FAMILIES_PER_FOLD = 15


class Terms:
    """The lowercased, deobfuscated words of a batch of texts, and the terms they match.

    Attributes:
        words, hashes: The tokenized words and their hashes.
        kinds: Each word's index into the batch vocabulary of distinct words.
        owners, keys: Parallel arrays of vocabulary index and term hash (whole word or prefix).
    """

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = TokenizedTexts(texts, _WORD_CHARS, _DEOBFUSCATION_TABLE)
        self.hashes = words.hashes()
        self.kinds, unique_hashes = pd.factorize(self.hashes)
        self.different = len(unique_hashes)
        occurrence_idx = np.empty(self.different, np.int64)
        occurrence_idx[self.kinds] = np.arange(len(words))
        starts = words.starts[occurrence_idx]
        lengths = (words.ends - words.starts)[occurrence_idx]
        vocab_indices = [np.arange(self.different)]
        term_hashes = [unique_hashes]
        for prefix_length in _STEM_LENGTHS:
            vocab_indices.append(np.flatnonzero(lengths > prefix_length))
            term_hashes.append(
                mix64(words.read(starts[vocab_indices[-1]], prefix_length))
            )
        self.owners = np.concatenate(vocab_indices)
        self.keys = np.concatenate(term_hashes).view(np.int64)

    def families(self) -> np.ndarray:
        """Bucket each text by the hash of its longest word, which near-duplicates usually share."""
        words = self.words
        lengths = np.minimum(words.ends - words.starts, 255).astype(np.uint64)
        sort_keys = lengths << np.uint64(56) | self.hashes >> np.uint64(8)
        max_keys = np.zeros(len(words.counts), np.uint64)
        has_words = words.counts > 0
        max_keys[has_words] = np.maximum.reduceat(
            sort_keys, words.firsts[:-1][has_words]
        )
        return (mix64(max_keys) % np.uint64(NUM_FOLDS * _FAMILIES_PER_FOLD)).astype(
            np.int64
        )

    def folds(self) -> np.ndarray:
        return self.families() // _FAMILIES_PER_FOLD


class Lexicon:
    """Executor-side lookup table built from the collected output of ``learn_lexicon``."""

    def __init__(self, table: pa.Table) -> None:
        self._terms = pd.Index(table["term"].to_numpy())
        weights = table["weights"].combine_chunks().flatten().to_numpy()
        self._weights = weights.reshape(len(table), NUM_FOLDS + 1)

    def weigh(self, terms: Terms, folds: np.ndarray) -> np.ndarray:
        """Return each word's maximum out-of-fold weight. Fold ``NUM_FOLDS`` uses the full lexicon."""
        lexicon_idx = self._terms.get_indexer(terms.keys)
        is_match = lexicon_idx >= 0
        weights = np.zeros((terms.different, NUM_FOLDS + 1))
        np.maximum.at(
            weights, terms.owners[is_match], self._weights[lexicon_idx[is_match]]
        )
        return weights[terms.kinds, np.repeat(folds, terms.words.counts)]


def learn_lexicon(examples: DataFrame) -> DataFrame:
    """Learn ``(term, weights)`` from ``examples (text, label)``.

    ``weights`` holds one weight per held-out fold, followed by the weight over all folds. A weight
    is the Wilson lower bound (z = 2) of the term's toxic rate, rescaled so that the corpus base
    rate maps to 0 and an always-toxic term to 1. It is zero where the evidence is insufficient. At
    most ``MAX_TERMS`` terms are kept.
    """
    text_bytes = octet_length("text")
    base_rate = (
        examples.agg(
            try_divide(F.sum(text_bytes * col("label")), F.sum(text_bytes))
        ).first()[0]
        or 0
    )
    schema = "term long, fold long, toxic long, uses long, families long"
    fold_counts = examples.select("text", "label").mapInArrow(_count_terms, schema)

    def compute_out_of_fold_weight(fold: int) -> Column:
        def exclude_fold(col_name: str) -> Column:
            return when(col("fold") != fold, col(col_name))

        toxic_rate = _wilson_lower_bound(
            F.sum(exclude_fold("toxic")), F.sum(exclude_fold("uses"))
        )
        weight = try_divide(toxic_rate - base_rate, lit(1 - base_rate))
        meets_thresholds = (
            bit_count(bit_or(exclude_fold("families"))) >= MIN_FAMILIES
        ) & (weight >= MIN_WEIGHT)
        return when(meets_thresholds, weight).otherwise(0.0)

    terms = fold_counts.groupBy("term").agg(
        array(*map(compute_out_of_fold_weight, range(NUM_FOLDS + 1))).alias("weights")
    )
    max_weight = array_max("weights")
    return (
        terms.where(max_weight > 0).orderBy(max_weight.desc(), "term").limit(MAX_TERMS)
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval (z = 2) for ``successes / trials``."""
    return (successes + 2 - 2 * sqrt(successes * (1 - successes / trials) + 1)) / (
        trials + 4
    )


def _count_terms(batches: Batches) -> Batches:
    """Yield partial counts per term and fold.

    ``uses`` counts distinct (word, text) pairs. ``families`` is a bitmask of the families in which
    a toxic text contains the term.
    """
    for docs in slice_batches(batches, size=2**22):
        terms, labels = Terms(docs["text"]), docs["label"].to_numpy().astype(np.int64)
        text_idx = np.repeat(np.arange(len(docs)), terms.words.counts)
        vocab_idx, text_idx = np.divmod(
            sorted_distinct(terms.kinds * len(docs) + text_idx), len(docs)
        )
        family = terms.families()[text_idx]
        toxic = labels[text_idx]
        fold_word_idx = family // _FAMILIES_PER_FOLD * terms.different + vocab_idx
        term_codes, term_hashes = pd.factorize(terms.keys)

        def aggregate_by_term(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
            by_word = np.zeros((NUM_FOLDS, terms.different), np.int64)
            reducer.at(by_word.reshape(-1), fold_word_idx, values)
            by_term = np.zeros((NUM_FOLDS, len(term_hashes)), np.int64)
            for term_totals, word_totals in zip(by_term, by_word):
                reducer.at(term_totals, term_codes, word_totals[terms.owners])
            return by_term

        use_counts = aggregate_by_term(np.add, np.ones_like(toxic))
        fold_idx, term_idx = np.nonzero(use_counts)
        yield pa.record_batch(
            {
                "term": term_hashes[term_idx],
                "fold": fold_idx.copy(),
                "toxic": aggregate_by_term(np.add, toxic)[fold_idx, term_idx],
                "uses": use_counts[fold_idx, term_idx],
                "families": aggregate_by_term(np.bitwise_or, toxic << family)[
                    fold_idx, term_idx
                ],
            }
        )
