"""Detect and remove benchmark contamination in training documents.

The benchmark n-grams are broadcast as a hash set, and every document n-gram is looked up map-side,
without shuffling the documents. Hash matches are verified by comparing the actual words.

Text is normalized by lowercasing A-Z and tokenizing into runs of ASCII letters, digits and
non-ASCII characters, so matching ignores ASCII case, punctuation and whitespace.
"""

import string
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    translate,
    xxhash64,
)

from gatebook.llm.arrays import (
    Batches,
    to_list_array,
    concat_ranges,
    slice_batches,
    sorted_distinct,
)
from gatebook.llm.frames import (
    select_id_and_text,
    deduplicate_by_id,
    store,
    exclude_documents,
)
from gatebook.llm.spans import (
    SPAN_DDL,
    remove_spans,
    merge_spans,
    build_span_array,
    count_span_words,
)
from gatebook.llm.words import ALPHANUMERIC, TokenizedTexts, span_hashes, ngram_hashes

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
# Maximum n-gram bytes per broadcast. Larger benchmarks are split into blocks, with one scan each.
BLOCK_BYTES = 2**25
_FILTER_BITS = 24


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Compute the overlap of each document ``(doc_id, text)`` with a benchmark ``(item_id, text)``.

    Each benchmark item is split into n-grams of ``window`` words; a shorter item is a single
    n-gram. A document word is a hit if it falls within an occurrence of any of these n-grams. The
    result has ``doc_id``, ``n_words``, ``n_hit``, the merged ``spans`` of hits, the sorted
    ``item_ids`` as strings, and ``contaminated``, which is true if there is at least one hit and
    hits make up at least ``min_hit_percent`` of the words.

    Null and empty texts have no words, in both documents and items. Duplicate items count once.
    Items with a null id produce hits but are not listed in ``item_ids``. Documents with a null id
    are dropped, and the rest are deduplicated by id, keeping the greatest text. Other columns are
    ignored. An empty benchmark flags nothing, and an empty ``docs_df`` returns no rows.
    """
    docs_df = deduplicate_by_id(select_id_and_text(docs_df))
    ngrams_df = store(_extract_benchmark_ngrams(benchmark_df, window), "windows")
    total_bytes = F.sum(octet_length(concat_ws(" ", "ngram", "item_id")))
    n_blocks = max(1, ceil((ngrams_df.agg(total_bytes).first()[0] or 0) / BLOCK_BYTES))
    block_id = pmod(xxhash64("ngram", "item_id"), lit(n_blocks))
    scan_dfs = [
        _scan(docs_df, ngrams_df.filter(block_id == block)) for block in range(n_blocks)
    ]
    matches_df = (
        scan_dfs[0]
        if n_blocks == 1
        else _merge_scan_results(reduce(DataFrame.union, scan_dfs))
    )

    n_hit, n_words = col("n_hit"), col("n_words")
    return matches_df.withColumn("n_hit", count_span_words("spans")).select(
        "doc_id",
        "n_words",
        "n_hit",
        "spans",
        sort_array(array_compact(array_distinct("item_ids"))).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words)).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop rows whose id is flagged by ``find_contamination``, leaving the rest unchanged."""
    contamination_df = find_contamination(
        docs_df, benchmark_df, window, min_hit_percent
    )
    return exclude_documents(docs_df, contamination_df.filter("contaminated"))


def remove_benchmark_spans(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove all matched words from the documents and add ``removed_spans`` and ``removed_words``.

    Nulls and duplicates are handled as in ``find_contamination``. Other columns pass through.
    """
    docs_df = deduplicate_by_id(docs_df)
    hits_df = find_contamination(docs_df, benchmark_df, window).filter("n_hit > 0")
    return remove_spans(docs_df, store(hits_df.select("doc_id", "spans"), "hits"))


def _extract_benchmark_ngrams(benchmark_df: DataFrame, window: int) -> DataFrame:
    """Return distinct ``(ngram, item_id)`` rows, with normalized words joined by single spaces."""
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(lowercased, lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0)
    items_df = benchmark_df.select(col("item_id").cast("string"), words.alias("words"))
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    ngrams = transform(
        starts, lambda start: array_join(F.slice("words", start, window), " ")
    )
    return (
        items_df.select(explode(ngrams).alias("ngram"), "item_id")
        .filter("ngram != ''")
        .distinct()
    )


def _scan(docs_df: DataFrame, block: DataFrame) -> DataFrame:
    ngrams = block.toArrow().group_by("ngram").aggregate([("item_id", "list")])
    hashes = [np.empty(0, np.uint64)]
    widths = [np.empty(0, np.int64)]
    for batch in slice_batches(ngrams.to_batches(), "ngram"):
        words = TokenizedTexts(batch["ngram"], ALPHANUMERIC)
        hashes.append(span_hashes(words.hashes(), words.firsts[:-1], words.counts))
        widths.append(words.counts)
    ngrams = ngrams.append_column("hash", [np.concatenate(hashes)])
    ngrams = ngrams.append_column("width", [np.concatenate(widths)]).sort_by("hash")
    broadcast_ngrams = docs_df.sparkSession.sparkContext.broadcast(ngrams)
    schema = (
        f"doc_id long, n_words long, spans array<{SPAN_DDL}>, item_ids array<string>"
    )
    return docs_df.mapInArrow(partial(_scan_batches, shared=broadcast_ngrams), schema)


def _merge_scan_results(scans_df: DataFrame) -> DataFrame:
    spans, item_ids = (flatten(collect_list(name)) for name in ("spans", "item_ids"))
    by_document = scans_df.groupBy("doc_id", "n_words")
    return by_document.agg(
        merge_spans(spans).alias("spans"), item_ids.alias("item_ids")
    )


class NgramIndex:
    """Index of n-grams sorted by hash, with a hash-prefix filter that rejects most non-matches."""

    def __init__(self, ngrams: pa.Table) -> None:
        self.items = ngrams["item_id_list"].combine_chunks()
        self._texts = ngrams["ngram"].combine_chunks().cast(pa.binary())
        self._hashes = ngrams["hash"].to_numpy()
        self._widths = sorted_distinct(ngrams["width"].to_numpy())
        self._leading = np.zeros(2**_FILTER_BITS, bool)
        self._leading[self._slots(self._hashes)] = True

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)

    def occurrences(self, words: TokenizedTexts) -> np.ndarray:
        """Return verified matches as a 3-row array: start word, exclusive end and n-gram index."""
        hashes = words.hashes()
        tokens = words.spellings().cast(pa.binary())
        matches = [np.empty((3, 0), np.int64)]
        for width in self._widths:
            window_hashes = ngram_hashes(hashes, width)
            starts = np.flatnonzero(self._leading[self._slots(window_hashes)])
            starts = starts[starts + width <= words.firsts[words.text_of(starts) + 1]]
            lower_bounds = np.searchsorted(
                self._hashes, window_hashes[starts], side="left"
            )
            n_candidates = (
                np.searchsorted(self._hashes, window_hashes[starts], side="right")
                - lower_bounds
            )
            starts, ngram_ids = np.repeat(starts, n_candidates), concat_ranges(
                lower_bounds, n_candidates
            )
            window_tokens = (tokens.take(starts + offset) for offset in range(width))
            is_match = pc.equal(
                pc.binary_join_element_wise(*window_tokens, b" "),
                self._texts.take(ngram_ids),
            )
            is_match = is_match.to_numpy(zero_copy_only=False)
            matches.append(np.stack([starts, starts + width, ngram_ids])[:, is_match])
        return np.concatenate(matches, axis=1)


def _scan_batches(batches: Batches, shared: Broadcast) -> Batches:
    index = NgramIndex(shared.value)
    for batch in slice_batches(batches):
        words = TokenizedTexts(batch["text"], ALPHANUMERIC)
        starts, ends, ngram_ids = index.occurrences(words)
        doc_indices, ngram_ids = np.unique(
            np.stack([words.text_of(starts), ngram_ids]), axis=1
        )
        item_ids = index.items.take(ngram_ids)
        item_doc_indices = np.repeat(
            doc_indices, pc.list_value_length(item_ids).to_numpy()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "spans": _merge_hit_spans(words, starts, ends),
                "item_ids": to_list_array(
                    item_ids.flatten(),
                    np.bincount(item_doc_indices, minlength=len(batch)),
                ),
            }
        )


def _merge_hit_spans(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    starts, ends = np.sort(starts), np.sort(ends)
    doc_indices = words.text_of(starts)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    spans = build_span_array(words, starts[is_boundary[:-1]], ends[is_boundary[1:]])
    return to_list_array(
        spans, np.bincount(doc_indices[is_boundary[:-1]], minlength=len(words.counts))
    )
