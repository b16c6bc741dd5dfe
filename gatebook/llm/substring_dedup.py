"""Deduplicate passages across documents using content-defined chunking.

A rolling gear hash is computed over each text's bytes. A chunk starts at every word whose hash is
the minimum of some ``window`` consecutive words. Cut points depend only on the nearby text, so an
insertion affects only the surrounding chunks. A chunk is a duplicate if its digest occurs in a
document with a smaller id, and long runs of duplicate chunks are removed. Runs just below the
length threshold are verified by an exact comparison of the surrounding words.

Cutting at window minima, instead of at hashes that match a mask, bounds the distance between cut
points. This makes the ``ChunkingConfig.min_words`` guarantee deterministic, not probabilistic.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from gatebook.llm.arrays import (
    Batches,
    mix64,
    random_uint64,
    concat_ranges,
    slice_batches,
    sorted_distinct,
)
from gatebook.llm.frames import (
    TableWriter,
    broadcast_if_small,
    select_id_and_text,
    interim_tables,
    deduplicate_by_id,
    store,
)
from gatebook.llm.spans import SPAN_DDL, remove_spans, merge_spans, build_span_array
from gatebook.llm.words import IDENTITY_TABLE, CHUNK_BYTES, TokenizedTexts, span_hashes

GEAR_TABLE = random_uint64(256, seed=1).astype(np.uint32)
# Bits shifted per byte, so a byte drops out of the 32-bit hash after CHUNK_BYTES more bytes.
GEAR_SHIFT = 32 // CHUNK_BYTES
# Shorter chunks are extended into their neighbour, so common phrases do not count as duplicates.
MIN_CHUNK_WORDS = 6

_CHUNK_SCHEMA = f"doc_id long, digest long, span {SPAN_DDL}"
_DIGEST_SCHEMA = f"{_CHUNK_SCHEMA}, seen boolean"


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for chunk size and minimum duplicate length.

    Attributes:
        min_words: Duplicate passages of at least this many words are always detected.
        window: Maximum number of words between two cut points. The mean is about half of this.
    """

    min_words: int = 50
    window: int = 8

    def __post_init__(self) -> None:
        if self.window < 1 or 2 * self.min_run <= self.min_words:
            raise ValueError(
                f"a window of {self.window} cannot find {self.min_words} words"
            )

    @property
    def min_run(self) -> int:
        """Minimum number of words covered by chunks fully inside a ``min_words`` passage.

        The first cut point can be up to a window after the start. The last can be up to a window
        before the final words, whose hashes depend on bytes beyond the passage.
        """
        return self.min_words - (self.window - 1) - (self.window + CHUNK_BYTES // 2)


def remove_repeated_passages(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove passages from ``docs (doc_id, text, ...)`` that occur in a document with a smaller id.

    A duplicate passage of at least ``min_words`` is removed, except for words in the chunks that
    straddle its ends: by default at most 7 at the start and 12 at the end. Nothing shorter than
    ``min_words`` is ever removed. An exact copy of a whole text loses all its words. Duplicates
    within a single document are kept.

    Adds or replaces ``removed_spans`` and ``removed_words``; other columns pass through. Texts that
    are null, empty or under ``min_words`` are unchanged. Rows with a null id are dropped, and
    duplicate ids are deduplicated by keeping the greatest text. Empty input returns no rows.
    """
    docs = deduplicate_by_id(docs)
    texts = select_id_and_text(docs)
    chunks = texts.mapInArrow(
        partial(_compute_digest_rows, cut=_hash_chunks, chunking=chunking),
        _DIGEST_SCHEMA,
    )
    with interim_tables(docs.sparkSession) as write_interim:
        runs = _merge_spans_by_document(_find_duplicate_spans(chunks)).selectExpr(
            "doc_id", "explode_outer(spans) AS span"
        )
        run_length = col("span.end_word") - col("span.start_word")
        runs = write_interim(runs.filter(run_length >= chunking.min_run), "runs")
        is_long_run = run_length >= chunking.min_words
        duplicate_spans = runs.filter(is_long_run).union(
            _verify_short_runs(
                runs.filter(~is_long_run), texts, chunking, write_interim
            )
        )
        return remove_spans(
            docs, store(_merge_spans_by_document(duplicate_spans), "cuts")
        )


def _find_duplicate_spans(digests: DataFrame) -> DataFrame:
    with_min_doc_id = digests.withColumn(
        "owner", F.min("doc_id").over(Window.partitionBy("digest"))
    )
    return with_min_doc_id.filter("seen OR doc_id > owner").select("doc_id", "span")


def _merge_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy("doc_id").agg(merge_spans(collect_list("span")).alias("spans"))


def _verify_short_runs(
    runs: DataFrame,
    texts: DataFrame,
    chunking: ChunkingConfig,
    write_interim: TableWriter,
) -> DataFrame:
    """Find duplicate passages around runs that are too short to qualify on their own.

    Such a passage and its earlier copy both contain the run's middle chunk, so only the windows of
    ``min_words`` words around occurrences of those chunks need to be compared.
    """

    def join_texts(spans: DataFrame) -> DataFrame:
        doc_spans = write_interim(
            spans.groupBy("doc_id").agg(collect_list("span").alias("spans")), "spans"
        )
        matched_texts = texts.join(
            broadcast_if_small(doc_spans.select("doc_id")), "doc_id", "left_semi"
        )
        return matched_texts.join(doc_spans, "doc_id")

    if runs.isEmpty():
        return runs
    anchors = join_texts(runs).mapInArrow(
        partial(_hash_middle_chunks, chunking=chunking), "digest long"
    )
    anchors = broadcast_if_small(write_interim(anchors.distinct(), "anchors"))
    chunks = texts.mapInArrow(
        partial(_hash_all_chunks, chunking=chunking), _CHUNK_SCHEMA
    )
    occurrences = chunks.join(anchors, "digest", "left_semi")
    hash_windows = partial(
        _compute_digest_rows, cut=_hash_surrounding_windows, chunking=chunking
    )
    return _find_duplicate_spans(
        join_texts(occurrences).mapInArrow(hash_windows, _DIGEST_SCHEMA)
    )


def _compute_digest_rows(
    batches: Batches, cut: Callable, chunking: ChunkingConfig
) -> Batches:
    """Apply ``cut`` to each batch and flag cross-document duplicates within it as ``seen``.

    Flagged rows need not be co-located with their copies, so their digests are salted. This limits
    skew: a passage shared by most documents sends only one document's rows per batch to its task.
    """
    for batch in filter(len, batches):
        rows = pa.concat_batches(
            [cut(sub_batch, chunking) for sub_batch in slice_batches([batch])]
        )
        doc_ids = rows["doc_id"].to_numpy()
        digests = rows["digest"].to_numpy().astype(np.uint64)
        _, digest_idx = np.unique(digests, return_inverse=True)
        min_doc_ids = np.full(len(digest_idx), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, digest_idx, doc_ids)
        is_duplicate = doc_ids > min_doc_ids[digest_idx]
        digests[is_duplicate] = mix64(
            mix64(digests[is_duplicate]) + doc_ids[is_duplicate].view(np.uint64)
        )
        rows = rows.set_column(1, "digest", pa.array(digests.view(np.int64)))
        yield rows.append_column("seen", pa.array(is_duplicate))


def _hash_all_chunks(batches: Batches, chunking: ChunkingConfig) -> Batches:
    return (_hash_chunks(docs, chunking) for docs in slice_batches(batches))


def _hash_middle_chunks(batches: Batches, chunking: ChunkingConfig) -> Batches:
    for docs in slice_batches(batches):
        words = TokenizedTexts(docs["text"], folding=IDENTITY_TABLE)
        _, starts, ends = _flatten_spans(docs, words)
        cut_points, chunk_starts, chunk_ends = _find_chunk_bounds(words, chunking)
        middle_idx = np.searchsorted(cut_points, (starts + ends) // 2, side="right") - 1
        yield _build_digest_batch(
            docs, words, chunk_starts[middle_idx], chunk_ends[middle_idx]
        ).select(["digest"])


def _hash_surrounding_windows(
    docs: pa.RecordBatch, chunking: ChunkingConfig
) -> pa.RecordBatch:
    words = TokenizedTexts(docs["text"], folding=IDENTITY_TABLE)
    width = chunking.min_words
    text_idx, starts, ends = _flatten_spans(docs, words)
    min_starts = np.maximum(ends - width, words.firsts[text_idx])
    max_starts = np.minimum(starts, words.firsts[text_idx + 1] - width)
    starts = sorted_distinct(concat_ranges(min_starts, max_starts - min_starts + 1))
    return _build_digest_batch(docs, words, starts, starts + width)


def _flatten_spans(
    docs: pa.RecordBatch, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten ``spans`` into text indices and batch-level start and end word offsets."""
    text_idx = docs["spans"].value_parent_indices().to_numpy()
    spans = docs["spans"].flatten()
    starts, ends = (spans.field(name).to_numpy() for name in ("start_word", "end_word"))
    return text_idx, words.firsts[text_idx] + starts, words.firsts[text_idx] + ends


def _hash_chunks(docs: pa.RecordBatch, chunking: ChunkingConfig) -> pa.RecordBatch:
    words = TokenizedTexts(docs["text"], folding=IDENTITY_TABLE)
    return _build_digest_batch(docs, words, *_find_chunk_bounds(words, chunking)[1:])


def _find_chunk_bounds(
    words: TokenizedTexts, chunking: ChunkingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return cut points and chunk start and end word offsets for texts of at least ``min_words``."""
    cut_points = find_cut_points(words, chunking.window)
    text_idx = words.text_of(cut_points)
    next_cut_points = np.append(cut_points, len(words))[1:]
    has_min_words = words.counts[text_idx] >= chunking.min_words
    cut_points = cut_points[has_min_words]
    next_cut_points = next_cut_points[has_min_words]
    text_idx = text_idx[has_min_words]
    starts = np.minimum(cut_points, words.firsts[text_idx + 1] - MIN_CHUNK_WORDS)
    return cut_points, starts, np.maximum(next_cut_points, starts + MIN_CHUNK_WORDS)


def _build_digest_batch(
    docs: pa.RecordBatch, words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(words.text_of(starts)),
            "digest": span_hashes(words.hashes(), starts, ends - starts).view(np.int64),
            "span": build_span_array(words, starts, ends),
        }
    )


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the gear hash of the ``CHUNK_BYTES`` bytes starting at each position.

    The recurrence is ``h = (h << GEAR_SHIFT) + GEAR_TABLE[byte]``. Hashes of adjacent ranges combine
    with a single shift, so repeatedly doubling the width replaces the per-byte loop.
    """
    hashes, width = GEAR_TABLE.take(data), 1
    while width < CHUNK_BYTES:
        hashes = (hashes[:-width] << np.uint32(GEAR_SHIFT * width)) + hashes[width:]
        width *= 2
    return hashes


def find_cut_points(words: TokenizedTexts, window: int) -> np.ndarray:
    """Return chunk start indices: each text's first word and each window's minimum-hash word."""
    hashes = compute_gear_hashes(words.data)[words.starts].astype(np.uint64)
    sort_keys = hashes << np.uint64(32) | np.arange(len(words), dtype=np.uint64)
    window_minima = sort_keys.copy()
    for offset in range(1, window):
        np.minimum(
            window_minima[:-offset], sort_keys[offset:], out=window_minima[:-offset]
        )
    is_cut_point = np.zeros(len(words) + 1, bool)
    is_cut_point[window_minima[words.window_starts(window)].astype(np.uint32)] = True
    is_cut_point[words.firsts] = True
    return np.flatnonzero(is_cut_point[:-1])
