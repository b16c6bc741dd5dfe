"""Executor-side steps of ``near_dedup``: MinHash sketching, candidate pruning and verification."""

from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b
from itertools import pairwise
from math import ceil, comb, log

import numpy as np
import pyarrow as pa

from gatebook.llm.arrays import (
    Batches,
    to_binary_array,
    to_list_array,
    mix64,
    counts_to_offsets,
    random_uint64,
    concat_ranges,
    slice_batches,
    sorted_distinct,
)
from gatebook.llm.words import TokenizedTexts, span_hashes

HASHES_PER_BAND = 5
HASHES_PER_BATCH = 32
MIN_BATCHES = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings that determine when two documents are near-duplicates.

    Attributes:
        shingle_words: The number of consecutive words in a shingle.
        threshold: The minimum Jaccard similarity of two shingle sets, compared as an exact fraction.
        miss_probability: The accepted false-negative rate for a pair exactly at the threshold. Half
            of it determines the number of bands, and half is split across the pruning steps.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        in_range = 0 < self.threshold <= 1 and 0 < self.miss_probability < 1
        if self.shingle_words < 1 or not in_range:
            raise ValueError(f"not a usable similarity: {self}")

    @property
    def band_hashes(self) -> int:
        """Hashes per band, reduced for low thresholds so a pair still matches on 20% of bands."""
        return max(
            n
            for n in range(1, HASHES_PER_BAND + 1)
            if n == 1 or self.threshold**n >= 0.2
        )

    @property
    def bands(self) -> int:
        mismatch_prob = 1 - self.threshold**self.band_hashes
        return (
            ceil(log(self.miss_probability / 2) / log(mismatch_prob))
            if mismatch_prob
            else 1
        )

    @property
    def batches(self) -> int:
        return max(MIN_BATCHES, ceil(self.bands * self.band_hashes / HASHES_PER_BATCH))

    def least_matches(self) -> list[int]:
        """Return the minimum matching hashes a pair needs after each batch to remain a candidate.

        Under a uniform prior, m matches among n hashes give the similarity the posterior
        Beta(m + 1, n - m + 1), whose mass above t is P(Binomial(n + 1, t) <= m). The probability
        that a pair exactly at t has at most m matches is at most 1 / (1 - t) times that mass.
        """
        t, min_matches = self.threshold, []
        error_budget = (1 - t) * self.miss_probability / 2 / self.batches
        for n in range(
            HASHES_PER_BATCH, (self.batches + 1) * HASHES_PER_BATCH, HASHES_PER_BATCH
        ):
            pmf = [comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)]
            min_matches.append(int(np.searchsorted(np.cumsum(pmf), error_budget)))
        return min_matches


def _get_shingle_bounds(
    words: TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each shingle's start index and width, and each text's offset into the shingles."""
    widths = np.minimum(words.counts, width)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    return (
        concat_ranges(words.firsts[:-1], counts),
        np.repeat(widths, counts),
        counts_to_offsets(counts),
    )


def _hash_shingles(
    words: TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return all shingle hashes, each text's offset into them, and each text's distinct hashes."""
    starts, widths, offsets = _get_shingle_bounds(words, width)
    hashes = mix64(span_hashes(words.hashes(), starts, widths))
    return (
        hashes,
        offsets,
        [sorted_distinct(hashes[start:end]) for start, end in pairwise(offsets)],
    )


def shingle_rows(batches: Batches, width: int) -> Batches:
    """Yield ``(doc_id, size, shingle)`` for each distinct shingle of each text."""
    for docs in slice_batches(batches):
        *_, shingle_sets = _hash_shingles(TokenizedTexts(docs["text"]), width)
        sizes = [len(shingles) for shingles in shingle_sets]
        doc_ids, shingles = docs["doc_id"].to_numpy(), np.concatenate(
            shingle_sets
        ).view(np.int64)
        columns = {"doc_id": np.repeat(doc_ids, sizes), "size": np.repeat(sizes, sizes)}
        yield pa.record_batch(columns | {"shingle": shingles})


def sketch_rows(batches: Batches, similarity: SimilarityConfig) -> Batches:
    """Yield each text's shingle count, 128-bit shingle set digest and 16-bit MinHash values."""
    multipliers = (
        random_uint64(similarity.batches * HASHES_PER_BATCH, seed=2).astype(np.uint32)
        | 1
    )
    for docs in slice_batches(batches, size=2**20):
        words = TokenizedTexts(docs["text"])
        hashes, offsets, shingle_sets = _hash_shingles(words, similarity.shingle_words)
        hashes32 = hashes.astype(np.uint32)
        non_empty = words.counts > 0
        permuted = np.empty_like(hashes32)
        starts = offsets[:-1][non_empty]
        minhashes = np.zeros((len(multipliers), len(docs)), np.uint32)
        for row, multiplier in zip(minhashes, multipliers):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(hashes32, multiplier, out=permuted), starts
            )
        signatures = (minhashes ^ (minhashes >> 16)).astype("<u2").T
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_words": words.counts,
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                ],
                "signature": [signature.tobytes() for signature in signatures],
            }
        )


def filter_candidate_pairs(
    signatures: np.ndarray, left: np.ndarray, right: np.ndarray, min_matches: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs with at least ``min_matches`` matching hashes after every batch."""
    matches = np.zeros(len(left), np.int64)
    for batch_index, required_matches in enumerate(min_matches):
        if len(left) == 0:
            break
        batch = signatures[
            :, batch_index * HASHES_PER_BATCH : (batch_index + 1) * HASHES_PER_BATCH
        ]
        matches = matches + (batch[left] == batch[right]).sum(axis=1)
        is_candidate = matches >= required_matches
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
    return left, right


def prune_tile(tile: pa.Table, min_matches: list[int], band_hashes: int) -> pa.Table:
    """Prune a tile's candidate pairs and return the documents in the remaining pairs.

    Each probe-side document (``seeks`` is true) lists its candidates' ids in ``partners``.
    """
    doc_ids, labels, is_probe_row, is_probe_doc = (
        tile[name].to_numpy() for name in ("doc_id", "label", "seeks", "is_seeker")
    )
    signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), "<u2").reshape(
        len(doc_ids), -1
    )
    probe_rows = np.flatnonzero(is_probe_row)
    build_rows = np.flatnonzero(~is_probe_row)
    is_canonical_pair = ~is_probe_doc[build_rows] | (
        doc_ids[probe_rows, None] < doc_ids[build_rows]
    )
    left, right = np.nonzero(
        is_canonical_pair & (labels[probe_rows, None] != labels[build_rows])
    )
    left, right = filter_candidate_pairs(
        signatures, probe_rows[left], build_rows[right], min_matches
    )

    # Deduplicate across bands: keep a pair only in the first band on which it matches.
    for band in range(tile["band"][0].as_py() if len(left) else 0):
        earlier_band = signatures[:, band * band_hashes : (band + 1) * band_hashes]
        differs = (earlier_band[left] != earlier_band[right]).any(axis=1)
        left, right = left[differs], right[differs]

    rows = np.concatenate([left, right])
    unique_ids, first_rows, codes = np.unique(
        doc_ids[rows], return_index=True, return_inverse=True
    )
    probe_codes = codes[: len(left)]
    partner_ids = doc_ids[right][np.argsort(probe_codes, kind="stable")]
    candidates = tile.select(["tile", "doc_id", "label"]).take(rows[first_rows])
    partner_lists = to_list_array(
        partner_ids, np.bincount(probe_codes, minlength=len(unique_ids))
    )
    return candidates.append_column("partners", partner_lists)


def verify_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return edges connecting the labels of a tile's pairs that meet the exact Jaccard threshold.

    Pairs that are already connected are skipped.
    """
    shingle_sets, n_distinct = _build_exact_shingle_sets(
        tile["text"].combine_chunks(), similarity.shingle_words
    )
    threshold = Fraction(str(similarity.threshold))
    row_by_id = {doc_id: row for row, doc_id in enumerate(tile["doc_id"].to_pylist())}
    labels = tile["label"].to_numpy().copy()
    probe_mask = np.zeros(n_distinct, bool)
    edges = []
    for probe_row, partner_ids in enumerate(tile["partners"].to_pylist()):
        probe_mask[shingle_sets[probe_row]] = True
        for partner_row in map(row_by_id.get, partner_ids):
            if labels[partner_row] != labels[probe_row]:
                intersection = int(
                    np.count_nonzero(probe_mask[shingle_sets[partner_row]])
                )
                union = (
                    len(shingle_sets[probe_row])
                    + len(shingle_sets[partner_row])
                    - intersection
                )
                if intersection * threshold.denominator >= union * threshold.numerator:
                    edges.append((labels[probe_row], labels[partner_row]))
                    labels[labels == labels[partner_row]] = labels[probe_row]
        probe_mask[shingle_sets[probe_row]] = False
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _build_exact_shingle_sets(
    texts: pa.Array, width: int
) -> tuple[list[np.ndarray], int]:
    """Return each text's set of collision-free shingle ids, and the number of distinct shingles."""
    words = TokenizedTexts(texts)
    word_ids = words.spellings().dictionary_encode().indices.to_numpy()
    starts, widths, offsets = _get_shingle_bounds(words, width)
    shingle_word_ids = np.empty((len(starts), width), np.int32)
    for position in range(width):
        shingle_word_ids[:, position] = np.where(
            position < widths, word_ids.take(starts + position, mode="clip"), -1
        )
    byte_offsets = np.arange(len(starts) + 1) * width * shingle_word_ids.itemsize
    shingles = to_binary_array(
        shingle_word_ids.ravel(), byte_offsets
    ).dictionary_encode()
    shingle_ids = shingles.indices.to_numpy()
    shingle_sets = [
        sorted_distinct(shingle_ids[start:end]) for start, end in pairwise(offsets)
    ]
    return shingle_sets, len(shingles.dictionary)
