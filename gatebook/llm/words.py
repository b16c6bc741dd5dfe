"""Vectorized tokenization and token hashing for batches of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gatebook.llm.arrays import (
    HASH_MULTIPLIER,
    to_binary_array,
    byte_view,
    sum_by_group,
    mix64,
    counts_to_offsets,
    concat_ranges,
)

LOWERCASE_TABLE = bytes(range(256)).lower()
IDENTITY_TABLE = bytes(range(256))

# Tokens are read in 8-byte chunks. Padding each text with as many spaces keeps reads in bounds.
CHUNK_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(CHUNK_BYTES + 1)], np.uint64
)


def build_byte_class_table(characters: str, beyond_ascii: bool = False) -> bytes:
    """Build a ``bytes.translate`` table mapping the given ASCII characters to 1 and others to 0.

    Non-ASCII bytes map to ``beyond_ascii``.
    """
    return bytes(
        chr(byte) in characters if byte < 128 else beyond_ascii for byte in range(256)
    )


NOT_SPACE = bytes(1 - flag for flag in build_byte_class_table(string.whitespace))
ALPHANUMERIC = build_byte_class_table(
    string.ascii_letters + string.digits, beyond_ascii=True
)


class TokenizedTexts:
    """A batch of texts split into tokens, which are maximal runs of bytes in ``token_class``.

    Tokens are indexed consecutively across the batch. A null text has no tokens.

    Attributes:
        raw: The concatenated UTF-8 bytes of all texts, each padded with ``CHUNK_BYTES`` spaces.
        data: ``raw`` normalized with the ``folding`` table, used to compare tokens.
        text_starts: The start offset of each text in ``data``, followed by the total length.
        starts, ends: The start and end offsets of each token in ``data``.
        firsts: The index of each text's first token, followed by the total token count.
        counts: The number of tokens in each text.
    """

    def __init__(
        self,
        texts: pa.Array,
        token_class: bytes = NOT_SPACE,
        folding: bytes = LOWERCASE_TABLE,
    ):
        texts = texts.cast(pa.binary()).fill_null(b"")
        padded, self.text_starts = byte_view(
            pc.binary_join_element_wise(texts, b"", b" " * CHUNK_BYTES)
        )
        self.raw = padded.tobytes()
        self.data = np.frombuffer(self.raw.translate(folding), np.uint8)
        self._edges = np.flatnonzero(np.diff(self.bytes_in(token_class), prepend=False))
        self.starts, self.ends = self._edges[::2].copy(), self._edges[1::2].copy()
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.firsts)

    def __len__(self) -> int:
        return len(self.starts)

    def bytes_in(self, byte_class: bytes) -> np.ndarray:
        """Return a mask of the bytes in ``byte_class``, a table from ``build_byte_class_table``."""
        return np.frombuffer(self.raw.translate(byte_class), bool)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token ``values`` for each text."""
        return sum_by_group(values, self.firsts)

    def text_of(self, token_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.firsts, token_indices, side="right") - 1

    def spellings(self) -> pa.Array:
        """Return the normalized bytes of each token."""
        gaps_and_tokens = to_binary_array(self.data, np.concatenate(([0], self._edges)))
        return gaps_and_tokens.take(np.arange(1, len(self._edges), 2))

    def read(self, positions: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read ``lengths`` bytes, capped at ``CHUNK_BYTES``, at each position as a uint64."""
        chunks = np.ndarray(
            len(self.data) - CHUNK_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        return chunks[positions] & _LOW_BYTE_MASKS[np.minimum(lengths, CHUNK_BYTES)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token, covering all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self.read(self.starts, lengths) + lengths.view(np.uint64) * HASH_MULTIPLIER
        )
        long_idx = np.flatnonzero(lengths > CHUNK_BYTES)
        extra_chunks = (lengths[long_idx] - 1) // CHUNK_BYTES
        token_idx = np.repeat(long_idx, extra_chunks)
        offsets = CHUNK_BYTES * concat_ranges(np.ones_like(long_idx), extra_chunks)
        chunks = self.read(
            self.starts[token_idx] + offsets, lengths[token_idx] - offsets
        )
        chunks = mix64(chunks ^ mix64(offsets.view(np.uint64)))
        hashes[long_idx] = mix64(
            hashes[long_idx]
            + np.add.reduceat(chunks, counts_to_offsets(extra_chunks)[:-1])
        )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-token n-gram that lies within a single text."""
        return concat_ranges(self.firsts[:-1], np.maximum(self.counts - width + 1, 0))


def ngram_hashes(token_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` consecutive tokens."""
    num_windows = max(len(token_hashes) - width + 1, 0)
    window_hashes = token_hashes[:num_windows].copy()
    for offset in range(1, width):
        window_hashes *= HASH_MULTIPLIER
        window_hashes += token_hashes[offset : offset + num_windows]
    return window_hashes


def span_hashes(
    token_hashes: np.ndarray, starts: np.ndarray, widths: np.ndarray
) -> np.ndarray:
    """Hash short token spans of varying widths, matching ``ngram_hashes`` for each width."""
    hashes = token_hashes[starts]
    for offset in range(1, widths.max(initial=0)):
        next_hashes = token_hashes.take(starts + offset, mode="clip")
        hashes = np.where(
            offset < widths, hashes * HASH_MULTIPLIER + next_hashes, hashes
        )
    return hashes
