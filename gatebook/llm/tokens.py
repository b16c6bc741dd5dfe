"""Tokenize texts with a ``tokenizers`` file, encoding each distinct word only once per batch."""

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from gatebook.llm.arrays import (
    Batches,
    to_binary_array,
    byte_view,
    sum_by_group,
    counts_to_offsets,
    concat_ranges,
    find_run_boundaries,
    slice_batches,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Larger slices have a higher share of duplicate words, so deduplication saves more work.
_SLICE_BYTES = 2**24
_CALL_BYTES = 2**17
_JOINED_BYTES = 2**11


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file, by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    return spark.sparkContext.broadcast(
        (tokenizer_json, _token_bytes(json.loads(tokenizer_json)))
    )


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return the byte length of each token id, or None unless words are encoded independently."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    encodes_words_independently = (
        config["normalizer"] is None
        and config["model"].get("type") == "BPE"
        and not config["model"].get("end_of_word_suffix")
        and not config["model"].get("continuing_subword_prefix")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and all(
            token["content"].split() == [token["content"]] for token in added_tokens
        )
    )
    if not encodes_words_independently:
        return None
    byte_lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )


@dataclass(frozen=True)
class EncodedBatch:
    """Texts as dictionary-encoded spans (``stretches``), with token ids for each distinct span."""

    first_stretches: np.ndarray
    stretches: np.ndarray
    id_starts: np.ndarray
    id_counts: np.ndarray
    ids: np.ndarray

    def lengths(self) -> np.ndarray:
        return sum_by_group(self.id_counts[self.stretches], self.first_stretches)

    def __iter__(self) -> Iterator[np.ndarray]:
        """Yield the token ids of each text."""
        for start, end in pairwise(self.first_stretches):
            span_indices = self.stretches[start:end]
            yield self.ids[
                concat_ranges(
                    self.id_starts[span_indices], self.id_counts[span_indices]
                )
            ]


class Encoder:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level BPE token never extends from a word into the following whitespace, so texts are
    split into spans at those boundaries and only distinct spans are encoded. For any other
    tokenizer, each text is a single span. Null texts are treated as empty.
    """

    def __init__(self, shared: Broadcast) -> None:
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer_json, self._token_bytes = shared.value
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def batches(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, EncodedBatch]]:
        for docs in slice_batches(batches, size=_SLICE_BYTES):
            yield docs, self.encode(docs["text"])

    def encode(self, texts: pa.Array) -> EncodedBatch:
        data, text_starts = byte_view(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_starts] = True
        if self._token_bytes is not None:
            is_boundary[3:-1] |= _find_word_ends(data)
        boundaries = np.flatnonzero(is_boundary)
        first_spans = np.searchsorted(boundaries, text_starts)
        dict_array = to_binary_array(data, boundaries).dictionary_encode()
        span_indices = dict_array.indices.to_numpy()

        is_edge = np.zeros(len(dict_array.dictionary), bool)
        is_edge[span_indices[first_spans[first_spans < len(span_indices)]]] = True
        is_edge[span_indices[first_spans[first_spans > 0] - 1]] = True
        edge_ids, edge_counts = self._encode_each(dict_array.dictionary.filter(is_edge))
        inner_ids, inner_counts = self._encode_joined(
            dict_array.dictionary.filter(~is_edge)
        )
        starts, counts = np.empty((2, len(is_edge)), np.int64)
        starts[is_edge], counts[is_edge] = (
            counts_to_offsets(edge_counts)[:-1],
            edge_counts,
        )
        starts[~is_edge], counts[~is_edge] = (
            counts_to_offsets(inner_counts)[:-1],
            inner_counts,
        )
        starts[~is_edge] += len(edge_ids)
        return EncodedBatch(
            first_spans,
            span_indices,
            starts,
            counts,
            np.concatenate([edge_ids, inner_ids]),
        )

    def _encode_each(self, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.empty(0, np.uint32)], []
        batch = pa.record_batch({"text": spans.cast(pa.large_string())})
        for batch_slice in slice_batches([batch], size=_CALL_BYTES):
            texts = batch_slice["text"].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
            counts += map(len, id_lists)
        return np.concatenate(ids), np.array(counts, np.int64)

    def _encode_joined(self, spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate inner spans to encode many per call; their ids do not depend on order."""
        if len(spans) == 0:
            return self._encode_each(spans)
        data, offsets = byte_view(spans)
        concatenated = to_binary_array(
            data, offsets[find_run_boundaries(offsets[:-1] // _JOINED_BYTES)]
        )
        ids, _ = self._encode_each(concatenated)
        return ids, np.diff(
            np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
        )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask over ``data[3:]`` of spaces and line feeds that follow non-whitespace.

    The check is conservative: all non-ASCII whitespace has the UTF-8 lead byte C2, E1, E2 or E3,
    so any character with one of those lead bytes is treated as possible whitespace.
    """
    current = data[3:]
    prev1 = data[2:-1]
    prev2 = data[1:-2]
    prev3 = data[:-3]
    follows_word = (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 & 0xFC) != 0xE0)
    return ((current == 0x20) | (current == 0x0A)) & follows_word
