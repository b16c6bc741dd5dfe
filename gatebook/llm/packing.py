"""Pack documents into training sequences with best-two-fit (Friesen and Langston, 1991).

Each sequence is filled greedily, longest piece first. Its smallest piece is then swapped for two
unpacked pieces if that leaves less unused space.

Pieces of equal length are interchangeable, so the whole corpus is planned at once from a histogram
of piece lengths, which has at most ``capacity`` entries. The plan lists which lengths share a
sequence and how often that pattern repeats, and the n-th piece of a length gets the n-th slot
planned for that length. The result matches a sequential run, regardless of partitioning.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from gatebook.llm.arrays import Batches
from gatebook.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    deduplicate_by_id,
    store,
    unpack_row_struct,
)
from gatebook.llm.tokens import Encoder, broadcast_tokenizer
from gatebook.operators.numbering import number_rows

MAX_SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)
_BATCH_TOKENS = 2**20


def pack_documents(
    docs: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return the rows of ``split_into_pieces`` with ``sequence_id`` and ``offset`` added."""
    return assign_pieces_to_sequences(
        split_into_pieces(docs, capacity, end_id, tokenizer_path), capacity
    )


def split_into_pieces(
    docs: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the token ids into pieces.

    Returns ``(doc_id, piece, start, length, ids)``. Only documents longer than ``capacity`` are
    split: the first piece holds the remainder and all others are full. ``ids`` is encoded as
    little-endian unsigned 32-bit integers.

    A null or empty text yields only ``end_id``. Rows with a null id are dropped, and duplicate ids
    are deduplicated by keeping the greatest text. Other columns are ignored. Empty input returns no
    rows.
    """
    if capacity < 1:
        raise ValueError(f"the capacity must be at least 1, got {capacity}")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    split_fn = partial(
        _tokenize_and_split, tokenizer=tokenizer, capacity=capacity, end_id=end_id
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return deduplicate_by_id(select_id_and_text(docs)).mapInArrow(split_fn, schema)


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` in ``pieces (doc_id, piece, length, ...)``.

    Both are zero-based and have no gaps. Pieces of equal length are assigned in ``(doc_id, piece)``
    order, which must be a unique key. Raises ``ValueError`` if a length is null or outside 1 to
    ``capacity``.
    """
    pieces = store(pieces, "pieces")
    key_columns = ["doc_id", "piece"]
    lengths = pieces.select(*key_columns, "length")
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(lengths.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")

    plan = np.array(list(_generate_placements(counts, capacity)), np.int64).reshape(
        -1, len(_PLACEMENT_COLUMNS)
    )
    placements = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(_PLACEMENT_COLUMNS, plan.T)))
    )
    ranked = number_rows(lengths, key_columns, "rank", group=["length"])
    assignments = ranked.join(broadcast_if_small(placements, len(plan)), "length")
    assignments = assignments.filter(
        "first_rank <= rank AND rank < end_rank"
    ).selectExpr(
        *key_columns,
        "first_sequence + (rank - first_rank) div copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )
    row_structs = pieces.select(*key_columns, struct("*").alias("row"))
    joined = row_structs.join(
        broadcast_if_small(assignments, sum(counts.values())), key_columns
    )
    return unpack_row_struct(
        joined,
        pieces.columns,
        {name: assignments[name] for name in assignments.columns[2:]},
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one ``(sequence_id, length, ids, pieces)`` row per sequence."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("p")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate("p.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias("ids"),
        transform("p", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def best_two_fit(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Pack a length histogram, yielding each sequence's piece lengths and its repeat count."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    while remaining.any():
        greedy = _fill_greedily(remaining, capacity)
        pattern = _swap_smallest_for_two(greedy, remaining, capacity)
        # The pattern repeats while enough pieces remain for both the greedy and final selections.
        required = greedy | pattern
        repeats = (
            min(
                int(remaining[size] - required[size]) // n
                for size, n in pattern.items()
            )
            + 1
        )
        remaining[list(pattern)] -= repeats * np.array(list(pattern.values()))
        yield pattern, repeats


def _fill_greedily(remaining: np.ndarray, capacity: int) -> Counter:
    selected = Counter()
    free_space = capacity
    max_size = capacity
    while len(
        candidate_sizes := np.flatnonzero(remaining[: min(free_space, max_size) + 1])
    ):
        size = int(candidate_sizes[-1])
        selected[size] = min(int(remaining[size]), free_space // size)
        free_space = free_space - size * selected[size]
        max_size = size - 1
    return selected


def _swap_smallest_for_two(
    selected: Counter, remaining: np.ndarray, capacity: int
) -> Counter:
    """Replace the smallest piece with two unpacked pieces if they leave less unused space.

    Ties go to the most balanced pair, which saves the small pieces for later gaps.
    """
    smallest = min(selected)
    gap = capacity - sum(size * n for size, n in selected.items()) + smallest
    if selected.total() == 1 or gap == smallest:
        return selected
    unpacked = remaining.copy()
    unpacked[list(selected)] -= list(selected.values())
    sizes = np.flatnonzero(unpacked[:gap])
    smaller = sizes[2 * sizes <= gap]
    larger = sizes[np.searchsorted(sizes, gap - smaller, side="right") - 1]
    totals = np.where((larger > smaller) | (unpacked[smaller] > 1), smaller + larger, 0)
    if totals.max(initial=0) <= smallest:
        return selected
    best = np.flatnonzero(totals == totals.max())[-1]
    return (
        selected
        - Counter([smallest])
        + Counter([int(smaller[best]), int(larger[best])])
    )


def _generate_placements(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield a ``_PLACEMENT_COLUMNS`` row with the rank range for each pattern and piece length."""
    next_rank = dict.fromkeys(counts, 1)
    sequence_id = 0
    for pattern, repeats in best_two_fit(counts, capacity):
        offset = 0
        for size, copies in sorted(pattern.items(), reverse=True):
            yield size, next_rank[size], next_rank[
                size
            ] + copies * repeats, copies, sequence_id, offset
            next_rank[size] += copies * repeats
            offset += copies * size
        sequence_id += repeats


def _tokenize_and_split(
    batches: Batches, tokenizer: Broadcast, capacity: int, end_id: int
) -> Batches:
    rows, num_tokens = [], 0
    for docs, encoded in Encoder(tokenizer).batches(batches):
        for doc_id, ids in zip(docs["doc_id"].to_pylist(), encoded):
            ids = np.append(ids, end_id).astype("<u4")
            bounds = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
            for piece, (start, end) in enumerate(pairwise(bounds)):
                rows.append(
                    (doc_id, piece, start, end - start, ids[start:end].tobytes())
                )
            num_tokens += len(ids)
            if num_tokens >= _BATCH_TOKENS:
                yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)
                rows, num_tokens = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)
