"""Shuffle large numbers of small records as compressed blocks.

As a Spark row, a record of a few small integers takes several times the space of the word it
represents. To avoid that overhead, the records a task sends to one shard are serialized into one
binary block, and Spark shuffles and groups the blocks. Records are the columns of an int64 matrix.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from gatebook.llm.arrays import find_run_boundaries
from gatebook.session import get_shuffle_partitions

BLOCK_SCHEMA = "shard long, kind string, fields int, records int, content binary"
RECORDS_PER_SHARD = 3_000_000
# Maximum number of partitions a task splits its records into, so blocks stay large enough to be
# efficient. Higher shard counts use additional shuffle stages.
FAN_OUT = 1024

_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "kind": pa.string(),
        "fields": pa.int32(),
        "records": pa.int32(),
        "content": pa.binary(),
    }
)
_DECODE_BATCH_RECORDS = 200_000


def compute_shard_count(spark: SparkSession, num_records: int) -> int:
    """Return a shard count that fits each shard in task memory and keeps all tasks busy."""
    return max(get_shuffle_partitions(spark), ceil(num_records / RECORDS_PER_SHARD))


def post(kind: str, records: np.ndarray, shard_ids: np.ndarray) -> pa.RecordBatch:
    """Encode records as blocks keyed by shard. ``kind`` distinguishes a shard's inputs."""
    next_shard_ids, partition_ids = np.divmod(shard_ids.astype(np.int64), FAN_OUT)
    order = np.argsort(partition_ids.astype(np.uint16), kind="stable")
    partition_ids = partition_ids[order]
    records = np.vstack([next_shard_ids, records]).take(order, axis=1)
    # Group bytes by significance so the zero high bytes of small integers compress well.
    byte_planes = records.view(np.uint8).reshape(*records.shape, 8).transpose(0, 2, 1)
    codec = pa.Codec("zstd", 1)
    bounds = find_run_boundaries(partition_ids)
    payloads = (
        byte_planes[..., start:end].tobytes() for start, end in pairwise(bounds)
    )
    compressed = [codec.compress(payload, asbytes=True) for payload in payloads]
    columns = [
        partition_ids[bounds[:-1]],
        [kind] * len(compressed),
        [len(records)] * len(compressed),
    ]
    return pa.record_batch(
        [*columns, np.diff(bounds), compressed], schema=_BLOCK_ARROW_SCHEMA
    )


def iter_records(blocks: pa.Table, kind: str) -> Iterator[np.ndarray]:
    """Yield the records of the given kind from a shard's blocks, in batches of bounded size."""
    for records in _decode_blocks(blocks.filter(pc.equal(blocks["kind"], kind))):
        yield records[1:]


def read_all_records(blocks: pa.Table, kind: str, num_fields: int) -> np.ndarray:
    return np.hstack([np.empty((num_fields, 0), np.int64), *iter_records(blocks, kind)])


def apply_per_shard(
    blocks: DataFrame,
    num_shards: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str = BLOCK_SCHEMA,
) -> DataFrame:
    """Shuffle blocks to their target shards and call ``func`` once per shard with all its blocks."""
    routed_shards = FAN_OUT
    while routed_shards < num_shards:
        salt = pmod(xxhash64("content"), lit(ceil(num_shards / routed_shards)))
        blocks = blocks.groupBy("shard", "kind", salt).applyInArrow(
            _make_forwarder(routed_shards), BLOCK_SCHEMA
        )
        routed_shards *= FAN_OUT
    return blocks.groupBy("shard").applyInArrow(lambda shard: func(shard), schema)


def blocks_to_table(blocks: Iterable[pa.RecordBatch]) -> pa.Table:
    return pa.Table.from_batches(list(blocks), _BLOCK_ARROW_SCHEMA)


def _make_forwarder(routed_shards: int) -> Callable[[pa.Table], pa.Table]:
    def forward(blocks: pa.Table) -> pa.Table:
        kind = blocks["kind"][0].as_py()
        repartitioned = blocks_to_table(
            post(kind, records[1:], records[0]) for records in _decode_blocks(blocks)
        )
        shard_ids = pc.add(
            pc.multiply(repartitioned["shard"], routed_shards), blocks["shard"][0]
        )
        return repartitioned.set_column(0, "shard", shard_ids)

    return forward


def _decode_blocks(blocks: pa.Table) -> Iterator[np.ndarray]:
    codec = pa.Codec("zstd")
    buffered = []
    num_buffered = 0
    shapes = zip(blocks["fields"].to_pylist(), blocks["records"].to_pylist())
    for (num_fields, num_records), content in zip(shapes, blocks["content"]):
        byte_planes = codec.decompress(
            content.as_buffer(), 8 * num_fields * num_records
        )
        buffered.append(
            np.frombuffer(byte_planes, np.uint8).reshape(num_fields, 8, num_records)
        )
        num_buffered += num_records
        if num_buffered >= _DECODE_BATCH_RECORDS:
            yield _decode_byte_planes(buffered)
            buffered, num_buffered = [], 0
    if buffered:
        yield _decode_byte_planes(buffered)


def _decode_byte_planes(parts: list[np.ndarray]) -> np.ndarray:
    byte_planes = np.concatenate(parts, axis=2)
    return np.ascontiguousarray(byte_planes.transpose(0, 2, 1)).view(np.int64)[..., 0]
