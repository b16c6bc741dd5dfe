"""Approximate nearest-neighbour search by cosine, using cross-polytope LSH (Andoni et al., 2015).

Each hash applies a pseudo-random rotation (three rounds of sign flips and fast Hadamard transforms)
and returns the closest signed axis. Each hash table assigns a vector to one bucket. A query probes
its highest-scoring buckets in every table, and the candidates are ranked by exact cosine similarity.

The bucket count grows with the dataset, so buckets stay small. The probe count is tuned on a sample
of the queries: it is the smallest count that reaches the target recall.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    expr,
    forall,
    greatest,
    lit,
)
from pyspark.sql.types import ArrayType, LongType, StructType

from gatebook.llm.arrays import Batches, random_uint64, matrix_to_list_array
from gatebook.llm.frames import bounded_sample, deduplicate_by_id, store
from gatebook.operators.joins import HotKeys, skew_join, explode_pair_tiles

BUCKET_ROWS = 512
# Approximate limit on the queries, and on the vectors, that one task compares, whatever the skew.
BLOCK_ROWS = 1024
_ROTATION_STEPS = 3
_MIN_DIMENSION = 16
_PROBE_CELLS = 2**21
# Well above the rounding error of a matrix product, so the shortlist never drops a tied candidate.
_SHORTLIST_MARGIN = 1e-9
_VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


def hadamard_transform(rows: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to rows whose width is a power of two."""
    num_rows, width = rows.shape
    for level in range(width.bit_length() - 1):
        pairs = rows.reshape(num_rows, width >> (level + 1), 2, 1 << level)
        rows = np.stack(
            [pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2
        )
    return rows.reshape(num_rows, width) / np.sqrt(width)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH family for ``width``-dimensional vectors: ``tables`` tables of ``2 ** bits`` buckets.

    Each table concatenates enough cross-polytope hashes to produce ``bits`` bits. The last hash may
    use only a subset of the axes.
    """

    width: int
    bits: int
    tables: int
    seed: int = 0

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the top ``num_probes`` buckets per vector and table, the vector's own first."""
        num_probes = min(num_probes, 2**self.bits)
        buckets = np.empty((len(vectors), self.tables, num_probes), np.int64)
        batch_size = max(1, _PROBE_CELLS // (2 * self.width * num_probes))
        for start in range(0, len(vectors), batch_size):
            for table in range(self.tables):
                row_slice = slice(start, start + batch_size)
                buckets[row_slice, table] = self._best_buckets(
                    vectors[row_slice], table, num_probes
                )
        return buckets

    def rotate(self, vectors: np.ndarray, table: int, polytope: int) -> np.ndarray:
        seed = self.seed << 32 | table << 16 | polytope
        sign_bits = random_uint64(_ROTATION_STEPS * self.width, seed) % np.uint64(2)
        for signs in 1.0 - 2.0 * sign_bits.reshape(_ROTATION_STEPS, self.width):
            vectors = hadamard_transform(vectors * signs)
        return vectors

    def _best_buckets(
        self, vectors: np.ndarray, table: int, num_probes: int
    ) -> np.ndarray:
        """Return the top buckets, scored by the sum of the vector's projections onto their axes."""
        buckets, scores = np.full((len(vectors), 1), table), np.zeros((len(vectors), 1))
        bits_per_polytope = self.width.bit_length()
        for polytope, used_bits in enumerate(range(0, self.bits, bits_per_polytope)):
            num_vertices = 2 ** min(bits_per_polytope, self.bits - used_bits)
            projections = self.rotate(vectors, table, polytope)[:, : num_vertices // 2]
            scores = (
                scores[:, :, None] + np.hstack([projections, -projections])[:, None, :]
            )
            buckets = buckets[:, :, None] * num_vertices + np.arange(num_vertices)
            scores, buckets = scores.reshape(len(vectors), -1), buckets.reshape(
                len(vectors), -1
            )
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :num_probes]
            scores, buckets = (
                np.take_along_axis(arr, top_indices, 1) for arr in (scores, buckets)
            )
        return buckets


class VectorIndex:
    """LSH index over ``vectors (vec_id, embedding)``, materialized in shared storage.

    Vectors that are null, empty or all zero, or have a null or non-finite component, are excluded
    both as candidates and as queries. Shorter vectors are zero-padded. Rows with a null id are
    dropped, and duplicate ids are deduplicated by keeping the greatest vector. Other columns are
    ignored. A search returns no rows if there are no vectors or no queries.
    """

    def __init__(self, vectors: DataFrame, tables: int = 4, seed: int = 0) -> None:
        vectors = _filter_valid_vectors(vectors)
        self.size, max_dimension = vectors.agg(
            count("*"), F.max(F.size("embedding"))
        ).first()
        width = max(_MIN_DIMENSION, 1 << ((max_dimension or 1) - 1).bit_length())
        bits = max(width.bit_length(), ceil(log2(max(1, self.size / BUCKET_ROWS))))
        self.hash = CrossPolytopeHash(width, bits, tables, seed)
        self.rows = store(self._with_buckets(vectors, probes=1), "vector-index")

    def search(
        self, queries: DataFrame, k: int = 5, probes: int | None = None
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``(query_id, rank, vec_id, score)``.

        ``queries`` needs ``vec_id`` and ``embedding``; a query never matches the row with its own
        id. Ranks start at 1, and ties go to the smaller id. ``probes`` is the number of buckets
        probed per table and defaults to the result of ``tune``. Queries with fewer than ``k``
        candidates in their buckets fall back to brute-force search.
        """
        queries = store(_filter_valid_vectors(queries), "queries")
        query_probes = store(
            self._with_buckets(queries, probes or self.tune(queries, k)), "probes"
        )
        rows = (
            _sides(query_probes, self.rows)
            .withColumn("bucket", explode("buckets"))
            .drop("buckets")
        )
        bucket_sizes = rows.groupBy("bucket").agg(
            count("*").alias("size"), count_if("seeks").alias("queries")
        )
        skewed_buckets = store(bucket_sizes.filter(col("size") > BLOCK_ROWS), "crowded")
        hot_keys = HotKeys(skewed_buckets, ["bucket"], weight="size")
        rows = skew_join(
            rows, skewed_buckets, ["bucket"], "left", hot=hot_keys, spread_by="vec_id"
        )
        neighbours = store(
            _find_nearest_neighbours(rows, col("queries"), expr("size - queries"), k),
            "neighbours",
        )

        complete_ids = neighbours.filter(col("rank") == k).select(
            col("query_id").alias("vec_id")
        )
        fallback_queries = store(
            queries.join(complete_ids, "vec_id", "left_anti"), "wanting"
        )
        if fallback_queries.isEmpty():
            return neighbours
        complete_results = neighbours.join(
            fallback_queries.selectExpr("vec_id AS query_id"), "query_id", "left_anti"
        )
        return complete_results.unionByName(self._compare_with_all(fallback_queries, k))

    def exact_search(self, queries: DataFrame, k: int = 5) -> DataFrame:
        """Return the exact top ``k`` by blockwise brute force, in the same format as ``search``."""
        return self._compare_with_all(
            store(_filter_valid_vectors(queries), "queries"), k
        )

    def tune(
        self,
        queries: DataFrame,
        k: int = 5,
        recall: float = 0.97,
        sample_size: int = 200,
    ) -> int:
        """Return the smallest probe count that reaches ``recall`` on ``sample_size`` queries."""
        sample = store(
            bounded_sample(_filter_valid_vectors(queries), "vec_id", sample_size),
            "sample",
        )
        ground_truth = broadcast(
            self._compare_with_all(sample, k).select("query_id", "vec_id")
        )
        sample_queries = broadcast(sample.withColumnRenamed("vec_id", "query_id"))
        pairs = (
            self.rows.select("vec_id", "buckets")
            .join(ground_truth, "vec_id")
            .join(sample_queries, "query_id")
        )
        pairs = pairs.toArrow()
        if len(pairs) == 0:
            return 1
        query_vectors = _to_scaled_matrix(
            pairs["embedding"].combine_chunks(), self.hash.width
        )
        neighbour_buckets = np.array(pairs["buckets"].to_pylist())[:, :, None]
        probes = 2 * self.hash.width
        while True:
            is_hit = (self.hash.probes(query_vectors, probes) == neighbour_buckets).any(
                axis=1
            )
            recalls = np.logical_or.accumulate(is_hit, axis=1).mean(axis=0)
            if recalls[-1] >= min(recall, 1):
                return int(np.searchsorted(recalls, min(recall, 1))) + 1
            probes *= 4

    def _with_buckets(self, vectors: DataFrame, probes: int) -> DataFrame:
        schema = StructType(list(vectors.schema)).add("buckets", ArrayType(LongType()))
        return vectors.mapInArrow(
            partial(_add_buckets, family=self.hash, probes=probes), schema
        )

    def _compare_with_all(self, queries: DataFrame, k: int) -> DataFrame:
        """Search by brute force: broadcast queries that fit in one block, else shuffle into tiles."""
        vectors = self.rows.drop("buckets")
        num_queries = queries.count()
        if num_queries <= BLOCK_ROWS:
            block = queries.sparkSession.sparkContext.broadcast(queries.toArrow())
            return _keep_top_k(
                vectors.mapInArrow(partial(_scan, block=block, k=k), _NEIGHBOUR_SCHEMA),
                k,
            )
        rows = _sides(queries, vectors).withColumn("bucket", lit(0))
        return _find_nearest_neighbours(rows, lit(num_queries), lit(self.size), k)


def compute_recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the exact neighbours that were found, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        approximate.select(*join_keys, "rank"), join_keys, "left"
    )
    hits, total = joined.agg(count("rank"), count("*")).first()
    return hits / total if total else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    element_type = (
        "float" if dict(vectors.dtypes)["embedding"] == "array<float>" else "double"
    )
    embedding = col("embedding").cast(f"array<{element_type}>")
    vectors = vectors.select(col("vec_id").cast("long"), embedding)
    # Spark orders NaN above infinity, and a null component makes the whole condition null.
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    return deduplicate_by_id(vectors, "vec_id", "embedding").filter(
        is_finite & is_nonzero
    )


def _sides(queries: DataFrame, vectors: DataFrame) -> DataFrame:
    tagged_queries = queries.withColumn("seeks", lit(True))
    return tagged_queries.unionByName(vectors.withColumn("seeks", lit(False)))


def _find_nearest_neighbours(
    rows: DataFrame, num_queries: Column, num_vectors: Column, k: int
) -> DataFrame:
    """Select the top ``k`` per tile, then across tiles. Both counts are null for small buckets."""

    def count_blocks(size: Column) -> Column:
        return greatest(F.ceil(size / BLOCK_ROWS), lit(1))

    tile_key = explode_pair_tiles(
        ["bucket"],
        "vec_id",
        col("seeks"),
        count_blocks(num_queries),
        count_blocks(num_vectors),
    )
    tiles = rows.select(tile_key.alias("tile"), "vec_id", "embedding", "seeks").groupBy(
        "tile"
    )
    return _keep_top_k(
        tiles.applyInArrow(lambda tile: _rank_tile(tile, k), _NEIGHBOUR_SCHEMA), k
    )


def _keep_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k).distinct()


def _to_scaled_matrix(embeddings: pa.Array, width: int | None = None) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padded or truncated to ``width`` columns.

    Each row is scaled by a power of two, which preserves cosine similarity and avoids overflow and
    underflow when the components are squared.
    """
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), max(width or 0, lengths.max())))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])[
        :, :width
    ]


def _add_buckets(batches: Batches, family: CrossPolytopeHash, probes: int) -> Batches:
    chunk_size = max(1, _PROBE_CELLS // max(family.width, family.tables * probes))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            buckets = family.probes(
                _to_scaled_matrix(chunk["embedding"], family.width), probes
            )
            yield chunk.append_column(
                "buckets", matrix_to_list_array(buckets.reshape(len(chunk), -1))
            )


def _compute_dot_products(
    components: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute dot products in a fixed summation order, so a pair scores the same in every tile."""
    dot_products = np.zeros(len(left))
    for component in components:
        dot_products += component[left] * component[right]
    return dot_products


def _scan(batches: Batches, block: Broadcast, k: int) -> Batches:
    queries = block.value.cast(_VECTOR_SCHEMA)
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            vectors = pa.table(batch.slice(start, BLOCK_ROWS)).cast(_VECTOR_SCHEMA)
            tile = pa.concat_tables([queries, vectors])
            is_query = pa.array(np.arange(len(tile)) < len(queries))
            yield from _rank_tile(tile.append_column("seeks", is_query), k).to_batches()


def _rank_tile(tile: pa.Table, k: int) -> pa.Table:
    ids = tile["vec_id"].to_numpy()
    is_query = tile["seeks"].to_numpy()
    components = np.ascontiguousarray(
        _to_scaled_matrix(tile["embedding"].combine_chunks()).T
    )
    indices = np.arange(len(ids))
    norms = np.sqrt(_compute_dot_products(components, indices, indices))
    queries = indices[is_query]
    candidates = indices[~is_query]
    normalized = components / norms

    is_eligible = ids[queries, None] != ids[candidates]
    approx_scores = np.where(
        is_eligible, normalized[:, queries].T @ normalized[:, candidates], -np.inf
    )
    if len(candidates) > k:
        is_eligible &= (
            approx_scores
            >= np.partition(approx_scores, -k, axis=1)[:, -k, None] - _SHORTLIST_MARGIN
        )
    left, right = np.nonzero(is_eligible)
    left, right = queries[left], candidates[right]
    scores = _compute_dot_products(components, left, right) / (
        norms[left] * norms[right]
    )

    order = np.lexsort((ids[right], -scores, left))
    top_k = order[np.arange(len(left)) - np.searchsorted(left, left) < k]
    return pa.table(
        {"query_id": ids[left], "vec_id": ids[right], "score": scores}
    ).take(top_k)
