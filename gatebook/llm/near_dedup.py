"""Near-duplicate detection using MinHash LSH with sequential Bayesian verification.

1. Documents with identical shingle sets are deduplicated.
2. Documents whose signatures match on a band share a bucket and become candidates.
3. A candidate pair's signatures are compared one batch at a time. The pair is pruned as soon as the
   posterior probability that it reaches the threshold is too small (Satuluri and Parthasarathy,
   VLDB 2012).
4. The remaining pairs are verified on their full shingle sets, comparing words rather than hashes.

A bucket's pairs are never materialised. Its members are first compared only with its representative
(the smallest id), which connects a group of duplicates in linear time. Members that are still in
different groups are then compared in tiles of bounded size. If a bucket has many such members, an
exact count of the shingles unique to each one first rules out most pairs. Every candidate pair is
therefore compared, already connected, or known to be dissimilar.

Within a tile, probe-side rows (``seeks`` is true) are compared with build-side rows.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from gatebook.llm.frames import (
    TableWriter,
    broadcast_if_small,
    select_id_and_text,
    interim_tables,
    deduplicate_by_id,
    store,
    exclude_documents,
)
from gatebook.llm.minhash import (
    SimilarityConfig,
    prune_tile,
    shingle_rows,
    sketch_rows,
    verify_tile,
)
from gatebook.operators.graph.components import connected_components, relabel
from gatebook.operators.joins import HotKeys, skew_join, explode_pair_tiles

# Approximate limits for one side of a tile. The document limit applies however short the texts are.
BLOCK_WORDS = 250_000
BLOCK_DOCUMENTS = 500


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each of ``docs (doc_id, text)``.

    Texts are split on ASCII whitespace and A-Z is lower-cased. A text shorter than the shingle
    width forms a single shingle. ``component_id`` is the smallest id in the document's connected
    component, and ``kept`` is true for the document with that id.

    A null or blank text has no shingles and matches nothing. Rows with a null id are dropped, and
    duplicate ids are deduplicated by keeping the maximum text. Other columns are ignored. Empty
    input returns no rows.
    """
    docs = deduplicate_by_id(select_id_and_text(docs))
    with interim_tables(docs.sparkSession) as interim:
        schema = "doc_id long, n_words long, n_shingles long, digest binary, signature binary"
        sketches = docs.mapInArrow(partial(sketch_rows, similarity=similarity), schema)
        sketches = interim(sketches, "sketches")
        non_empty = sketches.filter("n_shingles > 0")
        duplicates = _join_duplicate_key_stats(
            non_empty.select("digest", "doc_id"), "digest", interim
        )
        duplicates = duplicates.filter("doc_id != first").selectExpr(
            "doc_id AS node", "first AS leader"
        )
        duplicates = broadcast_if_small(interim(duplicates, "copies"))
        distinct_sketches = non_empty.join(
            duplicates, col("doc_id") == col("node"), "left_anti"
        )

        def find_components(tiles: DataFrame) -> DataFrame:
            edges = _find_verified_edges(tiles, sketches, docs, similarity, interim)
            return connected_components(edges).toDF("node", "leader")

        members = _join_duplicate_key_stats(
            _explode_bands(distinct_sketches, similarity), "bucket", interim, "weight"
        )
        members = interim(members, "members")
        initial_groups = interim(
            find_components(_build_representative_tiles(members)), "groups"
        )
        tiles = _build_cross_group_tiles(
            members, initial_groups, docs, similarity, interim
        )
        merged_groups = find_components(tiles)

        grouped = sketches.selectExpr("doc_id", "n_shingles", "doc_id AS label")
        for label_mapping in (duplicates, initial_groups, merged_groups):
            grouped = relabel(grouped, "label", label_mapping)
        with_group_stats = _join_duplicate_key_stats(
            interim(grouped, "grouped"), "label", interim, how="left"
        )
        component_id = coalesce("first", "doc_id")
        is_kept = component_id == col("doc_id")
        columns = (
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            is_kept.alias("kept"),
        )
        return store(with_group_stats.select(*columns), "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicate_groups`` marks as kept, unchanged.

    Rows with a null id are also dropped, and rows that share an id are deduplicated.
    """
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, find_near_duplicate_groups(docs, similarity).filter("NOT kept")
    )


def _join_duplicate_key_stats(
    rows: DataFrame,
    key: str,
    interim: TableWriter,
    weight: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join each duplicate key's minimum id (``first``), row count (``size``) and ``total`` weight."""
    weight_aggs = [F.sum(weight).alias("total")] if weight else []
    key_stats = rows.groupBy(key).agg(
        F.min("doc_id").alias("first"), count("*").alias("size"), *weight_aggs
    )
    duplicate_keys = interim(key_stats.filter("size > 1"), key)
    hot_keys = HotKeys(duplicate_keys, [key], weight="size")
    return skew_join(rows, duplicate_keys, [key], how, hot=hot_keys, spread_by="doc_id")


def _explode_bands(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    bytes_per_band = 2 * similarity.band_hashes
    bands = explode(sequence(lit(0), lit(similarity.bands - 1)))
    band_values = substring(
        "signature", col("band") * bytes_per_band + 1, lit(bytes_per_band)
    )
    weight = greatest("n_words", lit(BLOCK_WORDS // BLOCK_DOCUMENTS))
    return sketches.withColumn("band", bands).select(
        xxhash64("band", band_values).alias("bucket"),
        "band",
        "doc_id",
        weight.alias("weight"),
    )


def _count_blocks(weight: str) -> Column:
    return ceil(col(weight) / BLOCK_WORDS)


def _build_representative_tiles(members: DataFrame) -> DataFrame:
    """Build tiles pairing each bucket's representative with its members, once across all bands."""
    pairs = members.filter("doc_id != first").groupBy("first", "doc_id")
    pairs = pairs.agg(F.max(_count_blocks("total")).alias("blocks"))
    tile = xxhash64("first", "blocks", pmod(xxhash64("doc_id"), "blocks"))
    tile_docs = pairs.select(
        tile.alias("tile"), "first", explode(array("first", "doc_id"))
    )
    return tile_docs.distinct().selectExpr(
        "tile",
        "col AS doc_id",
        "col AS label",
        "col = first AS seeks",
        "col = first AS is_seeker",
        "0 AS band",
    )


def _build_cross_group_tiles(
    members: DataFrame,
    groups: DataFrame,
    docs: DataFrame,
    similarity: SimilarityConfig,
    interim: TableWriter,
) -> DataFrame:
    """Build tiles pairing the members outside a bucket's largest group with all of its members."""
    candidates = members.filter("doc_id != first AND size > 2")
    candidates = candidates.join(groups, col("doc_id") == col("node"), "left")
    label = coalesce("leader", "doc_id").alias("label")
    candidates = candidates.select("bucket", "band", "doc_id", "weight", label)
    group_stats = candidates.groupBy("bucket", "label")
    group_stats = group_stats.agg(
        F.sum("weight").alias("weight"), count("*").alias("size")
    )
    mixed_buckets = group_stats.groupBy("bucket").agg(
        F.max(struct("weight", "label"))["label"].alias("largest"),
        F.sum("size").alias("size"),
        (F.sum("weight") - F.max("weight")).alias("seeking"),
        F.sum("weight").alias("offering"),
    )
    mixed_buckets = interim(mixed_buckets.filter("seeking > 0"), "mixed")
    hot_keys = HotKeys(mixed_buckets, ["bucket"], weight="size")
    rows = skew_join(
        candidates, mixed_buckets, ["bucket"], hot=hot_keys, spread_by="doc_id"
    )
    rows = rows.withColumn("outsider", col("label") != col("largest"))

    is_oversized = col("seeking") > BLOCK_WORDS
    sides = _sides(rows.filter(~is_oversized), col("outsider"), lit(True))
    if not mixed_buckets.filter(is_oversized).isEmpty():
        oversized_buckets = interim(
            rows.filter(is_oversized).drop("seeking", "offering"), "crowds"
        )
        sides = sides.unionByName(
            _sides_of_crowds(oversized_buckets, docs, similarity, interim)
        )
    tile = explode_pair_tiles(
        ["bucket"],
        "doc_id",
        col("seeks"),
        _count_blocks("seeking"),
        _count_blocks("offering"),
    )
    return sides.select(
        tile.alias("tile"), "doc_id", "label", "seeks", "is_seeker", "band"
    )


def _sides(rows: DataFrame, is_probe: Column, is_build: Column) -> DataFrame:
    """Explode each member into one row per comparison side (probe or build) that it is on."""
    sides = array_compact(array(when(is_probe, True), when(is_build, False)))
    return rows.withColumn("is_seeker", is_probe).withColumn("seeks", explode(sides))


def _sides_of_crowds(
    crowds: DataFrame,
    docs: DataFrame,
    similarity: SimilarityConfig,
    interim: TableWriter,
) -> DataFrame:
    """Assign comparison sides in oversized buckets, skipping pairs of two distinctive members.

    Distinctive members, such as pages generated from one template, cannot be similar to each other.
    An outsider is a member outside the bucket's largest group. A distinctive outsider is probed by
    all non-distinctive outsiders, and itself probes only the non-distinctive members of the largest
    group, in a separate bucket.
    """
    texts = docs.join(
        broadcast_if_small(crowds.select("doc_id")), "doc_id", "left_semi"
    )
    distinctive_ids = interim(_find_dissimilar_docs(texts, similarity), "distinctive")
    rows = crowds.join(
        distinctive_ids.withColumn("distinctive", lit(True)), "doc_id", "left"
    )
    is_outsider = col("outsider")
    is_non_distinctive = isnull("distinctive")
    rebucketed = rows.withColumn("bucket", xxhash64("bucket"))
    sides = _sides(rows, is_outsider & is_non_distinctive, lit(True))
    sides = sides.union(
        _sides(
            rebucketed,
            is_outsider & ~is_non_distinctive,
            ~is_outsider & is_non_distinctive,
        )
    ).drop("distinctive")
    weights = sides.groupBy("bucket").agg(
        expr("sum(weight) FILTER (WHERE seeks) AS seeking"),
        expr("sum(weight) FILTER (WHERE NOT seeks) AS offering"),
        count("*").alias("rows"),
    )
    weights = interim(weights.dropna(), "weights")
    hot_keys = HotKeys(weights, ["bucket"], weight="rows")
    return skew_join(
        sides, weights.drop("rows"), ["bucket"], hot=hot_keys, spread_by="doc_id"
    )


def _find_dissimilar_docs(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ids of the distinctive documents in ``docs``, no two of which can be similar.

    For two sets that reach the threshold t, the symmetric difference is at most (1 - t) / t times
    the size of the intersection. A set is distinctive if the shingles unique to it exceed half of
    that bound.
    """
    schema = "doc_id long, size long, shingle long"
    shingles = docs.mapInArrow(
        partial(shingle_rows, width=similarity.shingle_words), schema
    )
    doc_frequencies = shingles.groupBy("shingle").agg(
        count("*").alias("holders"),
        F.max("doc_id").alias("doc_id"),
        F.max("size").alias("size"),
    )
    unique_counts = (
        doc_frequencies.filter("holders = 1")
        .groupBy("doc_id", "size")
        .agg(count("*").alias("own"))
    )
    max_difference = (col("size") - col("own")) * (1 / similarity.threshold - 1)
    return unique_counts.filter(2 * col("own") > ceil(max_difference)).select("doc_id")


def _find_verified_edges(
    tiles: DataFrame,
    sketches: DataFrame,
    docs: DataFrame,
    similarity: SimilarityConfig,
    interim: TableWriter,
) -> DataFrame:
    """Return verified edges ``(a, b)`` between labels.

    Each text is shuffled to a tile at most once, and only if a candidate pair there needs it.
    """
    min_matches = similarity.least_matches()

    def prune(tile: pa.Table) -> pa.Table:
        return prune_tile(tile, min_matches, similarity.band_hashes)

    def verify(tile: pa.Table) -> pa.Table:
        return verify_tile(tile, similarity)

    with_signatures = tiles.join(sketches.select("doc_id", "signature"), "doc_id")
    schema = "tile long, doc_id long, label long, partners array<long>"
    candidates = interim(
        with_signatures.groupBy("tile").applyInArrow(prune, schema), "survivors"
    )
    candidate_docs = docs.join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
    )
    return (
        candidates.join(candidate_docs, "doc_id")
        .groupBy("tile")
        .applyInArrow(verify, "a long, b long")
    )
