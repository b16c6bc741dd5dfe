"""Predefined queries, each a function of ``(spark, data_dir)`` over a directory of Parquet tables.

The tables are ``documents (doc_id, text, ...)``, ``labels (doc_id, toxic)``, ``benchmark (item_id,
text)``, ``pages (page_id, url, html)`` and ``embeddings (vec_id, embedding)``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    to_json,
)

from gatebook.llm import katz, packing, toxicity, warc
from gatebook.llm.decontamination import find_contamination
from gatebook.llm.minhash import SimilarityConfig
from gatebook.llm.near_dedup import find_near_duplicate_groups
from gatebook.llm.neighbours import VectorIndex
from gatebook.llm.substring_dedup import remove_repeated_passages
from gatebook.llm.token_counts import compute_length_histogram
from gatebook.workspace import new_scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that occur in an earlier document, and report the removed spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = remove_repeated_passages(docs)
    return cleaned.select(
        "doc_id",
        "text",
        "removed_words",
        size("removed_spans").alias("n_removed_spans"),
        to_json("removed_spans").alias("removed_spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a 0.8 similarity threshold."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=4, threshold=0.8)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read them back and summarize each page's record."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir).select(
        "record_id",
        "record_type",
        "refers_to",
        "problem",
        col("headers")["page-id"].cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        warc.base32_sha1("payload").alias("payload_digest"),
    )
    payload_columns = ["payload_bytes", "payload_digest"]
    return warc.resolve_revisits(records, ["page_id", *payload_columns]).select(
        "page_id",
        *(coalesce(name, f"original.{name}").alias(name) for name in payload_columns),
        "record_type",
        col("original.page_id").alias("refers_to"),
        "problem",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Katz bigram model trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 1
    model = katz.train(docs.filter(~is_held_out), order=2)
    return katz.score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VectorIndex(vectors).search(vectors.filter(col("vec_id") % 50 == 0), k=5)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    pieces = packing.split_into_pieces(read_table(spark, data_dir, "documents"))
    return packing.assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token length histogram, with totals, quantiles and retention per length limit."""
    return compute_length_histogram(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 25% of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    scores = toxicity.train(docs, read_training_labels(spark, data_dir)).score(docs)
    return scores.select(
        "doc_id", _is_label_held_out().alias("held_out"), "score", "predicted"
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~_is_label_held_out())


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _is_label_held_out() -> Column:
    return _assign_fold(4) == 2
