"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the data directory containing the ``documents``, ``labels`` and ``benchmark`` tables.
Every stage except the last preserves the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, struct, when

from gatebook.llm import toxicity
from gatebook.llm.decontamination import drop_contaminated
from gatebook.llm.frames import store, unpack_row_struct
from gatebook.llm.minhash import SimilarityConfig
from gatebook.llm.near_dedup import drop_near_duplicates
from gatebook.llm.packing import pack_documents
from gatebook.llm.plans import read_table, read_training_labels
from gatebook.llm.substring_dedup import remove_repeated_passages


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    return toxicity.drop_toxic(
        docs, toxicity.train(docs, read_training_labels(spark, sf_dir))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster.

    Documents with no words are kept. Rows with a null id are dropped, and rows that share an id
    are deduplicated.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long passages, keeping each only in the first document that contains it.

    Shortened documents have ``n_chars`` recomputed, and are dropped if no words remain.
    Rows with a null id are dropped, and rows that share an id are deduplicated.
    """
    deduped = remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    is_shortened = col("removed_words") > 0
    overrides = {"text": col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        overrides["n_chars"] = when(is_shortened, length).otherwise(col("row.n_chars"))
    return unpack_row_struct(
        deduped.filter(~is_shortened | col("text").rlike(r"\S")),
        docs.columns,
        overrides,
    )


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, checksum and position in a sequence."""
    return pack_documents(docs).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("decontamination", without_benchmark_text),
    ("packing", packed_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
