"""Train, save and apply the toxicity classifier."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import Broadcast
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from gatebook.llm.frames import (
    bounded_sample,
    select_id_and_text,
    interim_tables,
    deduplicate_by_id,
    exclude_documents,
)
from gatebook.llm.toxicity.features import with_features
from gatebook.llm.toxicity.lexicon import learn_lexicon

THRESHOLD = 0.3
MAX_EXAMPLES = 20_000
NUM_TREES = 20
TREE_DEPTH = 3
# Minimum examples per label in each split. Below this, no calibration set is held out.
MIN_CALIBRATION_EXAMPLES = 25
_EXAMPLES_PER_TASK = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """A trained lexicon and the pipeline that maps a text's features to a probability."""

    lexicon: Broadcast
    stages: PipelineModel

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return ``(doc_id, score, predicted)`` for each row, based only on its full text.

        The score is in [0, 1], and ``predicted`` is 1 when it is at least ``threshold``. Null texts
        are treated as empty. Duplicate rows and rows with a null id are scored like any other.
        Other columns are ignored, and empty input returns no rows. No shuffle is required.
        """
        scored = self.stages.transform(
            with_features(select_id_and_text(docs), self.lexicon)
        )
        predicted = (col("score") >= threshold).cast("int")
        return scored.select("doc_id", "score", predicted.alias("predicted"))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(self.lexicon.value).write.parquet(f"{path}/lexicon")
        self.stages.save(f"{path}/stages")

    @staticmethod
    def load(spark: SparkSession, path: str) -> ToxicityModel:
        lexicon = spark.sparkContext.broadcast(
            spark.read.parquet(f"{path}/lexicon").toArrow()
        )
        return ToxicityModel(lexicon, PipelineModel.load(f"{path}/stages"))


def train(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train a model on ``docs (doc_id, text)`` with binary ``labels (doc_id, toxic)``.

    At most ``max_examples`` labelled documents are used, sampled by a hash of their ids. One fold
    is held out from tree training and used for calibration.

    Labels that are null, not 0 or 1, or have no matching document are ignored. An id with both
    labels is toxic, and documents are deduplicated by id, keeping the maximum text. If only one
    label occurs, every text gets it as its score; with no labels at all the score is 0.
    """
    spark = docs.sparkSession
    docs = select_id_and_text(docs)
    label = col("toxic").cast("double")
    labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    with interim_tables(spark) as materialize:
        matched_labels = materialize(
            labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "labelled"
        )
        sampled_labels = broadcast(
            bounded_sample(matched_labels, "doc_id", max_examples)
        )
        examples = deduplicate_by_id(
            materialize(docs.join(sampled_labels, "doc_id"), "examples")
        )
        lexicon = spark.sparkContext.broadcast(learn_lexicon(examples).toArrow())
        features = with_features(examples, lexicon, out_of_fold=True)
        # Boosting runs many small jobs, so few partitions are fastest. Sort for a reproducible fit.
        num_partitions = 1 + max_examples // _EXAMPLES_PER_TASK
        features = (
            materialize(features, "features")
            .coalesce(num_partitions)
            .sortWithinPartitions("doc_id")
        )
        return ToxicityModel(
            lexicon, _fit_calibrated_model(materialize(features, "ordered"))
        )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop all rows whose id has any text predicted as toxic, leaving other rows unchanged."""
    return exclude_documents(docs, model.score(docs, threshold).filter("predicted = 1"))


def _fit_calibrated_model(features: DataFrame) -> PipelineModel:
    is_holdout = col("fold") == 0
    split_counts = features.groupBy("label", is_holdout).count().collect()
    labels = {row.label for row in split_counts}
    if len(labels) < 2:
        constant_score_sql = (
            f"SELECT *, double({max(labels, default=0)}) AS score FROM __THIS__"
        )
        return PipelineModel([SQLTransformer(statement=constant_score_sql)])

    train_df = calibration_df = features
    if (
        len(split_counts) == 4
        and min(row["count"] for row in split_counts) >= MIN_CALIBRATION_EXAMPLES
    ):
        train_df = features.filter(~is_holdout)
        calibration_df = features.filter(is_holdout)
    gbt = GBTClassifier(
        maxIter=NUM_TREES,
        maxDepth=TREE_DEPTH,
        stepSize=0.2,
        maxBins=128,
        minInstancesPerNode=3,
        seed=1,
    )
    gbt_model = gbt.fit(train_df).setPredictionCol("").setRawPredictionCol("")
    isotonic = IsotonicRegression(
        featuresCol="probability", featureIndex=1, predictionCol="score"
    )
    return PipelineModel([gbt_model, isotonic.fit(gbt_model.transform(calibration_df))])
