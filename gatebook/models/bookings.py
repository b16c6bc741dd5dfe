"""No-show and lateness prediction for bookings.

Both models use only features known before the visit, all of them categorical. Bookings with
identical features are therefore aggregated into weighted rows before fitting. The full log is
scanned once, and the solver iterates over a table whose size is nearly independent of the log's.

A fitted model is a Spark ML pipeline: persist it with ``save`` and restore it with
``PipelineModel.load``. If the training data is empty or the label does not vary, the model predicts
a constant. A fit that reaches ``max_iterations`` emits a ``ConvergenceWarning``.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull

from gatebook.functions.measures import lateness_minutes
from gatebook.models.convergence import MAX_ITERATIONS, check_converged
from gatebook.operators.quantiles import add_cumulative_counts, percentile
from gatebook.operators.rows import filter_without_pushdown
from gatebook.workspace import materialize

# Input columns required for prediction.
BOOKING_COLUMNS = (
    "access_type",
    "meeting_location",
    "appt_made",
    "appt_start",
    "total_people",
)

# Party size and lead time are binned by powers of two. Null is treated as its own category.
_FEATURES = {
    "_access": "access_type",
    "_location": "meeting_location",
    "_weekday": "weekday(appt_start)",
    "_hour": "hour(appt_start)",
    "_party": "floor(log2(total_people))",
    "_lead": "floor(log2(bigint(appt_start - appt_made) / 3600))",
}
_HASH_BUCKETS = 2**14
# Ridge penalty strength, in bookings. Shrinks the coefficients of rare categories towards zero.
_PRIOR_WEIGHT = 10


def label_no_shows(visits: DataFrame) -> DataFrame:
    """Filter to uncancelled bookings with a start time and add a ``no_show`` label."""
    active_df = filter_without_pushdown(
        visits, isnotnull("appt_start") & isnull("appt_cancel")
    )
    return active_df.withColumn("no_show", isnull("toa"))


def fit_no_shows(
    visits: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> PipelineModel:
    """Fit a logistic regression on the output of ``label_no_shows``."""
    examples = label_no_shows(visits).withColumn("label", col("no_show").cast("double"))
    train_df = _aggregate_examples(examples, "label")
    num_bookings, num_no_shows = (
        train_df.selectExpr("sum(count)", "sum(count * label)").fillna(0).first()
    )
    if num_no_shows in (0, num_bookings):
        return _build_constant_model(
            "probability", (num_no_shows + 1) / (num_bookings + 2)
        )
    return _fit_pipeline(LogisticRegression, train_df, num_bookings, max_iterations)


def predict_no_shows(model: PipelineModel, bookings: DataFrame) -> DataFrame:
    """Add each booking's ``probability`` of being a no-show."""
    scored_df = model.transform(bookings)
    if dict(scored_df.dtypes)["probability"] == "vector":
        scored_df = scored_df.withColumn(
            "probability", vector_to_array("probability")[1]
        )
    return scored_df.select(*bookings.columns, "probability")


def label_lateness(visits: DataFrame) -> DataFrame:
    """Filter to visits with start and arrival times and add lateness as ``actual_minutes``."""
    labeled_df = visits.withColumn("actual_minutes", lateness_minutes())
    return filter_without_pushdown(labeled_df, isnotnull("actual_minutes"))


def fit_lateness(
    visits: DataFrame, tail_pct: int = 2, max_iterations: int = MAX_ITERATIONS
) -> PipelineModel:
    """Fit a linear regression on the output of ``label_lateness``.

    Some arrival times are off by a day, so labels are winsorized by ``tail_pct`` percent per tail.
    """
    examples = label_lateness(visits).withColumn(
        "value", col("actual_minutes").cast("long")
    )
    counts_df = _aggregate_examples(examples, "value")
    value_counts = counts_df.groupBy("value").agg(F.sum("count").alias("frequency"))
    stats_df = add_cumulative_counts(value_counts, []).agg(
        F.max("total"), percentile(tail_pct), percentile(100 - tail_pct)
    )
    num_bookings, low, high = stats_df.fillna(0).first()
    if low == high:
        return _build_constant_model("prediction", low)
    train_df = counts_df.groupBy(*_FEATURES).agg(
        F.expr(
            f"sum(count * greatest({low}, least({high}, value))) / sum(count) AS label"
        ),
        F.sum("count").alias("count"),
    )
    return _fit_pipeline(
        LinearRegression, materialize(train_df, "cells"), num_bookings, max_iterations
    )


def predict_lateness(model: PipelineModel, bookings: DataFrame) -> DataFrame:
    """Add each booking's ``predicted_minutes`` of lateness."""
    scored_df = model.transform(bookings)
    return scored_df.select(
        *bookings.columns, col("prediction").alias("predicted_minutes")
    )


def _build_feature_transformer() -> SQLTransformer:
    columns = (
        f"coalesce(string({expr}), '') AS {name}" for name, expr in _FEATURES.items()
    )
    return SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__")


def _aggregate_examples(examples: DataFrame, target_col: str) -> DataFrame:
    """Count the examples for each combination of features and target."""
    features_df = _build_feature_transformer().transform(examples)
    return materialize(features_df.groupBy(*_FEATURES, target_col).count(), "cells")


def _fit_pipeline(
    estimator_cls: type[LogisticRegression | LinearRegression],
    train_df: DataFrame,
    num_bookings: int,
    max_iterations: int,
) -> PipelineModel:
    """Fit a weighted regression on hashed features and return the full pipeline.

    Feature hashing needs no vocabulary and gives unseen categories zero weight.
    """
    hasher = FeatureHasher(
        inputCols=[*_FEATURES], outputCol="features", numFeatures=_HASH_BUCKETS
    )
    estimator = estimator_cls(
        weightCol="count",
        regParam=_PRIOR_WEIGHT / num_bookings,
        standardization=False,
        maxIter=max_iterations,
        tol=1e-4,
    )
    model = estimator.fit(hasher.transform(train_df))
    check_converged(
        estimator_cls.__name__, model.summary.totalIterations, max_iterations
    )
    return PipelineModel([_build_feature_transformer(), hasher, model])


def _build_constant_model(output_col: str, value: float) -> PipelineModel:
    statement = f"SELECT *, {value}D AS {output_col} FROM __THIS__"
    return PipelineModel([SQLTransformer(statement=statement)])
