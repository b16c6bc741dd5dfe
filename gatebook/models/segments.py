"""K-means segmentation of visitees by traffic profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, count_if, lit, ln

from gatebook.functions.measures import has_visitee
from gatebook.models.convergence import MAX_ITERATIONS, check_converged
from gatebook.schema import VISITEE, VISITOR
from gatebook.workspace import materialize

FEATURES = ("log_rows", "arrival_share", "large_share", "variety")
LARGE_PARTY_SIZE = 10


def build_visitee_features(visits: DataFrame, min_rows: int = 10) -> DataFrame:
    """Compute traffic features for each visitee with at least ``min_rows`` rows.

    The features are the row count and the ratios of arrivals, large-party rows and distinct
    visitors to that count.
    """
    visitor_counts = (
        visits.filter(has_visitee())
        .groupBy(*VISITEE, *VISITOR)
        .agg(
            count("*").alias("rows"),
            count("toa").alias("arrivals"),
            count_if(col("total_people") >= LARGE_PARTY_SIZE).alias("large"),
        )
    )
    row_count = F.sum("rows")
    return (
        visitor_counts.groupBy(*VISITEE)
        .agg(
            row_count.alias("row_count"),
            (F.sum("arrivals") / row_count).alias("arrival_share"),
            (F.sum("large") / row_count).alias("large_share"),
            (count("*") / row_count).alias("variety"),
        )
        .filter(col("row_count") >= min_rows)
    )


def visitee_segments(
    visits: DataFrame,
    segments: int = 5,
    min_rows: int = 10,
    restarts: int = 3,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Add a ``segment`` to ``build_visitee_features``, using k-means on standardised features.

    K-means can converge to a poor local optimum, so the lowest-cost model of several seeded
    ``restarts`` is kept. Segments are numbered in ascending order of traffic volume. Emits a
    ``ConvergenceWarning`` if the selected model did not converge.
    """
    features_df = materialize(build_visitee_features(visits, min_rows), "traffic")
    segments = features_df.drop(*VISITEE).distinct().limit(segments).count()
    if segments < 2:
        return features_df.withColumn("segment", lit(0))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw")
    assembled_df = assembler.transform(
        features_df.withColumn("log_rows", ln("row_count"))
    )
    scaler = StandardScaler(withMean=True, inputCol="raw", outputCol="features")
    scaled_df = scaler.fit(assembled_df).transform(assembled_df)
    k_means = KMeans(k=segments, maxIter=max_iterations)
    candidate_models = (
        k_means.setSeed(seed).fit(scaled_df) for seed in range(restarts)
    )
    model = min(candidate_models, key=lambda m: m.summary.trainingCost)
    check_converged("k-means", model.summary.numIter, max_iterations)

    volumes = [
        centroid[FEATURES.index("log_rows")] for centroid in model.clusterCenters()
    ]
    clusters_by_volume = sorted(range(len(volumes)), key=volumes.__getitem__)
    segment = array_position(lit(clusters_by_volume), col("prediction")) - 1
    return model.transform(scaled_df).select(
        *features_df.columns, segment.cast("int").alias("segment")
    )
