"""Outlier detection for appointments, relative to each visitee's baseline."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, hour, isnotnull, minute

from gatebook.functions.measures import duration_minutes, has_visitee, lead_hours
from gatebook.operators.joins import HotKeys, skew_join
from gatebook.operators.rows import filter_without_pushdown
from gatebook.schema import VISITEE
from gatebook.workspace import materialize

# Z-score of the 90th percentile of a normal distribution (and, negated, of the 10th).
_P90_Z_SCORE = 1.2816


@dataclass(frozen=True)
class OutlierFeature:
    """An appointment feature used for outlier scoring.

    Attributes:
        by_ratio: Whether to compare on a log scale, so equal ratios score alike at any magnitude.
        min_spread: Lower bound on the standard deviation of the scaled feature, so that a visitee
            with zero variance is not flagged for every small change.
    """

    name: str
    value: Callable[[], Column]
    by_ratio: bool
    min_spread: float

    def scaled(self) -> str:
        expr = f"double({self.name})"
        return f"sign({expr}) * log1p(abs({expr}))" if self.by_ratio else expr

    def unscaled(self, expr: str) -> str:
        return f"sign({expr}) * expm1(abs({expr}))" if self.by_ratio else expr


def _start_hour() -> Column:
    return hour("appt_start") + minute("appt_start") / 60


OUTLIER_FEATURES = (
    OutlierFeature("start_hour", _start_hour, by_ratio=False, min_spread=1),
    OutlierFeature(
        "party_size", lambda: col("total_people"), by_ratio=True, min_spread=0.5
    ),
    OutlierFeature("length_minutes", duration_minutes, by_ratio=False, min_spread=30),
    OutlierFeature("lead_hours", lead_hours, by_ratio=True, min_spread=0.5),
)


def find_unusual_appointments(
    visits: DataFrame, threshold: float = 3.5, prior_weight: int = 10
) -> DataFrame:
    """Return the rows of ``score_appointments`` whose ``score`` is at least ``threshold``."""
    scored_df = score_appointments(visits, prior_weight)
    return filter_without_pushdown(scored_df, col("score") >= threshold)


def score_appointments(visits: DataFrame, prior_weight: int = 10) -> DataFrame:
    """Return the features and outlier score of each appointment and visitee pair.

    ``reason`` names the most anomalous feature, ``usual`` is the visitee's baseline value for it,
    and ``score`` is its absolute robust z-score. The baseline uses the visitee's 10th, 50th and
    90th percentiles, which are robust to outliers, with a separate spread on each side of the
    median. These are shrunk towards the site-wide percentiles, which count as ``prior_weight``
    appointments and so dominate for visitees with little history.
    """
    appointments = materialize(
        visits.filter(has_visitee() & isnotnull("uin"))
        .groupBy("uin", *VISITEE)
        .agg(
            F.min("appt_made").alias("appt_made"),
            F.min("appt_start").alias("appt_start"),
            F.max("appt_end").alias("appt_end"),
            F.max("total_people").alias("total_people"),
        )
        .select(
            "uin",
            *VISITEE,
            "appt_start",
            *(f.value().alias(f.name) for f in OUTLIER_FEATURES),
        ),
        "appointments",
    )
    site_deciles = appointments.selectExpr(
        *(_deciles_sql(feature) for feature in OUTLIER_FEATURES)
    ).first()
    baselines = appointments.groupBy(*VISITEE).agg(
        count("*").alias("appointments"),
        *(
            _norm(*pair, prior_weight)
            for pair in zip(OUTLIER_FEATURES, site_deciles, strict=True)
        ),
    )
    baselines = materialize(baselines, "norms")
    hot_keys = HotKeys(baselines, VISITEE, weight="appointments")
    return (
        skew_join(appointments, baselines, VISITEE, hot=hot_keys, null_safe=True)
        .withColumn(
            "oddest",
            greatest(*(_deviation_score(feature) for feature in OUTLIER_FEATURES)),
        )
        .select(*appointments.columns, "oddest.reason", "oddest.usual", "oddest.score")
    )


def _deciles_sql(feature: OutlierFeature) -> str:
    return f"approx_percentile({feature.scaled()}, array(0.1, 0.5, 0.9))"


def _norm(
    feature: OutlierFeature, site_deciles: list[float] | None, prior_weight: int
) -> Column:
    count_sql = f"count({feature.name})"
    smoothed_deciles = (
        f"try_divide(coalesce({_deciles_sql(feature)}[{i}], 0) * {count_sql} + {decile * prior_weight}D, "
        f"{count_sql} + {prior_weight})"
        for i, decile in enumerate(site_deciles or [0.0] * 3)
    )
    return F.expr(f"array({', '.join(smoothed_deciles)}) AS {feature.name}_norm")


def _deviation_score(feature: OutlierFeature) -> Column:
    p10, median, p90 = (f"{feature.name}_norm[{i}]" for i in range(3))
    deviation = f"{feature.scaled()} - {median}"
    one_sided_range = f"if({deviation} < 0, {median} - {p10}, {p90} - {median})"
    robust_std = f"greatest({one_sided_range} / {_P90_Z_SCORE}D, {feature.min_spread}D)"
    return F.expr(f"""if({feature.name} IS NULL, NULL, struct(
            abs({deviation}) / {robust_std} AS score,
            '{feature.name}' AS reason,
            {feature.unscaled(median)} AS usual
        ))""")
