"""Daily arrival forecasting.

Traffic has weekly seasonality with occasional large spikes, so each day's forecast is the weighted
median for its weekday, which is robust to those spikes. The full history is used, with weights that
decay exponentially. A weekday with no history falls back to the median of all days, and with no
history at all the forecast is zero.

Short gaps in the log are filled with zero arrivals. Gaps longer than ``MAX_CLOSURE_DAYS`` indicate
missing data or a mistyped date; they are skipped and do not count towards the weight decay.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    desc,
    explode,
    lead,
    lit,
    row_number,
    sequence,
    weekday,
    when,
)

from gatebook.analyses.traffic import count_daily_arrivals

HORIZON_DAYS = 28
HALF_LIFE_WEEKS = 26
MAX_CLOSURE_DAYS = 14
_ANY_WEEKDAY = -1


def forecast_daily_arrivals(
    visits: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    half_life_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Return the ``forecast`` for each of the ``horizon_days`` after the log's last day."""
    series = _build_daily_series(visits)
    future_dates = sequence(date_add("appt_day", 1), date_add("appt_day", horizon_days))
    horizon_df = series.filter(col("age") == 0).select(
        explode(future_dates).alias("appt_day")
    )
    return _add_forecast(
        horizon_df, _build_weighted_history(series, 0, half_life_weeks)
    )


def backtest_daily_arrivals(
    visits: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    half_life_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Hold out the last ``horizon_days`` and return their ``actual`` and ``forecast`` arrivals."""
    series = _build_daily_series(visits)
    holdout_df = series.filter(col("age") < horizon_days).selectExpr(
        "appt_day", "arrived AS actual"
    )
    return _add_forecast(
        holdout_df, _build_weighted_history(series, horizon_days, half_life_weeks)
    )


def _build_daily_series(visits: DataFrame) -> DataFrame:
    return count_daily_arrivals(visits).withColumn(
        "age", datediff("last_day", "appt_day")
    )


def _build_weighted_history(
    series: DataFrame, min_age: int, half_life_weeks: float
) -> DataFrame:
    """Return the gap-filled training days with an exponentially decaying ``weight``.

    The unpartitioned windows sort in a single task, which is fine with only one row per date.
    """
    age = col("age")
    gap_days = age - lead(age, default=min_age - 1).over(Window.orderBy("appt_day")) - 1
    fill_days = when(col("silence") <= MAX_CLOSURE_DAYS, col("silence")).otherwise(0)
    filled_df = (
        series.filter(col("recorded") & (age >= min_age))
        .withColumn("silence", gap_days)
        .withColumn("later", explode(sequence(lit(0), fill_days)))
        .selectExpr(
            "date_add(appt_day, later) AS appt_day",
            "if(later = 0, arrived, 0) AS arrived",
        )
    )
    recency_rank = row_number().over(Window.orderBy(desc("appt_day"))) - 1
    return filled_df.withColumn(
        "weight", F.pow(0.5, recency_rank / (7 * half_life_weeks))
    )


def _add_forecast(dates_df: DataFrame, history_df: DataFrame) -> DataFrame:
    window = Window.partitionBy("weekday")
    in_upper_half = 2 * F.sum("weight").over(window.orderBy("arrived")) >= F.sum(
        "weight"
    ).over(window)
    medians_sql = ", ".join(
        f"""double(coalesce(min(arrived) FILTER (WHERE weekday = {day}),
                            min(arrived) FILTER (WHERE weekday = {_ANY_WEEKDAY}), 0))"""
        for day in range(7)
    )
    weekday_keys = array(weekday("appt_day"), lit(_ANY_WEEKDAY))
    medians_df = (
        history_df.withColumn("weekday", explode(weekday_keys))
        .withColumn("upper_half", in_upper_half)
        .filter("upper_half")
        .selectExpr(f"posexplode(array({medians_sql})) AS (weekday, forecast)")
    )
    return dates_df.join(medians_df, weekday("appt_day") == col("weekday")).drop(
        "weekday"
    )
