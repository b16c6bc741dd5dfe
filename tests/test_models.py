"""Test the models on held-out data and on degenerate inputs."""

import random
from datetime import datetime, timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from gatebook.models.bookings import (
    fit_lateness,
    fit_no_shows,
    predict_lateness,
    predict_no_shows,
)
from gatebook.models.convergence import ConvergenceWarning
from gatebook.models.forecast import backtest_daily_arrivals, forecast_daily_arrivals
from gatebook.models.outliers import find_unusual_appointments
from gatebook.models.segments import visitee_segments
from gatebook.plans import models
from gatebook.plans.shared_sql import LATENESS, VISITEE, VISITOR, VISITS
from gatebook.schema import TYPED_RECORD_SCHEMA
from gatebook.sources.tables import visits
from tests.builders import make_df
from tests.comparison import assert_same_rows, connect_duckdb

MONDAY = datetime(2023, 1, 2, 9)


def make_booking(start=MONDAY, late=None, **fields):
    toa = None if late is None else start + timedelta(minutes=late)
    return {"appt_start": start, "toa": toa, **fields}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_no_show_model_auc_and_calibration_on_holdout(spark, data_root, scale):
    scored = models.no_show_model(spark, str(data_root / scale)).toPandas()
    expected = connect_duckdb(data_root / scale).sql("""
        SELECT DISTINCT message_id, toa IS NULL FROM visit_feed
        WHERE appt_start IS NOT NULL AND appt_cancel IS NULL
    """)
    assert_same_rows(
        zip(scored.message_id, scored.no_show, strict=True), expected.fetchall()
    )
    positives = scored.no_show.sum()
    negatives = (~scored.no_show).sum()
    area_under_roc = (
        scored.probability.rank()[scored.no_show].mean() - (positives + 1) / 2
    ) / negatives
    assert area_under_roc > 0.7
    assert scored.probability.mean() == pytest.approx(scored.no_show.mean(), abs=0.03)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_lateness_model_beats_median_baseline_on_holdout(spark, data_root, scale):
    scored = models.lateness_model(spark, str(data_root / scale)).toPandas()
    conn = connect_duckdb(data_root / scale)
    reference_sql = f"SELECT DISTINCT message_id, {LATENESS} / 60 AS m FROM visit_feed WHERE m NOT NULL"
    actual = zip(scored.message_id, scored.actual_minutes, strict=True)
    assert_same_rows(actual, conn.sql(reference_sql).fetchall())
    ((median,),) = conn.sql(f"SELECT median({LATENESS} / 60) FROM {VISITS}").fetchall()
    mae = (scored.actual_minutes - scored.predicted_minutes).abs().mean(skipna=False)
    assert mae < 0.87 * (scored.actual_minutes - median).abs().mean()


def test_saved_lateness_model_is_robust_to_outliers_and_unseen_values(spark, tmp_path):
    rows = [make_booking(late=20 + n % 5, meeting_location="FAR") for n in range(500)]
    rows += [
        make_booking(late=-10 + n % 5, meeting_location="NEAR") for n in range(500)
    ]
    rows += [make_booking(late=14_400, meeting_location="NEAR")] * 5
    fit_lateness(make_df(spark, TYPED_RECORD_SCHEMA, rows)).save(
        str(tmp_path / "model")
    )
    model = PipelineModel.load(str(tmp_path / "model"))
    test_rows = [
        make_booking(meeting_location=name) for name in ("FAR", "NEAR", "NEW")
    ] + [{}]
    predictions = predict_lateness(
        model, make_df(spark, TYPED_RECORD_SCHEMA, test_rows)
    ).collect()
    assert [row.predicted_minutes for row in predictions] == pytest.approx(
        [22, -8, 7, 7], abs=1
    )


@pytest.mark.parametrize(("rows", "probability", "minutes"), [(0, 0.5, 0), (8, 0.1, 3)])
def test_models_fall_back_on_empty_or_constant_training_data(
    spark, rows, probability, minutes
):
    train_df = make_df(spark, TYPED_RECORD_SCHEMA, [make_booking(late=3)] * rows)
    all_null_df = make_df(spark, TYPED_RECORD_SCHEMA, [{}])
    assert (
        predict_no_shows(fit_no_shows(train_df), all_null_df).first().probability
        == probability
    )
    assert (
        predict_lateness(fit_lateness(train_df), all_null_df).first().predicted_minutes
        == minutes
    )


def test_forecast_beats_historical_mean_baseline(spark, data_root):
    backtest = models.daily_arrivals_forecast(
        spark, str(data_root / "sf0.1")
    ).toPandas()
    reference_sql = f"SELECT appt_start::DATE AS d, count(toa) FROM {VISITS} WHERE d NOT NULL GROUP BY 1"
    daily_counts = dict(
        connect_duckdb(data_root / "sf0.1").sql(reference_sql).fetchall()
    )
    holdout_days = [max(daily_counts) - timedelta(days=offset) for offset in range(28)]
    expected = [(day, daily_counts.get(day, 0)) for day in holdout_days]
    assert_same_rows(zip(backtest.appt_day, backtest.actual, strict=True), expected)
    mean = (sum(daily_counts.values()) - backtest.actual.sum()) / (
        holdout_days[-1] - min(daily_counts)
    ).days
    assert (backtest.actual - backtest.forecast).abs().mean() < 0.7 * (
        backtest.actual - mean
    ).abs().mean()


def test_backtest_does_not_leak_holdout_data(spark):
    rows = [
        make_booking(MONDAY + timedelta(days=n), 0)
        for n in range(21)
        for _ in range(n % 7 + 1)
    ]
    rows += [make_booking(MONDAY + timedelta(days=27), 0)] * 500
    visits_df = make_df(spark, TYPED_RECORD_SCHEMA, rows)
    backtest_rows = sorted(backtest_daily_arrivals(visits_df, horizon_days=7).collect())
    assert [row.forecast for row in backtest_rows] == [1, 2, 3, 4, 5, 6, 7]
    assert [row.actual for row in backtest_rows] == [0] * 6 + [500]
    assert {
        row.forecast
        for row in backtest_daily_arrivals(visits_df, horizon_days=99).collect()
    } == {0}


def test_forecast_weights_recent_weeks_higher(spark):
    arrivals = [50] * 14 + [1, 2, 3, 4, 5, 6, 7]
    rows = [
        make_booking(MONDAY + timedelta(n), 0)
        for n in range(21)
        for _ in range(arrivals[n])
    ]
    forecast_df = forecast_daily_arrivals(
        make_df(spark, TYPED_RECORD_SCHEMA, rows), 9, half_life_weeks=0.5
    )
    assert_same_rows(
        forecast_df,
        [(MONDAY.date() + timedelta(21 + n), n % 7 + 1.0) for n in range(9)],
    )


def test_far_future_booking_does_not_zero_forecast(spark):
    rows = [
        make_booking(MONDAY + timedelta(n), 0)
        for n in range(28)
        if n % 7 < 5
        for _ in range(4)
    ]
    visits_df = make_df(
        spark,
        TYPED_RECORD_SCHEMA,
        [*rows, {"appt_start": MONDAY + timedelta(weeks=60)}],
    )
    forecast_rows = sorted(forecast_daily_arrivals(visits_df, 7).collect())
    assert [row.forecast for row in forecast_rows] == [4, 4, 4, 4, 0, 0, 4]


def test_forecast_uses_history_older_than_six_months(spark):
    arrivals = [5] * (7 * 40) + ([1] * 7 + [9] * 7) * 13
    rows = [
        make_booking(MONDAY + timedelta(n), 0)
        for n, k in enumerate(arrivals)
        for _ in range(k)
    ]
    forecast_df = forecast_daily_arrivals(make_df(spark, TYPED_RECORD_SCHEMA, rows))
    assert {row.forecast for row in forecast_df.collect()} == {5}


@pytest.mark.parametrize("fit", [fit_no_shows, partial(visitee_segments, restarts=1)])
def test_fit_warns_when_not_converged(spark, data_root, fit):
    with pytest.warns(ConvergenceWarning):
        fit(visits(spark, str(data_root / "sf0.001")), max_iterations=1)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_explain_most_of_the_variance(spark, data_root, scale):
    result = models.visitee_segments(spark, str(data_root / scale))
    expected = connect_duckdb(data_root / scale).sql(f"""
        SELECT {VISITEE}, count(*) AS n, count(toa) / n, count(*) FILTER (total_people >= 10) / n,
            count(DISTINCT [{VISITOR}]) / n
        FROM {VISITS} WHERE visitee_last_name IS NOT NULL GROUP BY {VISITEE} HAVING n >= 10
    """)
    assert_same_rows(result.drop("segment"), expected.fetchall())
    visitees = result.toPandas()
    features = visitees[["arrival_share", "large_share", "variety"]]
    features = features.assign(volume=np.log(visitees.row_count))
    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(visitees.segment).transform("mean")
    assert (residuals**2).sum().sum() < 0.45 * (features**2).sum().sum()
    assert sorted(visitees.segment.unique()) == [0, 1, 2, 3, 4]
    assert features.volume.groupby(visitees.segment).mean().is_monotonic_increasing


def test_visitees_with_identical_features_share_a_segment(spark):
    rows = [{"visitee_last_name": name} for name in "AB" for _ in range(10)]
    visitees = visitee_segments(make_df(spark, TYPED_RECORD_SCHEMA, rows)).collect()
    assert [row.segment for row in visitees] == [0, 0]


def test_outliers_are_detected_per_visitee(spark):
    rng = random.Random(2)

    def make_appointment(uin, visitee, party_size, hour=None, minutes=60, lead_days=3):
        start = MONDAY.replace(hour=rng.randint(9, 12) if hour is None else hour)
        return {
            "uin": uin,
            "visitee_last_name": visitee,
            "total_people": party_size,
            "appt_made": start - timedelta(days=lead_days),
            "appt_start": start,
            "appt_end": start + timedelta(minutes=minutes),
        }

    rows = [make_appointment(f"M{n}", "CLERK", rng.randint(1, 3)) for n in range(200)]
    rows += [
        make_appointment(f"T{n}", "TOURS", rng.randint(80, 120)) for n in range(200)
    ]
    rows += [make_appointment("CROWD", "CLERK", 100)] * 100
    rows += [
        make_appointment("ALONE", "TOURS", 1),
        make_appointment("NIGHT", "CLERK", 2, hour=2),
        make_appointment("WEEK", "CLERK", 2, minutes=10_000),
        make_appointment("AFTERWARDS", "TOURS", 100, lead_days=-1),
        make_appointment("ONLY", "NEWCOMER", 2),
        {"uin": "BLANK", "visitee_last_name": "CLERK"},
    ]
    outliers_df = find_unusual_appointments(make_df(spark, TYPED_RECORD_SCHEMA, rows))
    outliers_by_uin = {row.uin: row for row in outliers_df.collect()}
    assert {uin: row.reason for uin, row in outliers_by_uin.items()} == {
        "CROWD": "party_size",
        "ALONE": "party_size",
        "NIGHT": "start_hour",
        "WEEK": "length_minutes",
        "AFTERWARDS": "lead_hours",
    }
    assert outliers_by_uin["WEEK"].usual == pytest.approx(60)
