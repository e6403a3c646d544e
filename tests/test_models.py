"""Model tests against holdout data and closed-form solutions, including checks for target leakage."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulbook.models.forecast import payout_forecast
from haulbook.models.low_rating import LowRatingModel, compute_roc_auc
from haulbook.models.segments import FEATURES, courier_segments, segment_profiles
from haulbook.models.tips import TipModel, evaluate_tip_predictions
from haulbook.queries import models
from haulbook.sources.inputs import scan_table
from haulbook.tables import DELIVERIES
from tests.support import (
    assert_same_rows,
    delivery,
    make_df,
    numbered,
    run_sql,
    sql_rows,
    values,
)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_root):
    return str(data_root / request.param)


def area_under_roc(rows):
    positives, negatives = (
        np.array([score for label, score in rows if label is target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_tip_model_outperforms_mean_baseline(spark, folder):
    train_filter = "order_ts < '2023-04-01' AND tip_sum IS NOT NULL"
    _, [(mean_tip,)] = run_sql(
        folder, f"SELECT avg(tip_sum) FROM dds_deliveries WHERE {train_filter}"
    )
    _, holdout_rows = run_sql(
        folder,
        f"SELECT id, tip_sum FROM dds_deliveries WHERE ({train_filter}) IS NOT TRUE",
    )
    scored = models.tip_model(spark, folder).collect()
    assert_same_rows((row[:2] for row in scored), holdout_rows)
    actual, predicted = np.array(
        [row[1:] for row in scored if row.tip_sum is not None], dtype=float
    ).T
    assert np.abs(actual - predicted).mean() <= 0.85 * np.abs(actual - mean_tip).mean()


def test_holdout_tips_do_not_leak_into_predictions(spark, awkward_folder, tmp_path):
    tip = F.when(F.col("order_ts") < date(2023, 4, 1), F.col("tip_sum")).otherwise(9999)
    altered = scan_table(spark, awkward_folder, DELIVERIES).withColumn("tip_sum", tip)
    altered.write.parquet(str(tmp_path / f"{DELIVERIES.name}.parquet"))
    folders = [awkward_folder, str(tmp_path)]
    baseline, rescored = (
        models.tip_model(spark, folder).drop("tip_sum").collect() for folder in folders
    )
    assert_same_rows(baseline, rescored)
    assert all(0 <= row.predicted_tip < math.inf for row in baseline)


@pytest.mark.parametrize(
    ("tips", "expected"), [([], 0), (["0"], 0), (["-5"], 0), (["50"], 50)]
)
def test_tip_model_handles_degenerate_training_data(spark, tips, expected):
    train_df = make_df(
        spark, DELIVERIES, numbered(delivery("o", None, "a", tip=tip) for tip in tips)
    )
    test_df = make_df(
        spark,
        DELIVERIES,
        numbered([delivery("o", None, "a", 9), delivery(*[None] * 6)]),
    )
    scored = TipModel.fit(train_df).predict(test_df)
    assert values(scored, "predicted_tip") == pytest.approx([expected] * 2)
    assert evaluate_tip_predictions(scored, train_df).first()[:2] == pytest.approx(
        (1, expected)
    )


@pytest.mark.parametrize("training", ["id > 2000", "rate = 5", "rate = 0", "false"])
def test_low_rating_model_scores_every_order_without_target_leakage(
    spark, awkward_folder, tmp_path, training
):
    orders = scan_table(spark, awkward_folder, DELIVERIES)
    LowRatingModel.fit(orders.filter(training)).save(str(tmp_path))
    model = LowRatingModel.load(spark, str(tmp_path))
    scored = model.predict(orders).select("id", "low_probability")
    assert_same_rows(
        model.predict(orders.drop("rate", "tip_sum")).select(scored.columns), scored
    )
    probabilities = set(values(scored, "low_probability"))
    assert (
        probabilities == {0.5}
        if training == "false"
        else all(0 <= p <= 1 for p in probabilities)
    )


def test_roc_auc_gives_ties_half_weight(spark, as_if_large):
    rows = [
        ((number * 7) % 10 < number % 13 if number % 9 else None, float(number % 13))
        for number in range(400)
    ]
    metrics = compute_roc_auc(
        make_df(spark, {"low": "boolean", "score": "double"}, rows), "low", "score"
    ).first()
    assert metrics.area_under_roc == pytest.approx(area_under_roc(rows))


def test_payout_forecast_error_is_within_tolerance(spark, folder):
    september = [
        row
        for row in sql_rows(folder, "priced_deliveries")
        if row["order_month"] == date(2023, 9, 1)
    ]
    actual = {date(2023, 9, day): Decimal(0) for day in range(1, 31)}
    for row in september:
        actual[row["order_ts"].date()] += row["pay"]
    forecast_rows = models.payout_forecast(spark, folder).collect()
    rounded = (
        (day, pay.quantize(Decimal("0.01"), ROUND_HALF_UP))
        for day, pay in actual.items()
    )
    assert_same_rows((row[:2] for row in forecast_rows), rounded)
    total_abs_error = sum(
        abs(float(row.actual_pay) - row.forecast_pay) for row in forecast_rows
    )
    assert total_abs_error <= (0.2 if len(september) >= 5000 else 0.5) * float(
        sum(actual.values())
    )


def test_forecast_ignores_target_month_and_null_timestamps(spark, awkward_folder):
    deliveries = scan_table(spark, awkward_folder, DELIVERIES)
    month = date(2023, 9, 1)
    is_past = F.col("order_ts") < month
    full_forecast, past_only_forecast, future_only_forecast = (
        values(payout_forecast(df, month), "forecast_pay")
        for df in (deliveries, deliveries.filter(is_past), deliveries.filter(~is_past))
    )
    assert full_forecast == past_only_forecast and all(
        0 <= pay < math.inf for pay in past_only_forecast
    )
    assert future_only_forecast == [0] * 30


def test_segmentation_converges_to_compact_clusters(spark, folder):
    _, expected = run_sql(
        folder,
        """SELECT courier_id, ln(count(*)), avg(rate), avg((tip_sum > 0)::INTEGER) FROM dds_deliveries
           WHERE courier_id IS NOT NULL GROUP BY ALL HAVING count(rate) > 0 AND count(tip_sum) > 0 ORDER BY 1""",
    )
    couriers = models.courier_segments(spark, folder).orderBy("courier_id").collect()
    assert [row.courier_id for row in couriers] == [row[0] for row in expected]
    points = np.array([[row[name] for name in FEATURES] for row in couriers])
    np.testing.assert_allclose(points, [row[1:] for row in expected])
    points, segments = (points - points.mean(0)) / points.std(0), np.array(
        [row.segment for row in couriers]
    )
    centroids = np.array([points[segments == segment].mean(0) for segment in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.55 * (points**2).sum()


def test_identical_couriers_form_one_segment(spark):
    deliveries = make_df(
        spark,
        DELIVERIES,
        [delivery("o", None, courier) for courier in ("a", "b", None)],
    )
    assert_same_rows(
        segment_profiles(courier_segments(deliveries)), [(0, 2, 0.0, 5.0, 0.0)]
    )


def assert_ratings_match_ridge_solution(spark, folder):
    restaurant_by_order = dict(
        run_sql(folder, "SELECT order_id, restaurant.id FROM order_docs")[1]
    )
    deliveries = sql_rows(folder, "latest_valid_deliveries")
    orders = [
        (row["courier_id"], restaurant_by_order.get(row["order_id"]), row["rate"])
        for row in deliveries
    ]
    orders = [order for order in orders if None not in order]
    columns = {
        key: index
        for index, key in enumerate(
            {key for order in orders for key in enumerate(order[:2])}
        )
    }
    design = np.zeros((len(orders), len(columns)))
    ratings = np.zeros(len(orders))
    by_courier = defaultdict(list)
    for index, (courier, restaurant, rating) in enumerate(orders):
        design[index, [columns[0, courier], columns[1, restaurant]]], ratings[index] = (
            1,
            rating,
        )
        by_courier[courier].append(rating)
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(columns)),
        design.T @ (ratings - ratings.mean()),
    )

    actual = models.restaurant_adjusted_rating(spark, folder).collect()
    assert sorted(row.courier_id for row in actual) == sorted(by_courier)
    for courier, *metrics in actual:
        expected = (
            len(by_courier[courier]),
            np.mean(by_courier[courier]),
            ratings.mean() + effects[columns[0, courier]],
        )
        assert metrics == pytest.approx(expected, abs=1e-8)


@pytest.mark.parametrize(
    "query",
    [
        models.tip_model,
        models.low_rating_model,
        models.courier_segments,
        models.restaurant_adjusted_rating,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
