"""Queries that train models on the folder's historical data. Predictive models are evaluated on held-out rows."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.periods import wall_clock
from haulbook.models import adjusted_rating, forecast, segments
from haulbook.models.low_rating import LowRatingModel, is_low_rating, compute_roc_auc
from haulbook.models.tips import TipModel, evaluate_tip_predictions
from haulbook.operators.payloads import latest_per_order, parse_valid_deliveries
from haulbook.queries.trial import create_sandbox_warehouse
from haulbook.reports.orders import deliveries_with_restaurant
from haulbook.sources.files import Folder
from haulbook.sources.inputs import scan_table
from haulbook.sources.scratch import materialize, new_path
from haulbook.tables import DELIVERIES, ORDERS, RAW_DELIVERIES

log = logging.getLogger(__name__)


def tip_model(
    spark: SparkSession, folder: str, train_before: date = date(2023, 4, 1)
) -> DataFrame:
    """Predict the tip for every delivery that is outside the training period or has a null tip."""
    train_df, test_df = _split_train_test(
        scan_table(spark, folder, DELIVERIES), "tip_sum", train_before
    )
    model_path = new_path(spark, "tip-model")
    TipModel.fit(train_df).save(model_path)
    predictions = (
        TipModel.load(spark, model_path)
        .predict(test_df)
        .select("id", "tip_sum", "predicted_tip")
    )
    _report_metrics(evaluate_tip_predictions(predictions, train_df), model_path)
    return predictions


def low_rating_model(
    spark: SparkSession, folder: str, train_before: date = date(2024, 1, 1)
) -> DataFrame:
    """Predict the probability of a low rating for every order that is outside the training period or unrated."""
    valid_deliveries = parse_valid_deliveries(scan_table(spark, folder, RAW_DELIVERIES))
    orders = materialize(
        latest_per_order(
            valid_deliveries, "courier_id", "order_ts", "delivery_ts", "rate"
        )
    )
    train_df, test_df = _split_train_test(orders, "rate", train_before)
    model_path = new_path(spark, "low-rating-model")
    LowRatingModel.fit(train_df).save(model_path)
    predictions = LowRatingModel.load(spark, model_path).predict(test_df)
    predictions = predictions.select(
        "order_id", is_low_rating().alias("is_low"), "low_probability"
    )
    _report_metrics(
        compute_roc_auc(predictions, "is_low", "low_probability"), model_path
    )
    return predictions


def payout_forecast(
    spark: SparkSession, folder: str, month: date = date(2023, 9, 1)
) -> DataFrame:
    """Forecast a month's daily payouts from the preceding months and return them with the actuals."""
    return forecast.payout_forecast(scan_table(spark, folder, DELIVERIES), month)


def courier_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Save the segment profiles and return each courier's features and segment."""
    segmented = segments.courier_segments(scan_table(spark, folder, DELIVERIES))
    with create_sandbox_warehouse(spark, folder).transaction() as transaction:
        transaction.replace(
            segments.SEGMENT_PROFILES, segments.segment_profiles(segmented)
        )
    return segmented


def restaurant_adjusted_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Return each courier's rating adjusted for restaurant effects."""
    raw_deliveries = scan_table(spark, folder, RAW_DELIVERIES)
    orders = scan_table(spark, folder, ORDERS)
    return adjusted_rating.restaurant_adjusted_rating(
        deliveries_with_restaurant(raw_deliveries, orders, "courier_id", "rate")
    )


def _split_train_test(
    rows: DataFrame, label: str, train_before: date
) -> tuple[DataFrame, DataFrame]:
    """Split rows into a training set (labelled, with `order_ts` before `train_before`) and a test set (the rest)."""
    is_train = (
        F.isnotnull(label)
        & F.isnotnull("order_ts")
        & (F.col("order_ts") < wall_clock(train_before))
    )
    return rows.filter(is_train), rows.filter(~is_train)


def _report_metrics(metrics_df: DataFrame, model_path: str) -> None:
    """Log a single-row metrics DataFrame and save it as JSON in the model directory."""
    metrics_json = metrics_df.select(F.to_json(F.struct("*"))).first()[0]
    Folder(metrics_df.sparkSession, model_path).write_text("quality.json", metrics_json)
    log.info("model %s: %s", model_path, metrics_json)
