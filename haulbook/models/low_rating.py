"""Predict the probability of a low rating from delivery duration, order time and the courier's rating history."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.periods import seconds_between
from haulbook.operators.joins import Lookup
from haulbook.operators.ordering import OrderedGroups
from haulbook.operators.rows import filter_not_null
from haulbook.sources.files import Folder

LOW_RATING_BELOW = 4

# Smoothing: shrink each courier's mean rating toward the global mean by adding this many average ratings.
_PRIOR_RATINGS = 5
# Durations are clipped to this range, in minutes.
_SHORTEST_MINUTES, _LONGEST_MINUTES = 5.0, 240.0


def is_low_rating() -> Column:
    return F.col("rate") < LOW_RATING_BELOW


@dataclass(frozen=True)
class LowRatingModel:
    """A logistic regression model and the per-courier rating statistics (`couriers`) it uses as a feature.

    Orders require `id`, `courier_id`, `order_ts` and `delivery_ts`, plus `rate` for training. A model fitted
    on an empty training set has no `classifier` and always predicts 0.5.
    """

    classifier: LogisticRegressionModel | None
    couriers: DataFrame

    @classmethod
    def fit(cls, orders: DataFrame) -> LowRatingModel:
        """Fit the model on rated orders. The input is scanned several times, so materialize it first."""
        rated_df = filter_not_null(orders, "rate")
        mean_rating = rated_df.agg(F.avg("rate")).first()[0]
        centred_rating = F.col("rate") - F.lit(mean_rating).cast("double")
        courier_stats = Lookup.of(
            rated_df.groupBy("courier_id").agg(
                F.count("*").alias("ratings"), F.sum(centred_rating).alias("surplus")
            ),
            "courier_id",
        )
        if mean_rating is None:
            return cls(None, courier_stats.table)
        # Exclude each order's own rating from its courier's statistics to avoid target leakage.
        leave_one_out = {
            "ratings": F.col("ratings") - 1,
            "surplus": F.col("surplus") - centred_rating,
        }
        label = is_low_rating().cast("double").alias("label")
        training_df = (
            courier_stats.join_to(rated_df)
            .withColumns(leave_one_out)
            .select(_feature_vector(), label)
        )
        return cls(
            LogisticRegression(regParam=0.001, tol=1e-5).fit(training_df),
            courier_stats.table,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LowRatingModel:
        has_classifier = Folder(spark, path).exists("classifier")
        classifier = (
            LogisticRegressionModel.load(f"{path}/classifier")
            if has_classifier
            else None
        )
        return cls(classifier, spark.read.parquet(f"{path}/couriers"))

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        if self.classifier:
            self.classifier.save(f"{path}/classifier")
        self.couriers.write.parquet(f"{path}/couriers")

    def predict(self, orders: DataFrame) -> DataFrame:
        """Add a non-null `low_probability` column. An order's own rating and tip are not used as features."""
        if not self.classifier:
            return orders.withColumn("low_probability", F.lit(0.5))
        features_df = (
            Lookup.of(self.couriers, "courier_id")
            .join_to(orders)
            .select(*orders.columns, _feature_vector())
        )
        return self.classifier.transform(features_df).select(
            *orders.columns,
            vector_to_array(F.col("probability"))[1].alias("low_probability"),
        )


def compute_roc_auc(
    predictions: DataFrame, label_col: str, score_col: str
) -> DataFrame:
    """Return one row with the exact `area_under_roc`. Ties count as half, and null boolean labels are ignored."""
    is_positive = F.col(label_col)
    negatives = F.col("negatives")
    score_counts = (
        filter_not_null(predictions, label_col)
        .groupBy(score_col)
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
        )
    )
    ranked_df = (
        OrderedGroups.of(score_counts, [], [score_col])
        .with_running_total("negatives_so_far", negatives)
        .rows
    )
    u_statistic = F.sum(
        F.col("positives") * (F.col("negatives_so_far") - negatives / 2)
    )
    return ranked_df.agg(
        F.zeroifnull(F.sum("positives")).alias("positives"),
        F.zeroifnull(F.sum(negatives)).alias("negatives"),
        F.try_divide(
            u_statistic, F.sum("positives").cast("double") * F.sum(negatives)
        ).alias("area_under_roc"),
    )


def _feature_vector() -> Column:
    minutes = seconds_between(F.col("order_ts"), F.col("delivery_ts")) / 60
    has_valid_duration = F.coalesce(minutes >= 0, F.lit(False))
    clipped_minutes = F.least(
        F.greatest(minutes, F.lit(_SHORTEST_MINUTES)), F.lit(_LONGEST_MINUTES)
    )
    hour_angle = F.hour("order_ts") * (2 * math.pi / 24)
    features = [
        F.col("surplus") / (F.col("ratings") + _PRIOR_RATINGS),
        has_valid_duration,
        F.when(
            has_valid_duration,
            F.log(clipped_minutes / math.sqrt(_SHORTEST_MINUTES * _LONGEST_MINUTES)),
        ),
        F.sin(hour_angle),
        F.cos(hour_angle),
    ]
    return array_to_vector(
        F.array(*(F.zeroifnull(feature.cast("double")) for feature in features))
    ).alias("features")
