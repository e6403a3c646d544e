"""Predict a delivery's tip as the product of its amount, the mean tip share for its rating and a courier factor."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.functions.money import BASIS_POINTS, clip_lower, basis_points
from haulbook.operators.joins import Lookup
from haulbook.operators.ordering import exact_quantiles
from haulbook.sources.scratch import materialize_and_measure

# One class for each rating from 0 to 5, plus a final class for null and out-of-range ratings.
_RATING_CLASSES = 7
# Cap tip shares at this quantile to limit outliers, such as tips entered 100 times too high.
_SHARE_CAP_QUANTILE = Fraction(99, 100)
# Smoothing: the number of deliveries at which a rating class or courier has the same weight as its prior.
_RATING_PRIOR_ROWS = 5
_COURIER_PRIOR_ROWS = 100


@dataclass(frozen=True)
class TipModel:
    """Tip model. `general` is one row of per-class `shares` and `typical_amount`; `couriers` holds each `factor`."""

    general: DataFrame
    couriers: DataFrame

    @classmethod
    def fit(cls, deliveries: DataFrame) -> TipModel:
        """Fit on deliveries with a non-null tip and a positive amount. If there are none, every prediction is 0."""
        count = F.col("count")
        share_sum = F.col("share_sum")
        rating_class = F.col("rating_class")
        global_share = F.zeroifnull(F.sum(share_sum) / F.sum(count))

        def estimate_class_share(class_id: int) -> Column:
            num_rows, total = (
                F.zeroifnull(F.sum(F.when(rating_class == class_id, col)))
                for col in (count, share_sum)
            )
            return (total + _RATING_PRIOR_ROWS * global_share) / (
                num_rows + _RATING_PRIOR_ROWS
            )

        tip_stats, metrics = materialize_and_measure(
            _aggregate_tip_shares(deliveries),
            overall=global_share,
            typical_amount=F.zeroifnull(F.sum("amount_sum") / F.sum(count)),
            **{
                f"share_{class_id}": estimate_class_share(class_id)
                for class_id in range(_RATING_CLASSES)
            },
        )
        shares = F.lit(
            [metrics[f"share_{class_id}"] for class_id in range(_RATING_CLASSES)]
        )
        prior = _COURIER_PRIOR_ROWS * metrics["overall"]
        factor = F.try_divide(
            F.sum(share_sum) + prior, F.sum(count * shares[rating_class]) + prior
        )
        params_df = deliveries.sparkSession.range(0, 1, numPartitions=1).select(
            shares.alias("shares"),
            F.lit(metrics["typical_amount"]).alias("typical_amount"),
        )
        return cls(
            params_df, tip_stats.groupBy("courier_id").agg(factor.alias("factor"))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TipModel:
        return cls(
            spark.read.parquet(f"{path}/general"),
            spark.read.parquet(f"{path}/couriers"),
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.general.write.parquet(f"{path}/general")
        self.couriers.write.parquet(f"{path}/couriers")

    def predict(self, deliveries: DataFrame) -> DataFrame:
        """Add a non-null, non-negative `predicted_tip` column. A row's own tip is not used as a feature."""
        params = self.general.first()
        amount = clip_lower(
            F.coalesce(
                F.col("sum_delivery").cast("double"), F.lit(params.typical_amount)
            ),
            0,
        )
        tip = (
            amount
            * F.lit(params.shares)[_rating_class()]
            * F.coalesce("factor", F.lit(1.0))
        )
        joined_df = Lookup.of(self.couriers, "courier_id").join_to(deliveries)
        return joined_df.withColumn("predicted_tip", tip).drop("factor")


def evaluate_tip_predictions(
    predictions: DataFrame, training_df: DataFrame
) -> DataFrame:
    """Return one row with the MAE of the model and of a mean-training-tip baseline, ignoring null tips."""
    tip = F.col("tip_sum").cast("double")
    mean_tip = training_df.agg(F.zeroifnull(F.avg(tip))).scalar()
    return predictions.withColumn("mean_tip", mean_tip).agg(
        F.count(tip).alias("tipped_rows"),
        F.avg(F.abs(tip - F.col("predicted_tip"))).alias("model_error"),
        F.avg(F.abs(tip - F.col("mean_tip"))).alias("baseline_error"),
    )


def _aggregate_tip_shares(deliveries: DataFrame) -> DataFrame:
    """Count deliveries and sum their capped tip shares and their amounts by courier and rating class.

    The cap and the sums are exact, so the model does not depend on the input's file layout.
    """
    amount = F.col("sum_delivery")
    share = F.col("share_bp")
    valid_df = deliveries.filter(F.isnotnull("tip_sum") & (amount > 0)).withColumn(
        "share_bp", clip_lower(basis_points(F.col("tip_sum"), amount), 0)
    )
    cap = (
        exact_quantiles(
            valid_df.filter(share > 0), [], "share_bp", {"cap": _SHARE_CAP_QUANTILE}
        )
        .first()
        .cap
    )
    return valid_df.groupBy("courier_id", _rating_class().alias("rating_class")).agg(
        F.count("*").alias("count"),
        (F.sum(F.least(share, F.lit(cap))) / BASIS_POINTS).alias("share_sum"),
        F.sum(amount).cast("double").alias("amount_sum"),
    )


def _rating_class() -> Column:
    rating = F.col("rate")
    unknown_class = _RATING_CLASSES - 1
    return F.when(rating.between(0, unknown_class - 1), rating).otherwise(unknown_class)
