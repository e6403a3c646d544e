"""Segment couriers by workload, rating and tipping using k-means clustering."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.operators.rows import filter_not_null
from haulbook.session import run_concurrently
from haulbook.sources.scratch import materialize_and_measure
from haulbook.tables import Table

FEATURES = ["log_rows", "rate_mean", "tipped_share"]

SEGMENT_PROFILES = Table(
    "courier_segment_profiles",
    {"segment": "int", "courier_count": "bigint", **dict.fromkeys(FEATURES, "double")},
)

# k-means can converge to a poor local optimum, so keep the best of several initialisations.
_NUM_INITIALISATIONS = 3


def courier_segments(
    deliveries: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return `FEATURES` and `segment` for each courier with rating and tip data. Clusters on standardised features."""
    couriers = deliveries.groupBy("courier_id").agg(
        F.log(F.count("*")).alias("log_rows"),
        F.avg("rate").alias("rate_mean"),
        F.avg((F.col("tip_sum") > 0).cast("int")).alias("tipped_share"),
    )
    couriers, metrics = materialize_and_measure(
        filter_not_null(couriers, "courier_id", *FEATURES),
        **{f"mean_{name}": F.avg(name) for name in FEATURES},
        **{f"deviation_{name}": F.stddev_pop(name) for name in FEATURES},
    )
    if not any(metrics[f"deviation_{name}"] for name in FEATURES):
        # Spark's k-means fails with fewer than two distinct points.
        return couriers.withColumn("segment", F.lit(0))

    def standardise(name: str) -> Column:
        stddev = metrics[f"deviation_{name}"]
        return (
            (F.col(name) - metrics[f"mean_{name}"]) / stddev if stddev else F.lit(0.0)
        )

    features_df = couriers.withColumn(
        "features", array_to_vector(F.array(*map(standardise, FEATURES)))
    )
    estimators = (
        KMeans(
            k=num_segments,
            seed=seed + seed_offset,
            maxIter=100,
            tol=0.005,
            predictionCol="segment",
        )
        for seed_offset in range(_NUM_INITIALISATIONS)
    )
    models = run_concurrently(
        deliveries.sparkSession,
        (partial(kmeans.fit, features_df) for kmeans in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )


def segment_profiles(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's courier count and feature means, in the `SEGMENT_PROFILES` schema."""
    return segmented_df.groupBy("segment").agg(
        F.count("*").alias("courier_count"),
        *(F.avg(name).alias(name) for name in FEATURES),
    )
