"""Courier ratings adjusted for restaurant effects.

The model is `rate = mean + courier effect + restaurant effect`, fitted by ridge regression. Its normal
equations have one unknown per courier and restaurant, and one off-diagonal entry per observed pair. They
are solved by preconditioned conjugate gradient, with the matrix and vectors stored as DataFrames. The
Chronopoulos and Gear (1989) variant is used, which needs only one pass over the data per iteration.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.operators.joins import Lookup, estimate_size_bytes
from haulbook.operators.rows import filter_not_null
from haulbook.sources.scratch import materialize_and_measure, passes

_COURIER, _RESTAURANT = "c", "r"
_MAX_ITERATIONS = 1000


def restaurant_adjusted_rating(
    orders: DataFrame, penalty: float = 10.0, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each courier's unadjusted mean rating and `adjusted_rate` (the global mean plus the courier effect).

    `orders` must have `courier_id`, `restaurant_id` and `rate`; rows with a null in any of them are ignored.
    `penalty` is the L2 regularization strength. Every adjusted rate is within `tolerance` of the exact solution.
    """
    if penalty <= 0:
        raise ValueError("the effects are unique only under a positive penalty")
    courier = F.concat(F.lit(_COURIER), "courier_id")
    restaurant = F.concat(F.lit(_RESTAURANT), "restaurant_id")
    pairs, metrics = materialize_and_measure(
        filter_not_null(orders, "courier_id", "restaurant_id", "rate")
        .groupBy(courier.alias("node"), restaurant.alias("other"))
        .agg(F.count("*").alias("orders"), F.sum("rate").alias("rate_sum")),
        mean=F.sum("rate_sum") / F.sum("orders"),
    )
    global_mean = F.lit(metrics["mean"]).cast("double")
    edges = pairs.union(pairs.select("other", "node", "orders", "rate_sum"))
    nodes = (
        edges.groupBy("node")
        .agg(F.sum("orders").alias("rated_count"), F.sum("rate_sum").alias("rate_sum"))
        .withColumn("diagonal", F.col("rated_count") + float(penalty))
        .withColumn("residual", F.col("rate_sum") - global_mean * F.col("rated_count"))
    )
    # The matrix is diagonally dominant by a margin of `penalty`, so the error is at most max(|residual|) / penalty.
    with passes() as start_pass:
        solution = _solve(nodes, edges, tolerance * penalty, start_pass)
    return solution.filter(F.col("node").startswith(_COURIER)).select(
        F.substr("node", F.lit(len(_COURIER) + 1)).alias("courier_id"),
        "rated_count",
        (F.col("rate_sum") / F.col("rated_count")).alias("plain_rate"),
        (global_mean + F.col("effect")).alias("adjusted_rate"),
    )


def _solve(
    nodes: DataFrame,
    edges: DataFrame,
    max_residual: float,
    start_pass: Callable[[], None],
) -> DataFrame:
    """Solve `(diagonal + edges) * effect = residual` and return the nodes with an `effect` column."""
    residual = F.col("residual")
    preconditioned = residual / F.col("diagonal")
    matvec = residual + F.col("pull")
    state, metrics = materialize_and_measure(
        nodes.withColumns(
            dict.fromkeys(["effect", "direction", "direction_image"], F.lit(0.0))
        ),
        size=estimate_size_bytes(nodes.select("node", "residual")),
    )
    size_bytes = metrics["size"]
    prev_rho = float("inf")
    alpha = 1.0
    for _ in range(_MAX_ITERATIONS):
        start_pass()
        lookup = Lookup(
            state.select(F.col("node").alias("other"), preconditioned.alias("guess")),
            "other",
            size_bytes,
        )
        neighbor_sums = (
            lookup.join_to(edges, "inner", spread_by="node")
            .groupBy("node")
            .agg(F.sum(F.col("orders") * F.col("guess")).alias("pull"))
        )
        state, metrics = materialize_and_measure(
            state.join(neighbor_sums, "node"),
            fit=F.sum(residual * preconditioned),
            curvature=F.sum(matvec * preconditioned),
            worst=F.zeroifnull(F.max(F.abs(residual))),
        )
        if metrics["worst"] <= max_residual:
            return state
        rho = metrics["fit"]
        beta, prev_rho = rho / prev_rho, rho
        alpha = rho / (metrics["curvature"] - beta * rho / alpha)
        direction = preconditioned + beta * F.col("direction")
        direction_matvec = matvec + beta * F.col("direction_image")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_image": direction_matvec,
                "effect": F.col("effect") + alpha * direction,
                "residual": residual - alpha * direction_matvec,
            }
        ).drop("pull")
    raise RuntimeError(f"the ratings did not converge in {_MAX_ITERATIONS} steps")
