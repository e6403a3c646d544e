"""Tests that sketches and the audit sample match exact results within their documented error bounds."""

from __future__ import annotations

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from haulbook.queries import reports
from haulbook.reports.audit import delivery_audit_sample
from haulbook.reports.sketches import approx_heavy_couriers
from haulbook.sources.inputs import scan_table
from haulbook.tables import DELIVERIES
from tests.support import sql_rows, values


@pytest.fixture(scope="module", params=["sf0.1", "awkward", "empty"])
def folder(request, data_root, awkward_folder, empty_folder):
    return {"awkward": awkward_folder, "empty": empty_folder}.get(
        request.param, str(data_root / request.param)
    )


@pytest.fixture(scope="module")
def by_month(folder):
    rows_by_month = defaultdict(list)
    for row in sql_rows(folder, "priced_deliveries"):
        rows_by_month[row["order_month"]].append(row)
    return dict(rows_by_month)


def test_approx_distinct_counts_are_within_tolerance(spark, folder, by_month):
    rows_by_period = defaultdict(list)
    for month in filter(None, by_month):
        for label in (f"{month.year:04}-{month.month:02}", f"{month.year:04}", "all"):
            rows_by_period[label] += by_month[month]
    estimates = reports.approx_active_couriers(spark, folder).collect()
    assert sorted(row.period_label for row in estimates) == sorted(rows_by_period)
    for estimate in estimates:
        rows = rows_by_period[estimate.period_label]
        assert estimate.row_count == len(rows)
        for entity in ("courier", "order"):
            exact_count = len({row[f"{entity}_id"] for row in rows} - {None})
            assert abs(estimate[f"{entity}_estimate"] - exact_count) <= max(
                2, 0.05 * exact_count
            )


def test_approx_payout_quantiles_are_within_rank_tolerance(spark, folder, by_month):
    rows_by_period = {
        (month and month.year, month and month.month): rows
        for month, rows in by_month.items()
    }
    estimates = reports.approx_payout_quantiles(spark, folder).collect()
    assert len(estimates) == len(rows_by_period)
    for year, month, count, *quantiles in estimates:
        payouts = sorted(row["pay"] for row in rows_by_period[year, month])
        assert count == len(payouts) and quantiles == sorted(quantiles)
        for probability, payout in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(payouts, payout) + 1
            max_rank = bisect_right(payouts, payout)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_heavy_hitter_estimates_are_within_tolerance(spark, folder, by_month):
    estimates = reports.approx_heavy_couriers(spark, folder).collect()
    assert {row.order_month for row in estimates} <= set(filter(None, by_month))
    for month in filter(None, by_month):
        counts = Counter(
            row["courier_id"]
            for row in by_month[month]
            if row["courier_id"] is not None
        )
        heavy_hitters = {
            row.courier_id: row for row in estimates if row.order_month == month
        }
        total = counts.total()
        assert {
            courier_id for courier_id, count in counts.items() if count >= 0.02 * total
        } <= set(heavy_hitters)
        for courier_id, row in heavy_hitters.items():
            assert row.month_rows == total and counts[courier_id] >= 0.01 * total
            assert abs(row.row_estimate - counts[courier_id]) <= 0.01 * total


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    courier_id = (
        F.when(bucket < 20, "just heavy")
        .when(bucket < 29, "just light")
        .otherwise(F.col("id").cast("string"))
    )
    df = spark.range(500_000).withColumns(
        {"courier_id": courier_id, "order_ts": F.expr("timestamp_ntz'2023-01-01'")}
    )
    (heavy_hitter,) = approx_heavy_couriers(df).collect()
    assert (
        heavy_hitter.courier_id == "just heavy"
        and abs(heavy_hitter.row_estimate - 10_000) <= 1000
    )


def test_audit_sample_has_exact_stratum_sizes_and_unbiased_weights(
    spark, folder, by_month
):
    sample = reports.delivery_audit_sample(spark, folder).collect()
    expected_sizes = {
        month: math.ceil(len(rows) / 100) for month, rows in by_month.items()
    }
    assert Counter(row.order_month for row in sample) == expected_sizes
    source_by_id = {row["id"]: row for rows in by_month.values() for row in rows}
    ratings = [row["rate"] for row in source_by_id.values() if row["rate"] is not None]
    for row in sample:
        sampled_row, source_row = row.asDict(), source_by_id.pop(row.id)
        assert (
            sampled_row.pop("weight")
            == len(by_month[row.order_month]) / expected_sizes[row.order_month]
        )
        assert sampled_row == {name: source_row[name] for name in sampled_row}
    rated_rows = [row for row in sample if row.rate is not None]
    if len(rated_rows) >= 1000:
        weighted_mean = statistics.fmean(
            (row.rate for row in rated_rows), [row.weight for row in rated_rows]
        )
        assert abs(
            weighted_mean - statistics.fmean(ratings)
        ) <= 0.15 * statistics.pstdev(ratings)


def test_audit_sample_depends_on_seed_not_partitioning(spark, data_root):
    deliveries_df = scan_table(spark, str(data_root / "sf0.01"), DELIVERIES)
    sampled_ids = values(delivery_audit_sample(deliveries_df, seed=1), "id")
    assert (
        values(
            delivery_audit_sample(deliveries_df.repartition(5, "rate"), seed=1), "id"
        )
        == sampled_ids
    )
    assert (
        len(
            set(values(delivery_audit_sample(deliveries_df, seed=2), "id"))
            & set(sampled_ids)
        )
        < len(sampled_ids) / 10
    )
