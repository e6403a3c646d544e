"""Incrementally update the ledger with new deliveries, without rescanning historical ones.

`RUNNING_TOTALS` stores each courier-month's pay under every tier. When new ratings change a courier's
lifetime tier, their earlier months are repriced by selecting the precomputed sum for the new tier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulbook.functions.money import round_to_scale
from haulbook.operators.joins import filter_by_keys
from haulbook.operators.pricing import (
    COURIER_MONTH,
    TOTALS_COLUMNS,
    assign_rating_tier,
    attach_courier_name,
    attach_tier,
    monthly_totals,
    pay_for_tier,
    pricing_terms,
    sum_by_tier,
    totals_aggregates,
    with_ledger_figures,
)
from haulbook.operators.rows import first_matching_label, union_all
from haulbook.session import run_concurrently
from haulbook.sources.scratch import materialize
from haulbook.sources.sinks import upsert
from haulbook.sources.warehouse import Transaction, Warehouse
from haulbook.tables import COURIERS, LEDGER, MONEY, Table
from haulbook.tariff import STANDARD_TARIFF, Tariff

LEDGER_KEY = ["courier_id", "settlement_year", "settlement_month"]

RUNNING_LEDGER = Table(
    "running_ledger",
    LEDGER.columns,
    serial=True,
    partition_by=LEDGER.partition_by,
    layer="ledger",
)
RUNNING_TOTALS = Table(
    "running_totals", TOTALS_COLUMNS, partition_by=("order_month",), layer="ledger"
)
LEDGER_CHANGES = Table(
    "running_ledger_changes",
    {
        "courier_id": "string",
        "settlement_year": "int",
        "settlement_month": "int",
        "merge_action": "string",
        "old_order_sum": MONEY,
        "new_order_sum": MONEY,
    },
    layer="ledger",
)


def refresh_ledger(
    warehouse: Warehouse,
    new_deliveries: DataFrame,
    batch_no: int,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Merge a numbered batch of deliveries into `RUNNING_LEDGER` and return its change log.

    Batch numbers must increase. Replaying the last batch is a no-op.
    """
    warehouse.apply_once(
        RUNNING_LEDGER.name,
        batch_no,
        lambda transaction: merge_deliveries(transaction, new_deliveries, tariff),
    )
    return warehouse.read(LEDGER_CHANGES)


def merge_deliveries(
    transaction: Transaction,
    new_deliveries: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> None:
    """Merge deliveries into the running ledger. Row ids are preserved, and unaffected months are not rewritten.

    `LEDGER_CHANGES` is overwritten with the rows that were `inserted`, `extended` by new deliveries, or
    `repriced` because their courier changed tier.
    """
    tariff_signature = (
        f"{pricing_terms(tariff)}, fee {tariff.fee_share}, tips {tariff.tip_share}"
    )
    if (
        transaction.marks.setdefault(f"{RUNNING_TOTALS.name} tariff", tariff_signature)
        != tariff_signature
    ):
        raise ValueError("the running totals were summed under another tariff")
    transaction.create_missing(RUNNING_TOTALS, RUNNING_LEDGER)
    batch_totals = materialize(monthly_totals(new_deliveries, tariff))
    existing_totals = filter_by_keys(
        transaction.read(RUNNING_TOTALS), batch_totals, ["courier_id"], "left_semi"
    )
    ledger_rows = with_ledger_figures(
        _compute_changed_month_totals(existing_totals, batch_totals, tariff), tariff
    )
    enriched = attach_courier_name(ledger_rows, transaction.read(COURIERS))
    updates = materialize(_with_stored_ids(enriched, transaction.read(RUNNING_LEDGER)))
    run_concurrently(
        transaction.spark,
        [
            lambda: upsert(
                transaction, RUNNING_TOTALS, updates.filter("has_new"), COURIER_MONTH
            ),
            lambda: upsert(transaction, RUNNING_LEDGER, updates, LEDGER_KEY),
            lambda: transaction.replace(LEDGER_CHANGES, _build_change_log(updates)),
        ],
    )


def _compute_changed_month_totals(
    existing_totals: DataFrame, batch_totals: DataFrame, tariff: Tariff
) -> DataFrame:
    """Sum existing and batch totals, keeping months with new deliveries or whose `tier` differs from `old_tier`."""
    is_old = F.col("is_old")
    merged = (
        union_all(
            [
                existing_totals.withColumn("is_old", F.lit(True)),
                batch_totals.withColumn("is_old", F.lit(False)),
            ]
        )
        .groupBy(*COURIER_MONTH)
        .agg(
            *totals_aggregates(tariff),
            *(
                F.sum(F.when(is_old, F.col(name))).alias(f"old_{name}")
                for name in ("rate_sum", "rate_count")
            ),
            sum_by_tier(F.when(is_old, F.col("pay_by_tier")), tariff).alias(
                "old_pay_by_tier"
            ),
            F.bool_or(~is_old).alias("has_new"),
        )
    )
    courier_window = Window.partitionBy("courier_id")
    old_tier = assign_rating_tier(
        F.sum("old_rate_sum").over(courier_window),
        F.sum("old_rate_count").over(courier_window),
        tariff,
    )
    return (
        attach_tier(merged, "lifetime", tariff)
        .withColumn("old_tier", old_tier)
        .filter(F.col("has_new") | (F.col("tier") != F.col("old_tier")))
    )


def _with_stored_ids(df: DataFrame, ledger: DataFrame) -> DataFrame:
    existing_ids = ledger.select(F.struct(*LEDGER_KEY).alias("stored_key"), "id")
    return df.join(
        existing_ids, F.struct(*LEDGER_KEY) == F.col("stored_key"), "left"
    ).drop("stored_key")


def _build_change_log(updates: DataFrame) -> DataFrame:
    old_sum = round_to_scale(pay_for_tier("old_tier", "old_pay_by_tier"))
    new_sum = F.col("courier_order_sum")
    action = first_matching_label(
        {
            "inserted": old_sum.isNull(),
            "extended": F.col("has_new"),
            "repriced": old_sum != new_sum,
        }
    )
    change_log = updates.withColumns(
        {"merge_action": action, "old_order_sum": old_sum, "new_order_sum": new_sum}
    )
    return change_log.filter(F.col("merge_action").isNotNull())
