"""Profiling, reconciliation and change tracking reports built from raw payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.functions.money import sum_or_zero
from haulbook.functions.periods import month_index, month_start
from haulbook.operators.joins import find_duplicate_key_rows
from haulbook.operators.json_text import explode_key_types
from haulbook.operators.ordering import OrderedGroups
from haulbook.operators.payloads import (
    DELIVERY_IDENTITY,
    UNKNOWN_COURIER,
    filter_accepted,
    build_courier_lookup_from_raw,
    parse_readable_deliveries,
    validate_deliveries,
    parse_valid_deliveries,
)
from haulbook.operators.rows import union_all, filter_not_null
from haulbook.sources.scratch import materialize
from haulbook.tables import DELIVERY_RULES

# Maps each payload key tracked in the change log to the columns holding its typed, unrounded value.
_TRACKED_FIELDS = {
    "courier_id": ["courier_id"],
    "order_ts": ["order_ts"],
    "rate": ["rate"],
    "sum": ["sum_delivery", "unrounded_sum"],
    "tip_sum": ["tip_sum", "unrounded_tip"],
}


def payload_key_profile(raw_payloads: DataFrame) -> DataFrame:
    """Count occurrences of each top-level key and JSON type, with the range of ids in which they appear."""
    return (
        explode_key_types(raw_payloads, "workflow_value")
        .groupBy("json_key", "json_type")
        .agg(
            F.count("*").alias("payload_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )


def unknown_courier_matches(
    raw_deliveries: DataFrame, raw_couriers: DataFrame
) -> DataFrame:
    """Return each unknown courier id in the valid raw deliveries, with the row count and amount it blocks from loading.

    `match_count` is the number of known ids that match it, ignoring case and surrounding spaces. A unique match is
    returned as `suggested_id`; other ids stay unresolved until the courier list is updated.
    """
    known_couriers = build_courier_lookup_from_raw(raw_couriers).table
    normalized_id = F.lower(F.trim("courier_id"))
    match_candidates = known_couriers.groupBy(normalized_id.alias("folded_id")).agg(
        F.count("*").alias("match_count"),
        F.when(F.count("*") == 1, F.min("courier_id")).alias("suggested_id"),
    )
    return (
        filter_not_null(parse_valid_deliveries(raw_deliveries), "courier_id")
        .groupBy("courier_id")
        .agg(
            F.count("*").alias("row_count"),
            sum_or_zero("sum_delivery").alias("amount_sum"),
        )
        .join(known_couriers, "courier_id", "left_anti")
        .join(match_candidates, normalized_id == F.col("folded_id"), "left")
        .fillna({"match_count": 0})
        .drop("folded_id")
    )


def layer_reconciliation(
    raw_deliveries: DataFrame, raw_couriers: DataFrame
) -> DataFrame:
    """Break down each load window's raw deliveries into unreadable, invalid, orphan, duplicate and loaded counts.

    A delivery counts as loaded in the window of its lowest id; all other occurrences count as `repeated_rows`.
    """
    validated = validate_deliveries(
        raw_deliveries, build_courier_lookup_from_raw(raw_couriers)
    )
    deliveries = materialize(
        validated.select("id", "from_date", "reason", *DELIVERY_IDENTITY)
    )
    loaded = (
        filter_accepted(deliveries)
        .groupBy(*DELIVERY_IDENTITY)
        .agg(F.min_by("from_date", "id").alias("from_date"))
    )
    status_rows = union_all(
        [
            deliveries.select(
                "from_date", F.coalesce("reason", F.lit("accepted")).alias("entry")
            ),
            loaded.select(
                "from_date", F.lit("loaded").alias("entry"), "sum_delivery", "tip_sum"
            ),
        ]
    )

    def count_with_status(*statuses: str) -> Column:
        return F.count_if(F.col("entry").isin(*statuses))

    return status_rows.groupBy("from_date").agg(
        (F.count("*") - count_with_status("loaded")).alias("raw_rows"),
        count_with_status("delivery_unreadable").alias("unreadable_rows"),
        count_with_status(*(rule.name for rule in DELIVERY_RULES)).alias(
            "invalid_rows"
        ),
        count_with_status(UNKNOWN_COURIER).alias("orphan_rows"),
        (count_with_status("accepted") - count_with_status("loaded")).alias(
            "repeated_rows"
        ),
        count_with_status("loaded").alias("loaded_rows"),
        sum_or_zero("sum_delivery").alias("loaded_amount"),
        sum_or_zero("tip_sum").alias("loaded_tips"),
    )


def late_deliveries(raw_deliveries: DataFrame) -> DataFrame:
    """Aggregate late-arriving deliveries, whose order time precedes their load window, by window and order month.

    `first_seen_rows` are new to the warehouse; the other late rows are corrections to previously ingested orders.
    """
    late_month = F.when(
        F.col("order_ts") < F.col("from_date"), month_start("order_ts")
    ).alias("order_month")
    group_columns = ["from_date", "order_month"]
    deliveries = materialize(
        parse_readable_deliveries(raw_deliveries).select(
            "id", "order_id", "sum_delivery", "from_date", late_month
        )
    )
    first_versions = (
        filter_not_null(deliveries, "order_id")
        .groupBy("order_id")
        .agg(*(F.min_by(name, "id").alias(name) for name in group_columns))
    )
    flagged_rows = union_all(
        [
            deliveries.withColumn("is_first", F.isnull("order_id")),
            first_versions.withColumn("is_first", F.lit(True)),
        ]
    )
    return (
        filter_not_null(flagged_rows, "order_month")
        .groupBy(
            *group_columns,
            (month_index("from_date") - month_index("order_month")).alias(
                "months_late"
            ),
        )
        .agg(
            F.count("id").alias("late_rows"),
            F.count_if("is_first").alias("first_seen_rows"),
            sum_or_zero("sum_delivery").alias("late_amount"),
        )
    )


def delivery_change_log(raw_deliveries: DataFrame) -> DataFrame:
    """Return one row per order version after the first, with the changed fields and the amount and tip deltas."""
    readable_deliveries = filter_not_null(
        parse_readable_deliveries(raw_deliveries), "order_id"
    )
    versions = materialize(readable_deliveries.select("id", *DELIVERY_IDENTITY))
    ordered_versions = (
        OrderedGroups.of(
            find_duplicate_key_rows(versions, "order_id"), ["order_id"], ["id"]
        )
        .with_previous(
            "before", [name for name in versions.columns if name != "order_id"]
        )
        .with_running_total("version_no", F.lit(1))
    )
    previous = F.col("before")
    changed_fields = (
        F.when(
            F.struct(*columns)
            != F.struct(*(previous[name].alias(name) for name in columns)),
            key,
        )
        for key, columns in _TRACKED_FIELDS.items()
    )
    return ordered_versions.rows.filter(previous.isNotNull()).select(
        "id",
        "order_id",
        previous["id"].alias("previous_id"),
        F.col("version_no").cast("int"),
        F.array_compact(F.array(*changed_fields)).alias("changed_fields"),
        (F.col("sum_delivery") - previous["sum_delivery"])
        .cast("decimal(16,2)")
        .alias("amount_change"),
        (F.col("tip_sum") - previous["tip_sum"])
        .cast("decimal(16,2)")
        .alias("tip_change"),
    )
