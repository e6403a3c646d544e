"""Load the typed detail tables from the raw layer: full refresh, strict full refresh, and append."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.operators.integrity import find_courier_key_conflicts
from haulbook.operators.joins import Lookup
from haulbook.operators.payloads import (
    delivery_rule_violations,
    distinct_couriers,
    distinct_deliveries,
    distinct_restaurants,
    build_courier_lookup,
    latest_couriers,
    select_rejected,
    validate_couriers,
    validate_deliveries,
    validate_restaurants,
)
from haulbook.operators.rows import conform_to_schema, explode_labels, union_all
from haulbook.session import run_concurrently
from haulbook.sources.scratch import materialize_and_measure
from haulbook.sources.sinks import append_if_absent, append_rows, full_refresh
from haulbook.sources.warehouse import Transaction, Warehouse
from haulbook.tables import (
    COURIERS,
    DELIVERIES,
    LAYERS,
    RAW_COURIERS,
    RAW_DELIVERIES,
    RAW_RESTAURANTS,
    RESTAURANTS,
    Table,
)

log = logging.getLogger(__name__)

RENAMED_COURIERS = Table(
    "renamed_couriers",
    {
        "courier_id": "string",
        "name_count": "bigint",
        "first_id": "bigint",
        "last_id": "bigint",
    },
    layer="detail",
)
LOAD_VIOLATIONS = Table(
    "load_violations",
    {"rule_name": "string", "raw_table": "string", "id": "bigint"},
    layer="detail",
)


def build_detail(warehouse: Warehouse) -> None:
    """Rebuild the restaurant, courier and delivery tables from the raw layer in one transaction.

    Rejected raw rows go to each table's quarantine. A courier with multiple names keeps
    the latest and is reported in `RENAMED_COURIERS`.
    """
    with warehouse.transaction() as transaction:
        restaurants, couriers = validate_list_feeds(transaction)
        deliveries, _ = run_concurrently(
            warehouse.spark,
            [
                lambda: validate_deliveries_against_couriers(
                    transaction.read(RAW_DELIVERIES), latest_couriers(couriers)
                ),
                lambda: replace_dimension_tables(transaction, restaurants, couriers),
            ],
        )
        _replace_deliveries(transaction, deliveries)


def build_detail_strict(warehouse: Warehouse) -> DataFrame:
    """Like `build_detail`, but reject the load and leave the detail tables unchanged if any raw row is invalid.

    Each invalid row's raw id is written to `LOAD_VIOLATIONS` once per violated rule. Returns each
    `rule_name` with its number of `violations`, and whether the tables were `published`.
    """
    with warehouse.transaction() as transaction:
        restaurants, couriers = validate_list_feeds(transaction)
        deliveries = validate_deliveries_against_couriers(
            transaction.read(RAW_DELIVERIES), latest_couriers(couriers)
        )
        violations = transaction.replace(
            LOAD_VIOLATIONS, _find_violations(restaurants, couriers, deliveries)
        )
        should_publish = violations.isEmpty()
        if should_publish:
            replace_dimension_tables(transaction, restaurants, couriers)
            _replace_deliveries(transaction, deliveries)
        else:
            log.error(
                "the detail load was refused; see the table %s", LOAD_VIOLATIONS.name
            )
    rules = [
        "restaurant_json",
        "courier_json",
        "courier_key_null",
        "courier_key_repeated",
    ]
    rules += delivery_rule_violations(check_courier=True)
    return (
        violations.agg(
            *(F.count_if(F.col("rule_name") == rule).alias(rule) for rule in rules)
        )
        .unpivot([], rules, "rule_name", "violations")
        .withColumn("published", F.lit(should_publish))
    )


def append_detail(warehouse: Warehouse) -> None:
    """Append the raw data to the three detail tables, leaving existing rows unchanged.

    Couriers that already exist are rejected. Restaurant names and deliveries are not deduplicated against existing
    rows, so rerunning on the same raw data creates duplicates. Use `build_detail` for an idempotent load.
    """
    with warehouse.transaction() as transaction:
        transaction.create_missing(*LAYERS["raw"], *LAYERS["detail"])
        existing_couriers = build_courier_lookup(transaction.read(COURIERS))
        incoming_couriers = existing_couriers.flag_missing(
            validate_couriers(transaction.read(RAW_COURIERS)), "is_new"
        )
        reason = F.coalesce(
            "reason", F.when(~F.col("is_new"), "courier_already_stored")
        )
        couriers = materialize_validated(
            incoming_couriers.withColumn("reason", reason), RAW_COURIERS
        )
        append_rows(transaction, COURIERS, latest_couriers(couriers))
        deliveries = validate_deliveries_against_couriers(
            transaction.read(RAW_DELIVERIES), transaction.read(COURIERS)
        )
        run_concurrently(
            warehouse.spark,
            [
                lambda: append_rows(
                    transaction, DELIVERIES, _build_delivery_rows(deliveries)
                ),
                lambda: append_if_absent(
                    transaction, COURIERS.quarantine, select_rejected(couriers), ["id"]
                ),
                lambda: append_if_absent(
                    transaction,
                    DELIVERIES.quarantine,
                    select_rejected(deliveries),
                    ["id"],
                ),
                lambda: _append_restaurants(transaction),
            ],
        )


def rebuild_restaurants(warehouse: Warehouse) -> DataFrame:
    """Rebuild only the restaurant table, with one numbered row per distinct name, and return it."""
    with warehouse.transaction() as transaction:
        validated = materialize_validated(
            validate_restaurants(transaction.read(RAW_RESTAURANTS)), RAW_RESTAURANTS
        )
        replace_with_quarantine(
            transaction, RESTAURANTS, distinct_restaurants(validated), validated
        )
    return warehouse.read(RESTAURANTS)


def materialize_validated(validated: DataFrame, source: Table) -> DataFrame:
    """Materialize validated rows so their JSON is parsed only once for both the table and its quarantine."""
    is_rejected = F.col("reason").isNotNull()
    pruned = validated.withColumn(
        "workflow_value", F.when(is_rejected, F.col("workflow_value"))
    )
    materialized, metrics = materialize_and_measure(
        pruned, total=F.count("*"), refused=F.count_if(is_rejected)
    )
    log.info(
        "%s: %d of %d rows refused", source.name, metrics["refused"], metrics["total"]
    )
    return materialized


def validate_list_feeds(transaction: Transaction) -> list[DataFrame]:
    """Validate and materialize the raw restaurants and couriers, and return them in that order."""
    return run_concurrently(
        transaction.spark,
        [
            lambda: materialize_validated(
                validate_restaurants(transaction.read(RAW_RESTAURANTS)), RAW_RESTAURANTS
            ),
            lambda: materialize_validated(
                validate_couriers(transaction.read(RAW_COURIERS)), RAW_COURIERS
            ),
        ],
    )


def validate_deliveries_against_couriers(
    raw_deliveries: DataFrame, couriers: DataFrame
) -> DataFrame:
    """Validate raw deliveries against `couriers` (one row per courier) and materialize the result."""
    validated = validate_deliveries(
        raw_deliveries.select("id", "workflow_value"), build_courier_lookup(couriers)
    )
    # The detail schema includes `delivery_ts`, but this load leaves it null.
    return materialize_validated(
        validated.drop("delivery_ts", "bad_fields"), RAW_DELIVERIES
    )


def replace_dimension_tables(
    transaction: Transaction, restaurants: DataFrame, couriers: DataFrame
) -> None:
    """Overwrite the restaurant and courier tables from `validate_list_feeds` output, and report renamed couriers."""
    run_concurrently(
        transaction.spark,
        [
            lambda: replace_with_quarantine(
                transaction, RESTAURANTS, distinct_restaurants(restaurants), restaurants
            ),
            lambda: replace_with_quarantine(
                transaction, COURIERS, latest_couriers(couriers), couriers
            ),
            lambda: transaction.replace(
                RENAMED_COURIERS, _find_renamed_couriers(couriers)
            ),
        ],
    )


def replace_with_quarantine(
    transaction: Transaction, table: Table, df: DataFrame, validated: DataFrame
) -> None:
    """Overwrite `table` with `df`, derived from `validated`, and its quarantine with the rejected rows."""
    run_concurrently(
        transaction.spark,
        [
            lambda: full_refresh(transaction, table, df),
            lambda: transaction.replace(table.quarantine, select_rejected(validated)),
        ],
    )


def _append_restaurants(transaction: Transaction) -> None:
    validated = materialize_validated(
        validate_restaurants(transaction.read(RAW_RESTAURANTS)), RAW_RESTAURANTS
    )
    append_rows(transaction, RESTAURANTS, distinct_restaurants(validated))
    append_if_absent(
        transaction, RESTAURANTS.quarantine, select_rejected(validated), ["id"]
    )


def _replace_deliveries(transaction: Transaction, validated: DataFrame) -> None:
    replace_with_quarantine(
        transaction, DELIVERIES, _build_delivery_rows(validated), validated
    )


def _build_delivery_rows(validated: DataFrame) -> DataFrame:
    return conform_to_schema(distinct_deliveries(validated), DELIVERIES.columns)


def _find_renamed_couriers(couriers: DataFrame) -> DataFrame:
    return find_courier_key_conflicts(distinct_couriers(couriers)).filter(
        F.col("problem") == "repeated_key"
    )


def _find_violations(
    restaurants: DataFrame, couriers: DataFrame, deliveries: DataFrame
) -> DataFrame:
    renamed = Lookup.of(
        _find_renamed_couriers(couriers).select("courier_id"), "courier_id"
    ).join_to(couriers, "left_semi")
    violation_sources = [
        (RAW_RESTAURANTS, select_rejected(restaurants)),
        (RAW_COURIERS, select_rejected(couriers)),
        (RAW_COURIERS, renamed.withColumn("reason", F.lit("courier_key_repeated"))),
        (
            RAW_DELIVERIES,
            explode_labels(
                deliveries, "reason", delivery_rule_violations(check_courier=True)
            ),
        ),
    ]
    return union_all(
        df.select(
            F.col("reason").alias("rule_name"),
            F.lit(table.name).alias("raw_table"),
            "id",
        )
        for table, df in violation_sources
    )
