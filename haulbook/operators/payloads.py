"""Convert between raw JSON payloads and typed deliveries, couriers and restaurants.

A raw table has an `id` and the payload in `workflow_value`. Validation never drops a row: it adds a
`reason` that is null for accepted rows and names the first violated rule for rejected ones.
"""

from __future__ import annotations

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.functions.parsing import (
    unrounded_value,
    parse_decimal,
    parse_integer,
    parse_timestamp,
)
from haulbook.operators.joins import Lookup
from haulbook.operators.json_text import extract_fields, normalise_escapes
from haulbook.operators.rows import evaluate_once, first_matching_label, latest_per_key
from haulbook.tables import DELIVERIES, DELIVERY_RULES

DELIVERY_VALUES = [
    "order_id",
    "order_ts",
    "courier_id",
    "rate",
    "sum_delivery",
    "tip_sum",
]
# Two payloads are duplicates only if their amounts also match before rounding.
DELIVERY_IDENTITY = [*DELIVERY_VALUES, "unrounded_sum", "unrounded_tip"]
IDENTITY_COLUMNS = {
    name: DELIVERIES.columns.get(name, "string") for name in DELIVERY_IDENTITY
}
# The rule a delivery violates if its courier is not listed. Unlike the other rules, it can pass on a later run.
UNKNOWN_COURIER = "courier_exists"


def parse_deliveries(raw: DataFrame) -> DataFrame:
    """Add typed delivery columns to each raw row. Malformed values become null.

    `bad_fields` lists the malformed fields, or is `["payload"]` if the text is not a JSON object. A row is
    `readable` if that list is empty. `delivery_ts` does not affect pay and never makes a row unreadable.
    `unrounded_sum` and `unrounded_tip` are set only where the payload had a fraction of a cent.
    """
    fields = F.col("fields")
    (amount, unrounded_sum), (tip, unrounded_tip) = _parse_money_field(
        "sum", "sum_delivery"
    ), _parse_money_field("tip_sum", "tip_sum")
    parsed = evaluate_once(
        extract_fields(
            raw,
            "workflow_value",
            ["order_id", "order_ts", "courier_id", "delivery_ts"],
            ["rate", "sum", "tip_sum"],
        ),
        order_ts=parse_timestamp(fields["order_ts"]),
        rate=parse_integer(fields["rate"]),
        sum_delivery=amount,
        tip_sum=tip,
    )
    field_to_column = {
        "order_ts": "order_ts",
        "rate": "rate",
        "sum": "sum_delivery",
        "tip_sum": "tip_sum",
    }
    parse_errors = {"payload": fields.isNull()} | {
        key: fields[key].isNotNull() & F.col(column).isNull()
        for key, column in field_to_column.items()
    }
    return parsed.withColumns(
        {
            "order_id": fields["order_id"],
            "courier_id": fields["courier_id"],
            "delivery_ts": parse_timestamp(fields["delivery_ts"]),
            "unrounded_sum": unrounded_sum,
            "unrounded_tip": unrounded_tip,
            "bad_fields": F.array_compact(
                F.array(
                    *(
                        F.when(is_malformed, key)
                        for key, is_malformed in parse_errors.items()
                    )
                )
            ),
            "readable": ~reduce(or_, parse_errors.values()),
        }
    ).drop("fields")


def parse_readable_deliveries(raw: DataFrame) -> DataFrame:
    return parse_deliveries(raw).filter("readable")


def build_courier_lookup(couriers: DataFrame) -> Lookup:
    """Build the lookup for `validate_deliveries` from a table with one row per `courier_id`."""
    return Lookup.of(couriers.select("courier_id"), "courier_id")


def build_courier_lookup_from_raw(raw_couriers: DataFrame) -> Lookup:
    """Build a courier lookup from the distinct ids in raw courier payloads."""
    return build_courier_lookup(
        filter_accepted(validate_couriers(raw_couriers)).select("courier_id").distinct()
    )


def delivery_rule_violations(check_courier: bool) -> dict[str, Column]:
    """Map each rule name to its violation condition on `validate_deliveries` rows, in order of precedence."""
    readable = F.col("readable")
    violations = {"delivery_unreadable": ~readable} | {
        rule.name: readable & rule.broken() for rule in DELIVERY_RULES
    }
    if check_courier:
        violations[UNKNOWN_COURIER] = readable & F.col("courier_unknown")
    return violations


def validate_deliveries(raw: DataFrame, couriers: Lookup | None = None) -> DataFrame:
    """Parse deliveries and validate their values. Given a courier lookup, also check that the courier exists."""
    parsed = parse_deliveries(raw)
    if couriers is not None:
        parsed = couriers.flag_missing(parsed, "courier_unknown")
    return parsed.withColumn(
        "reason",
        first_matching_label(
            delivery_rule_violations(check_courier=couriers is not None)
        ),
    )


def parse_valid_deliveries(raw: DataFrame) -> DataFrame:
    """Return readable deliveries that pass the amount, tip and rating rules. Couriers are not checked."""
    return filter_accepted(validate_deliveries(raw))


def distinct_deliveries(validated: DataFrame) -> DataFrame:
    """Deduplicate accepted deliveries. An order re-sent with different values is kept as a separate row."""
    return filter_accepted(validated).select(*DELIVERY_IDENTITY).distinct()


def latest_per_order(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Return the `id` and the given columns of each order's latest version."""
    return latest_per_key(deliveries.select("order_id", "id", *columns), "order_id")


def parse_list_entries(raw: DataFrame, id_column: str, name_column: str) -> DataFrame:
    """Extract `_id` and `name` from list feed payloads into the given columns, and add an `is_object` flag."""
    fields = F.col("fields")
    return (
        extract_fields(raw, "workflow_value", ["_id", "name"])
        .withColumns(
            {
                id_column: fields["_id"],
                name_column: fields["name"],
                "is_object": fields.isNotNull(),
            }
        )
        .drop("fields")
    )


def validate_couriers(raw: DataFrame) -> DataFrame:
    """Add `courier_id` and `couriers_name`, rejecting payloads that are not JSON objects or have no id."""
    parsed = parse_list_entries(raw, "courier_id", "couriers_name")
    violations = {
        "courier_json": ~F.col("is_object"),
        "courier_key_null": F.isnull("courier_id"),
    }
    return parsed.withColumn("reason", first_matching_label(violations))


def validate_restaurants(raw: DataFrame) -> DataFrame:
    """Add `restaurant_id` and `rest_name`, rejecting payloads that are not JSON objects."""
    parsed = parse_list_entries(raw, "restaurant_id", "rest_name")
    return parsed.withColumn("reason", F.when(~F.col("is_object"), "restaurant_json"))


def distinct_couriers(validated: DataFrame) -> DataFrame:
    """Return distinct id and name pairs, each with the count and id range of its raw rows.

    A renamed courier produces several pairs. Pairs with a null id are kept.
    """
    return (
        validated.filter("is_object")
        .groupBy("courier_id", "couriers_name")
        .agg(
            F.count("*").alias("payload_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )


def latest_couriers(validated: DataFrame) -> DataFrame:
    """Return one row per accepted courier id, with the name from its latest payload."""
    return latest_per_key(
        filter_accepted(validated).select("courier_id", "couriers_name", "id"),
        "courier_id",
    ).drop("id")


def distinct_restaurants(validated: DataFrame) -> DataFrame:
    """Return distinct restaurant names. Missing names collapse into a single null row."""
    return filter_accepted(validated).select("rest_name").distinct()


def filter_accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNull())


def select_rejected(validated: DataFrame) -> DataFrame:
    """Return the rejected rows in the quarantine table schema."""
    return validated.filter(F.col("reason").isNotNull()).select(
        "id", "reason", "workflow_value"
    )


def to_payload(deliveries: DataFrame) -> DataFrame:
    """Serialise typed deliveries as `id` and a compact JSON `payload` that `parse_deliveries` can parse."""
    record = F.struct(
        "order_id",
        F.substring_index(F.col("order_ts").cast("string"), ".", 1).alias("order_ts"),
        "courier_id",
        "rate",
        F.col("sum_delivery").alias("sum"),
        "tip_sum",
    )
    payloads = deliveries.select(
        "id", F.to_json(record, {"ignoreNullFields": "false"}).alias("payload")
    )
    return payloads.withColumn("payload", normalise_escapes(F.col("payload")))


@cache
def _parse_money_field(key: str, column: str) -> tuple[Column, Column]:
    """Return a field's rounded and unrounded value expressions, cached because both are slow to build.

    The unrounded expression expects the rounded value to be in `column` already.
    """
    text = F.col("fields")[key]
    return parse_decimal(text), unrounded_value(text, F.col(column))
