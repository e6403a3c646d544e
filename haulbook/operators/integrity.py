"""Table-level constraint checks. Each returns its violations, so an empty result means the check passed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.operators.joins import Lookup
from haulbook.operators.rows import explode_labels, first_matching_label, union_all
from haulbook.tables import DELIVERY_RULES, MONEY, Rule


def check_primary_key(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Return null or duplicate key values with their `problem`, `row_count` and any additional aggregates."""
    violation_type = first_matching_label(
        {"null_key": F.col(key).isNull(), "repeated_key": F.count("*") > 1}
    )
    return (
        df.groupBy(key)
        .agg(
            violation_type.alias("problem"),
            F.count("*").alias("row_count"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .filter(F.col("problem").isNotNull())
    )


def find_courier_key_conflicts(couriers: DataFrame) -> DataFrame:
    """Return the IDs from `distinct_couriers` that are null or map to more than one name."""
    return check_primary_key(
        couriers,
        "courier_id",
        payload_count=F.sum("payload_count"),
        first_id=F.min("first_id"),
        last_id=F.max("last_id"),
    ).withColumnRenamed("row_count", "name_count")


def check_unique(
    existing_df: DataFrame, incoming_df: DataFrame, column: str
) -> DataFrame:
    """Return values that would be duplicates after appending `incoming_df` to `existing_df`. Nulls are ignored."""
    is_stored = F.col("is_stored")
    combined_df = union_all(
        df.select(column, F.lit(flag).alias("is_stored"))
        for df, flag in ((existing_df, True), (incoming_df, False))
    )
    return (
        combined_df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(
            F.count_if(is_stored).alias("stored_count"),
            F.count_if(~is_stored).alias("incoming_count"),
        )
        .filter(F.col("stored_count") + F.col("incoming_count") > 1)
    )


def check_foreign_key(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return child rows whose non-null key is missing from the parent. `child_df` must have an `id` column."""
    parent_keys = Lookup.of(parent_df.select(key).distinct(), key)
    return (
        parent_keys.flag_missing(child_df, "_orphan").filter("_orphan").drop("_orphan")
    )


def check_value_rules(
    df: DataFrame, rules: Sequence[Rule] = DELIVERY_RULES
) -> DataFrame:
    """Return one row per rule violation, with its `rule_name` and `bad_value`. All rules are checked in one scan."""
    # This predicate is pushed down to the file scan, which uses min/max statistics to skip blocks with no violations.
    invalid_df = df.filter(
        reduce(or_, (~rule.holds(F.col(rule.column)) for rule in rules))
    )
    violations = explode_labels(
        invalid_df, "rule_name", {rule.name: rule.broken() for rule in rules}
    )
    bad_values = (
        F.when(F.col("rule_name") == rule.name, F.col(rule.column).cast(MONEY))
        for rule in rules
    )
    return violations.withColumn("bad_value", F.coalesce(*bad_values))
