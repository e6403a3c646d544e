"""Data quality checks for issues that row-level constraints cannot catch: volume gaps and duplicate entities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.functions.money import int_div
from haulbook.operators.joins import Lookup
from haulbook.operators.payloads import parse_list_entries
from haulbook.operators.rows import latest_per_key, filter_not_null
from haulbook.sources.scratch import materialize

# Ignores case and Unicode normalization form, but is accent-sensitive.
_CASE_INSENSITIVE_COLLATION = "UNICODE_CI"


def volume_gaps(
    df: DataFrame, time_column: str, weeks: int = 4, fewest_usual: int = 20
) -> DataFrame:
    """Return days up to the last observed date with a row count below half the baseline, including empty days.

    The baseline (`usual_count`) is the lower median of the previous `weeks` non-gap days on the same weekday, so
    an outage is reported for its full duration. Days with a baseline below `fewest_usual` are flagged
    `low_confidence`, since the drop could be noise. A full calendar year without rows splits the data into
    separate series, so that a sentinel date such as 9999-12-31 does not cause future dates to be reported as gaps.
    """
    day, range_end = F.col("day"), F.col("until")
    daily_counts = materialize(
        filter_not_null(df, time_column)
        .groupBy(F.to_date(time_column).alias("date"))
        .count()
    )
    weekday_window = Window.partitionBy("last_day", "weekday").orderBy(day)
    next_baseline = _lower_median(F.col("recent"))
    has_rows = F.col("number") == day
    return (
        daily_counts.select(
            F.unix_date("date").alias("day"),
            "count",
            _last_observed_day(daily_counts).alias("last_day"),
        )
        .groupBy("last_day", F.pmod(day, F.lit(7)).alias("weekday"))
        # Each baseline depends on earlier ones, so fold each weekday's counts in date order (at most 53 per year).
        .agg(
            _with_baselines(
                F.sort_array(F.collect_list(F.struct(day, "count"))), weeks
            ).alias("days")
        )
        .select("last_day", "weekday", F.inline("days"))
        .withColumn(
            "until", F.coalesce(F.lead(day).over(weekday_window) - 1, "last_day")
        )
        .withColumn(
            "number",
            F.explode(
                F.sequence(
                    day, F.when(next_baseline > 0, range_end).otherwise(day), F.lit(7)
                )
            ),
        )
        .select(
            F.date_from_unix_date("number").alias("order_day"),
            F.when(has_rows, F.col("count")).otherwise(0).alias("row_count"),
            F.when(has_rows, F.col("usual"))
            .otherwise(next_baseline)
            .alias("usual_count"),
        )
        .filter(2 * F.col("row_count") < F.col("usual_count"))
        .withColumn("low_confidence", F.col("usual_count") < fewest_usual)
    )


def lookalike_names(raw_list: DataFrame) -> DataFrame:
    """Return entries in a raw courier or restaurant list whose latest name is shared with another id.

    Matching normalizes whitespace and ignores case and Unicode normalization form. Blank names are excluded. Each
    entry gets its group's lowest id as `group_id`, plus `id_count` and `spelling_count`. A courier with two
    ids has two ratings, and a restaurant with two spellings has two rows in the restaurant table.
    """
    entries = parse_list_entries(raw_list, "record_id", "record_name").select(
        "id", "record_id", "record_name"
    )
    normalized_name = F.collate(
        F.trim(F.regexp_replace("record_name", r"[\s\p{Z}]+", " ")),
        _CASE_INSENSITIVE_COLLATION,
    )
    normalized_entries = materialize(
        latest_per_key(entries, "record_id")
        .withColumn("loose_name", normalized_name)
        .filter(F.length("loose_name") > 0)
    )
    name_groups = normalized_entries.groupBy("loose_name").agg(
        F.min("record_id").alias("group_id"),
        F.count("*").alias("id_count"),
        F.count_distinct("record_name").alias("spelling_count"),
    )
    return (
        Lookup.of(name_groups.filter(F.col("id_count") > 1), "loose_name")
        .join_to(normalized_entries, "inner")
        .select("record_id", "record_name", "group_id", "id_count", "spelling_count")
    )


def _last_observed_day(daily_counts: DataFrame) -> Column:
    """Map each `date` to the last epoch day with data in its run of consecutive years."""
    last_day_by_year = {}
    for year, last_day in sorted(
        daily_counts.groupBy(F.year("date")).agg(F.max(F.unix_date("date"))).collect(),
        reverse=True,
    ):
        last_day_by_year[year] = last_day_by_year.get(year + 1, last_day)
    return F.map_from_arrays(
        F.lit([*last_day_by_year]), F.lit([*last_day_by_year.values()])
    ).cast("map<int, int>")[F.year("date")]


def _with_baselines(observations: Column, weeks: int) -> Column:
    """Add the baseline (`usual`) and updated count history (`recent`) to each observation of a single weekday."""
    zero = F.lit(0).cast("bigint")
    zeros = F.array_repeat(zero, weeks)

    def build_entry(
        day: Column, count: Column, baseline: Column, history: Column
    ) -> Column:
        return F.struct(
            day.alias("day"),
            count.alias("count"),
            baseline.alias("usual"),
            history.alias("recent"),
        )

    def add_observation(acc: Column, observation: Column) -> Column:
        previous = F.element_at(acc, -1)
        count = observation["count"]
        # Empty days between observations are gaps and are excluded from the history, unless the baseline is zero.
        empty_days = F.least(
            int_div(observation["day"] - previous["day"], 7) - 1, F.lit(weeks)
        ).cast("int")
        zero_filled_history = F.slice(
            F.concat(previous["recent"], zeros), empty_days + 1, weeks
        )
        history = F.when(
            _lower_median(previous["recent"]) > 0, previous["recent"]
        ).otherwise(zero_filled_history)
        updated_history = F.when(2 * count < _lower_median(history), history).otherwise(
            F.slice(F.array_append(history, count), 2, weeks)
        )
        return F.array_append(
            acc,
            build_entry(
                observation["day"], count, _lower_median(history), updated_history
            ),
        )

    initial_value = F.array(build_entry(F.lit(None).cast("int"), zero, zero, zeros))
    return F.aggregate(
        observations,
        initial_value,
        add_observation,
        lambda acc: F.slice(acc, 2, F.size(acc)),
    )


def _lower_median(counts: Column) -> Column:
    return F.sort_array(counts)[int_div(F.size(counts) - 1, 2)]
