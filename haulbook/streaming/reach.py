"""Prune stored rows to those a batch can affect, so that one late row does not trigger a full history scan."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from haulbook.functions.expressions import any_of
from haulbook.functions.periods import interval_literal, month_start
from haulbook.operators.joins import Lookup
from haulbook.session import run_concurrently
from haulbook.tables import TIME


@dataclass(frozen=True)
class BatchBounds:
    """A batch's keys and, for each month in the batch, the time range its rows can affect.

    Each range holds `low` and `high` timestamps and the start dates of the `months` it spans, all as strings.
    """

    keys: Lookup
    ranges: list[Row]

    @classmethod
    def of(
        cls,
        batch_df: DataFrame,
        key: str,
        start_col: str,
        end_col: str,
        margin: timedelta,
    ) -> BatchBounds:
        """Compute the bounds of rows spanning `start_col` to `end_col`, extended by `margin` on both sides."""
        low = F.min(start_col) - interval_literal(margin)
        high = F.max(end_col) + interval_literal(margin)
        months = F.sequence(
            month_start(low), month_start(high), F.expr("INTERVAL 1 MONTH")
        ).cast("array<string>")
        ranges_df = batch_df.groupBy(month_start(start_col)).agg(
            low.cast("string").alias("low"),
            high.cast("string").alias("high"),
            months.alias("months"),
        )
        tasks = [
            lambda: Lookup.of(batch_df.select(key).distinct(), key),
            ranges_df.select("low", "high", "months").collect,
        ]
        return cls(*run_concurrently(batch_df.sparkSession, tasks))

    @property
    def months(self) -> set[str]:
        return {month for time_range in self.ranges for month in time_range.months}

    def touches_months(self, start_col: str, end_col: str) -> Column:
        """Build a month overlap predicate on two date columns. Unlike timestamps, dates allow file skipping."""
        return any_of(
            [
                _overlaps(
                    start_col,
                    end_col,
                    time_range.months[0],
                    time_range.months[-1],
                    "date",
                )
                for time_range in self.ranges
            ]
        )

    def within(self, df: DataFrame, start_col: str, end_col: str) -> DataFrame:
        """Filter to rows that match one of the batch's keys and overlap one of its time ranges."""
        in_range = any_of(
            [
                _overlaps(start_col, end_col, time_range.low, time_range.high, TIME)
                for time_range in self.ranges
            ]
        )
        return self.keys.filter(df.filter(in_range))


def _overlaps(
    start_col: str, end_col: str, low: str, high: str, data_type: str
) -> Column:
    return (F.col(end_col) >= F.lit(low).cast(data_type)) & (
        F.col(start_col) <= F.lit(high).cast(data_type)
    )
