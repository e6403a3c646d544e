"""Point-in-time replay of the paginated service from its record history, without network calls."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.functions.money import int_div
from haulbook.functions.periods import wall_clock
from haulbook.operators.json_text import extract_fields
from haulbook.operators.ordering import with_row_offset
from haulbook.operators.rows import filter_time_range, union_all
from haulbook.sources.scratch import materialize
from haulbook.sources.service import FeedRequest


@dataclass(frozen=True)
class RecordedService:
    """A `Service` that serves the record versions in a `SERVICE_RECORDS` table that were active as of `at`.

    Only JSON objects are served. Lists are sorted by record id with nulls last, and deliveries by date.
    Ties are broken by row id.
    """

    records: DataFrame
    at: datetime

    def __call__(self, request: FeedRequest) -> DataFrame:
        as_of = wall_clock(self.at)
        page_size = request.page_size
        active_df = self.records.filter(
            (F.col("feed") == request.resource)
            & (F.col("listed_from") <= as_of)
            & (F.isnull("listed_to") | (F.col("listed_to") > as_of))
        )
        if request.window:
            active_df = filter_time_range(
                active_df,
                "record_date",
                *map(wall_clock, request.window),
                closed="both",
            )
        sort_column = "record_date" if request.window else "record_id"
        valid_df = extract_fields(active_df, "payload", ["_id"]).filter(
            F.isnotnull("fields")
        )
        # A sentinel row with no payload sorts last, so the feed always ends with a partial or empty page.
        sentinel_df = self.records.sparkSession.range(0, 1, numPartitions=1).select()
        feed_df = materialize(
            union_all([valid_df.select(sort_column, "id", "payload"), sentinel_df])
        )
        page_entries = F.sort_array(F.collect_list(F.struct("row_offset", "payload")))
        return (
            with_row_offset(
                feed_df, [F.asc_nulls_last(sort_column), F.asc_nulls_last("id")]
            )
            .groupBy(
                (int_div(F.col("row_offset"), page_size) * page_size).alias(
                    "page_offset"
                )
            )
            .agg(
                F.concat(
                    F.lit("["), F.array_join(page_entries["payload"], ","), F.lit("]")
                ).alias("reply")
            )
        )
