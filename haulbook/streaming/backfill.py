"""Replay historical data through a streaming job in batches to test it on real data and volumes."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulbook.functions.periods import second_index
from haulbook.sources.inputs import scan_table
from haulbook.sources.scratch import new_path, temporary_folder
from haulbook.sources.warehouse import Warehouse
from haulbook.streaming.landing import StreamSink, read_parquet_stream
from haulbook.tables import TIME, Table


def backfill(
    warehouse: Warehouse,
    job: Callable[..., StreamingQuery],
    input_folder: str,
    order_columns: Mapping[Table, str],
    num_batches: int = 3,
) -> None:
    """Run `job(*streams, sink)` over stored tables, each batched in order of its column in `order_columns`.

    Each batch is moved into the landing folders, and the job processes it and stops. The job then
    restarts from its checkpoint for the next batch. Every row is delivered exactly once.
    """
    spark = warehouse.spark
    with temporary_folder(spark) as folder:
        landing_paths = {
            table: folder.make_folder(f"landing/{table.name}")
            for table in order_columns
        }
        for table, column in order_columns.items():
            batched_df = _with_batch_number(
                scan_table(spark, input_folder, table), column, num_batches
            )
            batched_df.write.partitionBy("instalment").parquet(
                f"{folder.path}/waiting/{table.name}"
            )
        sink = StreamSink(warehouse, new_path(spark, "backfill-progress"))
        for batch_number in range(num_batches):
            for table in order_columns:
                staging_path = f"waiting/{table.name}/instalment={batch_number}"
                if folder.exists(staging_path):
                    folder.rename(staging_path, f"landing/{table.name}/{batch_number}")
            job(
                *(
                    read_parquet_stream(spark, path, table)
                    for table, path in landing_paths.items()
                ),
                sink,
            ).awaitTermination()


def _with_batch_number(df: DataFrame, column: str, num_batches: int) -> DataFrame:
    """Assign batch numbers by approximate quantiles of a numeric or timestamp column. Nulls go in the first batch."""
    position = (
        second_index(F.col(column))
        if dict(df.dtypes)[column] == TIME
        else F.col(column)
    )
    probabilities = [i / num_batches for i in range(1, num_batches)]
    bounds = df.select(position.alias("position")).approxQuantile(
        "position", probabilities, 0.01
    )
    return df.withColumn(
        "instalment",
        sum((F.when(position > bound, 1).otherwise(0) for bound in bounds), F.lit(0)),
    )
