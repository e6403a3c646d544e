"""Shared streaming I/O: a landing folder source and an exactly-once warehouse sink.

No stream uses a watermark. Settlements must include every row, however late it arrives, so state cannot expire.
Unbounded state is therefore kept in warehouse tables rather than in the executors' state stores.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from haulbook.sources.warehouse import Transaction, Warehouse
from haulbook.tables import Table


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    table: Table,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)


@dataclass(frozen=True)
class StreamSink:
    """The target warehouse and checkpoint location for a stream.

    With a trigger interval such as `every="30 minutes"` the stream keeps running. Without one it processes all
    available data and stops, and the next run resumes from the `checkpoint` folder.
    """

    warehouse: Warehouse
    checkpoint: str
    every: str | None = None

    def start(
        self,
        tables: Sequence[Table],
        stream_df: DataFrame,
        process_batch: Callable[[Transaction, DataFrame], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Run `process_batch` on each micro-batch in its own transaction, exactly once across restarts.

        Missing `tables` are created. The stream's progress marker is keyed by the first table's name.
        """
        table_name = tables[0].name
        if not all(map(self.warehouse.snapshot().has, tables)):
            with self.warehouse.transaction() as setup:
                setup.create_missing(*tables)

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._claim(table_name)
            if not self.warehouse.apply_once(
                table_name,
                batch_id,
                lambda transaction: process_batch(transaction, batch_df),
            ):
                # Force evaluation, because Spark saves a batch's state only when the batch is computed.
                batch_df.write.format("noop").mode("append").save()

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(commit_batch)
            .start()
        )

    def _claim(self, table_name: str) -> None:
        """Bind a table to the running query's checkpoint, since batch ids are not comparable across checkpoints."""
        query_id = self.warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        markers = self.warehouse.snapshot().marks
        owner_key = f"{table_name} stream"
        if markers.get(owner_key) == query_id:
            return
        if table_name in markers:
            raise RuntimeError(
                f"{table_name} was filled under another checkpoint than {self.checkpoint}"
            )
        with self.warehouse.transaction() as transaction:
            transaction.marks[owner_key] = query_id
