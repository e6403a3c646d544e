"""Shared Spark helpers for the corpus operators: document keys, step materialization and span arrays.

Tables that grow with the corpus are materialized before they are joined, so broadcast decisions use their actual
size. When a table is too large to broadcast, adaptive query execution can split skewed partitions across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulbook.functions.expressions import let
from haulbook.llm.words import iter_batch_slices
from haulbook.sources.parquet import repartition_if_small
from haulbook.sources.scratch import materialize_result

KEY = ["id", "variant"]
_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Corpus:
    """Documents with standard column names. Input columns are renamed by position to avoid name collisions.

    A document is identified by its `KEY`: its integer id and a hash of its text. Rows with the same id and text
    are the same document, while rows that share only an id are distinct. Null ids sort last.
    """

    rows: DataFrame
    names: Sequence[str]

    @classmethod
    def of(cls, docs: DataFrame, id_column: str, text_column: str) -> Corpus:
        aliased = cls(
            docs.toDF(*(f"_{index}" for index in range(len(docs.columns)))),
            docs.columns,
        )
        doc_id = aliased.column(id_column).cast("long")
        text = aliased.column(text_column).cast("string")
        internal_columns = {
            "doc_id": doc_id,
            "id": F.coalesce(doc_id, F.lit(_MAX_ID)),
            "variant": F.xxhash64(text),
            "text": text,
        }
        return cls(aliased.rows.withColumns(internal_columns), docs.columns)

    def column(self, name: str) -> Column:
        """Look up an input column by its original name, ignoring case."""
        return F.col(
            f"_{[input_name.lower() for input_name in self.names].index(name.lower())}"
        )

    def restore(
        self, df: DataFrame, results: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Select the input columns under their original names and add `results`, replacing same-named columns."""
        result_columns = {
            name.lower(): value.alias(name) for name, value in (results or {}).items()
        }
        restored_columns = [
            result_columns.pop(name.lower(), F.col(f"_{index}").alias(name))
            for index, name in enumerate(self.names)
        ]
        return df.select(*restored_columns, *result_columns.values())


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from a directory. Small tables are repartitioned because text processing is expensive."""
    path = f"{input_dir}/{name}.parquet"
    return repartition_if_small(spark.read.parquet(path), [path])


def sanitize_utf8(text: Column | str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with the Unicode replacement character."""
    return F.make_valid_utf8(
        (F.col(text) if isinstance(text, str) else text).cast("string")
    )


def run_steps(spark: SparkSession, steps: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `steps` and clean up their intermediate tables and shuffle files."""
    with _temporary_conf(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        return materialize_result(spark, steps)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence[pa.Array | np.ndarray | list]],
    schema: str,
) -> DataFrame:
    """Apply `func` to small Arrow batches with a `text` column. It must return the columns of `schema`, in order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                yield pa.record_batch(
                    list(func(batch[batch_slice])), schema=arrow_schema
                )

    return df.mapInArrow(process_batches, schema)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the zero-based, half-open range `[start, end)`."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""

    def merge(spans: Column) -> Column:
        starts = F.filter(
            spans,
            lambda current, i: (i == 0)
            | (current["start"] > F.get(spans, i - 1)["end"]),
        )
        ends = F.filter(
            spans,
            lambda current, i: (i == F.size(spans) - 1)
            | (current["end"] < F.get(spans, i + 1)["start"]),
        )
        return F.zip_with(starts["start"], ends["end"], span)

    return let(spans, merge)


def empty_spans() -> Column:
    return F.array().cast("array<struct<start: int, end: int>>")


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
