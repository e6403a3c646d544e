"""Read Parquet with a declared schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from haulbook.operators.rows import conform_to_schema
from haulbook.sources.files import Folder
from haulbook.tables import Table

# Spark's minimum split size, which is also its estimated cost of opening a file.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_parquet(
    spark: SparkSession, table: Table, paths: Sequence[str], **options: str
) -> DataFrame:
    """Read the given files or folders with the table's schema. Returns an empty DataFrame if `paths` is empty.

    A few compressed megabytes of JSON take seconds to parse, so a table with `holds_json` set is repartitioned
    if it is too small to use all cores. Larger inputs keep their partitioning.
    """
    if not paths:
        # The optimizer recognizes this as an empty relation and eliminates joins against it.
        return conform_to_schema(spark.range(1).select(), table.columns).limit(0)
    df = (
        spark.read.schema(table.ddl)
        .options(**options)
        .parquet(*paths)
        .select(*table.columns)
    )
    return repartition_if_small(df, paths) if table.holds_json else df


def repartition_if_small(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Repartition to the default parallelism if the source files produce fewer input splits than that."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if _has_min_splits(df.sparkSession, paths, parallelism)
        else df.repartition(parallelism)
    )


def _has_min_splits(spark: SparkSession, paths: Sequence[str], min_splits: int) -> bool:
    """Return whether the files produce at least `min_splits` input splits. Listing stops as soon as they do."""
    num_splits = 0
    for path in paths:
        for size in Folder(spark, path).file_sizes():
            num_splits += size // _MIN_SPLIT_BYTES + 1
            if num_splits >= min_splits:
                return True
    return False
