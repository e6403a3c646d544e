"""Read input folders, which contain either one `<table name>.parquet` file or folder per table, or a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulbook.sources.files import Folder
from haulbook.sources.parquet import read_parquet
from haulbook.sources.warehouse import Warehouse
from haulbook.tables import Table


def input_paths(spark: SparkSession, folder: str, table: Table) -> list[str]:
    """Return a table's paths in an input folder. Raises `MissingTable` if the table is not found."""
    name = f"{table.name}.parquet"
    if Folder(spark, folder).exists(name):
        return [f"{folder}/{name}"]
    return Warehouse(spark, folder).snapshot().paths(table)


def scan_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read an unpartitioned table from an input folder using its declared schema."""
    return read_parquet(spark, table, input_paths(spark, folder, table))
