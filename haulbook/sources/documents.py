"""Read and write the order store's export format: a folder of JSON Lines files."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulbook.operators.json_text import parse_object
from haulbook.sources.scratch import materialize_and_measure
from haulbook.tables import ORDERS

log = logging.getLogger(__name__)

# Maps column names to the document store's field names where they differ.
_DOCUMENT_KEYS = {"order_id": "_id", "order_date": "date"}
_MICROSECOND_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
# Extended JSON wraps ids, decimals and UTC timestamps in an object, such as {"$date": "2024-02-01T10:00:00Z"}.
_EXTENDED_JSON_PATTERN = (
    r'\{\s*+"\$(?:oid|numberDecimal|date)"\s*+:\s*+"([^"\\Z]*+)Z?"\s*+\}'
)
# Spark strips commas from quoted decimals, so it would parse "1,5" as 15.
_MONEY_WITH_COMMA_PATTERN = r'"(?:price|order_cost)"\s*+:\s*+"[^",]*+,'


@dataclass(frozen=True)
class DocumentScan:
    """A parsed export: the valid `orders`, and the `malformed` records with their source `file` and raw `line`."""

    orders: DataFrame
    malformed: DataFrame


def export_documents(orders: DataFrame, folder: str) -> None:
    """Write orders to a new folder in the format that `scan_documents` reads."""
    orders.withColumnsRenamed(_DOCUMENT_KEYS).write.option(
        "timestampNTZFormat", _MICROSECOND_TIME
    ).json(folder)


def scan_documents(spark: SparkSession, folder: str) -> DocumentScan:
    """Read an export with the declared order schema, parsing it once.

    A line is malformed unless it is blank or exactly one document that matches the schema and has an `_id`.
    Ids, amounts and timestamps may use relaxed Extended JSON; such timestamps are kept as UTC wall-clock time.
    Spark's JSON file reader is not used, because it ignores anything after the first value on a line.
    """
    schema = ", ".join(
        f"{_DOCUMENT_KEYS.get(name, name)} {dtype}"
        for name, dtype in ORDERS.columns.items()
    )
    line, document = F.col("value"), F.col("document")
    plain_json = F.when(
        line.contains('"$'), F.regexp_replace(line, _EXTENDED_JSON_PATTERN, '"$1"')
    ).otherwise(line)
    lines_df = (
        spark.read.text(folder)
        .filter(line.rlike(r"\S"))
        .withColumns({"file": F.col("_metadata.file_path"), "plain": plain_json})
    )
    is_malformed = document["_id"].isNull() | F.col("plain").rlike(
        _MONEY_WITH_COMMA_PATTERN
    )
    parsed_df, metrics = materialize_and_measure(
        parse_object(lines_df, "plain", StructType.fromDDL(schema), "document").select(
            *(
                document[_DOCUMENT_KEYS.get(name, name)].alias(name)
                for name in ORDERS.columns
            ),
            "file",
            F.when(is_malformed, line).alias("line"),
        ),
        malformed=F.count("line"),
    )
    if metrics["malformed"]:
        log.warning(
            "%d malformed lines in %s were set aside", metrics["malformed"], folder
        )
    return DocumentScan(
        orders=parsed_df.filter(F.isnull("line")).select(*ORDERS.columns),
        malformed=parsed_df.filter(F.isnotnull("line")).select("file", "line"),
    )
