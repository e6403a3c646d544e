"""Courier settlement on Spark. Run one command per scheduler task; no command reads the system clock."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from haulbook.operators.paging import DEFAULT_PAGING, Paging
from haulbook.plans import (
    catch_up,
    corrections,
    detail,
    end_to_end,
    ingest,
    ledger,
    maintenance,
    polling,
)
from haulbook.queries.catalog import QUERIES
from haulbook.session import get_spark
from haulbook.sources.inputs import scan_table
from haulbook.sources.service import HttpClient, LiveService
from haulbook.sources.sinks import ConstraintViolation
from haulbook.sources.warehouse import MissingTable, Warehouse
from haulbook.streaming.catalog import STREAMS
from haulbook.streaming.corrections import release_held_deliveries
from haulbook.streaming.landing import StreamSink, read_parquet_stream
from haulbook.tables import (
    COURIER_PAGES,
    DELIVERIES,
    FEEDS,
    LAYERS,
    ORDERS,
    WAREHOUSE_TABLES,
    Table,
)
from haulbook.tariff import STANDARD_TARIFF, Tariff

log = logging.getLogger(__name__)

Command = Callable[[Warehouse, Namespace], None]


class LoadRefused(Exception):
    """Raised when an all-or-nothing load finds invalid rows."""


def _tariff_file(path: str) -> Tariff:
    try:
        return Tariff.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise ArgumentTypeError(f"{path}: {error}") from error


_LAYER_TABLES = {table.name: table for table in WAREHOUSE_TABLES}
# Parsers for query parameters, keyed by the type of the parameter's default value.
_PARAMETER_TYPES = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    Tariff: _tariff_file,
}
_OPTIONS = {
    "job": {"choices": STREAMS},
    "table": {"help": "the name of a published table"},
    "statement": {"help": "a query that names published tables"},
    "layer_table": {"choices": _LAYER_TABLES},
    "layers": {"nargs": "+", "choices": LAYERS},
    "--warehouse": {"required": True, "help": "the warehouse's root folder"},
    "--input": {"help": "a folder of <table name>.parquet (default: the warehouse)"},
    "--output": {
        "help": "write all rows to this new folder instead of printing the first"
    },
    "--format": {
        "choices": ["parquet", "csv", "json"],
        "default": "parquet",
        "help": "the format of --output",
    },
    "--export": {
        "required": True,
        "help": "a folder of files with one JSON document per line",
    },
    "--url": {"required": True, "help": "the service's base address"},
    "--headers-file": {
        "type": Path,
        "help": "a local JSON object of request headers, such as an API key",
    },
    "--fetch-id": {
        "type": int,
        "required": True,
        "help": "higher than that of any earlier fetch",
    },
    "--started-at": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "the month before it is fetched",
    },
    "--connections": {"type": int, "default": 8, "help": "the most requests in flight"},
    "--retries": {
        "type": int,
        "default": 2,
        "help": "how often to poll a failed feed again",
    },
    "--first-month": {
        "type": date.fromisoformat,
        "required": True,
        "help": "any day of the first month to fetch",
    },
    "--only-fetch": {
        "type": int,
        "help": "load this fetch instead of catching up on all",
    },
    "--page-size": {"type": int, "default": DEFAULT_PAGING.page_size},
    "--max-list-pages": {"type": int, "default": DEFAULT_PAGING.max_list_pages},
    "--no-page-limit": {
        "action": "store_true",
        "help": "load each fetch to its end, whatever the order count",
    },
    "--full-month": {
        "action": "store_true",
        "help": "extend the load window over the month's last day",
    },
    "--mode": {
        "choices": ["rebuild", "incremental", "strict", "append"],
        "default": "rebuild",
    },
    "--incremental": {
        "action": "store_true",
        "help": "work only through what is new; the result is the same",
    },
    "--rating-scope": {
        "choices": ["lifetime", "month"],
        "default": "lifetime",
        "help": "which mean picks the tier",
    },
    "--tariff": {
        "type": _tariff_file,
        "default": STANDARD_TARIFF,
        "help": "a local JSON file of pay bands",
    },
    "--deliveries": {
        "nargs": "+",
        "default": [DELIVERIES.name],
        "help": "the tables whose rows are paid",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the month before it is settled",
    },
    "--run-id": {
        "required": True,
        "help": "the same for a retry, and new for the next run",
    },
    "--stop-after": {"choices": LAYERS, "default": "ledger"},
    "--landing": {
        "required": True,
        "help": "the folder in which files arrive, under <table name>",
    },
    "--checkpoint": {"required": True, "help": "where the stream saves its progress"},
    "--every": {"help": "keep running at this interval, such as '30 minutes'"},
    "--files-per-batch": {
        "type": int,
        "help": "cut a backlog into batches of this many files",
    },
    "--keep-versions": {"type": int, "default": 10},
}
_SERVICE_OPTIONS = (
    "--url",
    "--headers-file",
    "--connections",
    "--page-size",
    "--started-at",
)
_PAGING_OPTIONS = (
    "--input",
    "--page-size",
    "--max-list-pages",
    "--no-page-limit",
    "--full-month",
)
_PRICING_OPTIONS = ("--rating-scope", "--tariff")
_OUTPUT_OPTIONS = ("--output", "--format")
_COMMANDS: dict[Command, Sequence[str]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand that takes `--warehouse` and the given `_OPTIONS`.

    The function's docstring is used as the help text.
    """

    def register(func: Command) -> Command:
        _COMMANDS[func] = ("--warehouse", *options)
        return func

    return register


@command("--input")
def init(warehouse: Warehouse, options: Namespace) -> None:
    """Create missing tables, seeding the raw and detail tables from the input directory where available."""
    maintenance.create_tables(
        warehouse, options.input or warehouse.root, [*LAYERS["raw"], *LAYERS["detail"]]
    )


@command("--export")
def import_orders(warehouse: Warehouse, options: Namespace) -> None:
    """Overwrite the orders table with a JSON export of the order store."""
    ingest.import_orders(warehouse, options.export)


@command(*_SERVICE_OPTIONS, "--fetch-id", "--full-month")
def fetch(warehouse: Warehouse, options: Namespace) -> None:
    """Fetch all pages of every feed from the service and save the responses."""
    paging = Paging(options.page_size, full_month=options.full_month)
    polling.fetch_feeds(
        warehouse,
        _service(warehouse, options),
        options.fetch_id,
        options.started_at,
        paging,
    )


@command(*_SERVICE_OPTIONS, "--fetch-id", "--full-month", "--retries")
def poll(warehouse: Warehouse, options: Namespace) -> None:
    """Fetch every feed and append all new payloads to the raw tables, retrying failed feeds."""
    paging = Paging(options.page_size, full_month=options.full_month)
    connect = partial(_service, warehouse, options)
    polling.poll_and_ingest(
        warehouse,
        connect,
        options.fetch_id,
        options.started_at,
        options.retries,
        paging,
    )


@command(*_SERVICE_OPTIONS, "--first-month", "--tariff")
def backfill(warehouse: Warehouse, options: Namespace) -> None:
    """Backfill complete past months from the service, then rebuild the detail tables and the ledger."""
    date_range = options.first_month, options.started_at
    polling.backfill_months(
        warehouse,
        _service(warehouse, options),
        *date_range,
        options.page_size,
        options.tariff,
    )


@command("--only-fetch", *_PAGING_OPTIONS)
def load_raw(warehouse: Warehouse, options: Namespace) -> None:
    """Append new payloads from saved responses to the raw tables."""
    pages_by_feed = {
        feed: _read_input(warehouse, options, feed.pages) for feed in FEEDS
    }
    orders_df = (
        None if options.no_page_limit else _read_input(warehouse, options, ORDERS)
    )
    ingest.load_raw(
        warehouse,
        pages_by_feed,
        orders_df,
        options.only_fetch,
        _build_paging_config(options),
    )


@command("--mode")
def build_detail(warehouse: Warehouse, options: Namespace) -> None:
    """Load the detail tables from the raw tables."""
    if options.mode == "rebuild":
        detail.build_detail(warehouse)
    elif options.mode == "incremental":
        catch_up.catch_up_detail(warehouse)
    elif options.mode == "append":
        detail.append_detail(warehouse)
    elif (
        failed_rules := detail.build_detail_strict(warehouse)
        .filter("violations > 0")
        .collect()
    ):
        raise LoadRefused(
            ", ".join(f"{rule.rule_name} x{rule.violations}" for rule in failed_rules)
        )


@command("--incremental", "--deliveries", *_PRICING_OPTIONS)
def build_ledger(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild the ledger from the detail tables."""
    if options.incremental and options.deliveries == [DELIVERIES.name]:
        catch_up.catch_up_ledger(warehouse, options.rating_scope, options.tariff)
    else:
        delivery_tables = [
            _get_published_table(warehouse, name) for name in options.deliveries
        ]
        ledger.rebuild_ledger(
            warehouse, options.rating_scope, options.tariff, delivery_tables
        )


@command(
    "--run-id", "--stop-after", "--incremental", *_PAGING_OPTIONS, *_PRICING_OPTIONS
)
def run(warehouse: Warehouse, options: Namespace) -> None:
    """Process saved responses through all layers, resuming any interrupted run with the same id."""
    end_to_end.feeds_to_ledger(
        warehouse.spark,
        options.input or warehouse.root,
        warehouse.root,
        options.run_id,
        stop_after=options.stop_after,
        paging=_build_paging_config(options),
        rating_scope=options.rating_scope,
        tariff=options.tariff,
        incremental=options.incremental,
    )


@command("--as-of", "--deliveries", *_PRICING_OPTIONS)
def settle(warehouse: Warehouse, options: Namespace) -> None:
    """Write the payment list for the month before the given date."""
    delivery_tables = [
        _get_published_table(warehouse, name) for name in options.deliveries
    ]
    ledger.settle_previous_month(
        warehouse, options.as_of, options.rating_scope, options.tariff, delivery_tables
    )


@command("job", "--landing", "--checkpoint", "--every", "--files-per-batch")
def stream(warehouse: Warehouse, options: Namespace) -> None:
    """Run a streaming job on files arriving in the landing directory."""
    job, tables = STREAMS[options.job]
    streams = [
        read_parquet_stream(
            warehouse.spark,
            f"{options.landing}/{table.name}",
            table,
            options.files_per_batch,
        )
        for table in tables
    ]
    job(
        *streams, StreamSink(warehouse, options.checkpoint, options.every)
    ).awaitTermination()


@command()
def upsert_couriers(warehouse: Warehouse, options: Namespace) -> None:
    """Upsert raw courier records into the courier table without deleting any couriers."""
    corrections.upsert_couriers(warehouse)


@command()
def merge_corrections(warehouse: Warehouse, options: Namespace) -> None:
    """Merge corrections into current_deliveries, keeping only the latest valid version of each order."""
    corrections.merge_delivery_corrections(warehouse)


@command("--input")
def replay_held(warehouse: Warehouse, options: Namespace) -> None:
    """Hold deliveries with an unknown courier, and release those whose courier appears in a saved page."""
    corrections.hold_orphan_deliveries(warehouse)
    corrections.replay_held_deliveries(
        warehouse, _read_input(warehouse, options, COURIER_PAGES)
    )


@command("--input")
def release(warehouse: Warehouse, options: Namespace) -> None:
    """Merge deliveries held by the corrections stream if their courier appears in a saved page."""
    release_held_deliveries(warehouse, _read_input(warehouse, options, COURIER_PAGES))


@command("--input")
def name_history(warehouse: Warehouse, options: Namespace) -> None:
    """Rebuild courier_name_history from the saved pages of the courier list."""
    corrections.rebuild_name_history(
        warehouse, _read_input(warehouse, options, COURIER_PAGES)
    )


@command()
def delete_unlisted(warehouse: Warehouse, options: Namespace) -> None:
    """Delete couriers that do not appear in any raw payload, along with their deliveries."""
    maintenance.delete_unlisted_couriers(warehouse)


@command("layer_table")
def truncate(warehouse: Warehouse, options: Namespace) -> None:
    """Truncate a table and every table that references it."""
    maintenance.truncate_cascade(warehouse, _LAYER_TABLES[options.layer_table])


@command("layers")
def reset(warehouse: Warehouse, options: Namespace) -> None:
    """Truncate the tables in the given layers."""
    maintenance.reset_tables(warehouse, options.layers)


@command()
def compact(warehouse: Warehouse, options: Namespace) -> None:
    """Compact the small data directories created by repeated appends."""
    for name, folder_count in maintenance.compact_tables(warehouse).items():
        log.info("%s: merged %d folders", name, folder_count)


@command("--keep-versions")
def unused(warehouse: Warehouse, options: Namespace) -> None:
    """List data directories that recent versions do not reference. Nothing is deleted."""
    for folder in warehouse.unused_folders(options.keep_versions):
        print(folder)


@command("table", *_OUTPUT_OPTIONS)
def show(warehouse: Warehouse, options: Namespace) -> None:
    """Print or export a published table."""
    _write_or_show(
        warehouse.read(_get_published_table(warehouse, options.table)), options
    )


@command("statement", *_OUTPUT_OPTIONS)
def sql(warehouse: Warehouse, options: Namespace) -> None:
    """Run a SQL query that references published tables by name."""
    warehouse.snapshot().create_views()
    _write_or_show(warehouse.spark.sql(options.statement), options)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 1 if a poll failed, a load was rejected or a table is missing, otherwise 0."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("haulbook").setLevel(logging.INFO)
    spark = get_spark(options.master)
    try:
        if "query" in options:
            _run_query(spark, options)
        else:
            options.command(Warehouse(spark, options.warehouse), options)
    except (
        ConstraintViolation,
        LoadRefused,
        MissingTable,
        polling.PollFailed,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="haulbook", description=__doc__)
    parser.add_argument(
        "--master",
        help="a Spark master such as local[8] (default: as spark-submit says)",
    )
    command_parsers = parser.add_subparsers(required=True, metavar="command")
    for func, option_names in _COMMANDS.items():
        subparser = command_parsers.add_parser(
            func.__name__.replace("_", "-"), **_get_help_kwargs(func)
        )
        subparser.set_defaults(command=func)
        for name in option_names:
            subparser.add_argument(name, **_OPTIONS[name])
    query_parsers = command_parsers.add_parser(
        "query", **_get_help_kwargs(_run_query)
    ).add_subparsers(required=True, metavar="name")
    for name, query in QUERIES.items():
        _add_query_options(
            query_parsers.add_parser(name, **_get_help_kwargs(query)), query
        )
    return parser


def _get_help_kwargs(func: Callable) -> dict[str, str]:
    docstring = inspect.getdoc(func)
    return {"help": docstring.replace("%", "%%"), "description": docstring}


def _add_query_options(parser: ArgumentParser, query: Callable[..., DataFrame]) -> None:
    parser.set_defaults(query=query)
    parser.add_argument(
        "folder", help="a warehouse, or a folder of <table name>.parquet"
    )
    for name in _OUTPUT_OPTIONS:
        parser.add_argument(name, **_OPTIONS[name])
    for name, default in _get_parameter_defaults(query).items():
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=_PARAMETER_TYPES[type(default)],
            default=default,
        )


def _get_parameter_defaults(query: Callable[..., DataFrame]) -> dict[str, object]:
    parameters = inspect.signature(query).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a report or dry-run a job against a directory of tables without modifying it."""
    parameters = {
        name: getattr(options, name) for name in _get_parameter_defaults(options.query)
    }
    _write_or_show(options.query(spark, options.folder, **parameters), options)


def _read_input(warehouse: Warehouse, options: Namespace, table: Table) -> DataFrame:
    return scan_table(warehouse.spark, options.input or warehouse.root, table)


def _get_published_table(warehouse: Warehouse, name: str) -> Table:
    tables = warehouse.snapshot().tables()
    if name not in tables:
        raise MissingTable(
            f"no table {name}; there are: {', '.join(sorted(tables)) or 'none'}"
        )
    return tables[name]


def _service(warehouse: Warehouse, options: Namespace) -> LiveService:
    headers = (
        json.loads(options.headers_file.read_text()) if options.headers_file else {}
    )
    return LiveService(
        warehouse.spark, HttpClient(options.url, headers), options.connections
    )


def _build_paging_config(options: Namespace) -> Paging:
    return Paging(
        options.page_size,
        options.max_list_pages,
        options.full_month,
        limited=not options.no_page_limit,
    )


def _write_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.format(options.format).option("header", True).save(options.output)
    else:
        rows.show(truncate=40)
