"""Registry of query functions, keyed by name."""

from __future__ import annotations

import inspect

from haulbook.queries import (
    detail,
    ingest,
    ledger,
    maintenance,
    models,
    reports,
    streams,
)

QUERIES = {
    name: function
    for module in (ingest, detail, maintenance, ledger, reports, streams, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
