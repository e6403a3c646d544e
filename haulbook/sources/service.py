"""Read from the paginated service on Spark executors."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from http import HTTPStatus
from http.client import HTTPException
from itertools import count
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class FeedRequest:
    """A request for a resource's records by ascending id or, within an inclusive time `window`, by ascending date."""

    resource: str
    page_size: int
    window: tuple[datetime, datetime] | None = None

    def parameters(self, offset: int) -> dict[str, object]:
        sort_params = {
            "sort_field": "date" if self.window else "id",
            "sort_direction": "asc",
        }
        window_params = {
            name: str(timestamp)
            for name, timestamp in zip(("from", "to"), self.window or ())
        }
        return {
            **sort_params,
            **window_params,
            "limit": self.page_size,
            "offset": offset,
        }


# Returns the `page_offset` and `reply` of each page of a request, at least through the first page that is not full.
Service = Callable[[FeedRequest], DataFrame]
# Takes a resource name and query parameters, and returns the response body, or None if there was no response.
Client = Callable[[str, Mapping[str, object]], str | None]


@dataclass(frozen=True)
class HttpClient:
    """An HTTP `Client` that retries on rate limiting, server errors and connection errors with exponential backoff."""

    base_url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30.0
    attempts: int = 3
    first_pause_seconds: float = 1.0

    def __call__(self, resource: str, params: Mapping[str, object]) -> str | None:
        url = f"{self.base_url.rstrip('/')}/{resource}?{urlencode(params)}"
        error_response = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            try:
                with urlopen(
                    Request(url, headers=dict(self.headers)),
                    timeout=self.timeout_seconds,
                ) as response:
                    return response.read().decode()
            except HTTPError as error:
                # Wrap the error body in a JSON object so that it cannot be mistaken for a page.
                error_response = json.dumps(
                    {
                        "status": error.code,
                        "body": error.read().decode(errors="replace"),
                    }
                )
                if (
                    error.code != HTTPStatus.TOO_MANY_REQUESTS
                    and error.code < HTTPStatus.INTERNAL_SERVER_ERROR
                ):
                    break
            except (OSError, HTTPException, UnicodeDecodeError):
                error_response = None
        return error_response


@dataclass(frozen=True)
class LiveService:
    """A `Service` that calls a client on the executors. Every action refetches the pages, so materialize them once.

    A feed's length is unknown, so pages are assigned round-robin to one task per connection. Each task stops
    at its first page that is not full, which wastes at most one request per connection.
    """

    spark: SparkSession
    client: Client
    connections: int = 8

    def __call__(self, request: FeedRequest) -> DataFrame:
        client = self.client
        num_tasks = self.connections
        page_size = request.page_size
        arrow_schema = pa.schema([("page_offset", pa.int64()), ("reply", pa.string())])

        def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for task_id in (
                task_id for batch in batches for task_id in batch["id"].to_pylist()
            ):
                for offset in count(task_id * page_size, num_tasks * page_size):
                    reply = client(request.resource, request.parameters(offset))
                    yield pa.record_batch([[offset], [reply]], schema=arrow_schema)
                    if not _is_full_page(reply, page_size):
                        break

        return self.spark.range(0, num_tasks, 1, num_tasks).mapInArrow(
            fetch_pages, "page_offset bigint, reply string"
        )


def _is_full_page(reply: str | None, page_size: int) -> bool:
    try:
        records = json.loads(reply or "")
    except ValueError:
        return False
    return isinstance(records, list) and len(records) >= page_size
