"""Send a DataFrame of SQL queries to a REST endpoint from the executors."""

from __future__ import annotations

import json
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from assaykit.functions.text import strip_to_null

DEFAULT_TIMEOUT = 60

# Headers sent with every query. "transient" tells the endpoint not to persist the result.
QUERY_HEADERS = {"content-type": "application/json", "prefer": "transient"}

_RESPONSE_SCHEMA = pa.schema(
    {
        "request_id": pa.int64(),
        "sent": pa.bool_(),
        "status_code": pa.int32(),
        "body": pa.string(),
        "failure": pa.string(),
    }
)

# Response bodies are much larger than queries, so cap the rows in each output batch.
_RESPONSES_PER_BATCH = 256


class Request(NamedTuple):
    """A POST request. ``context`` is the input row, which a transport may use for credentials."""

    url: str
    headers: Mapping[str, str]
    body: str
    timeout: float
    context: Mapping[str, object]


# Returns the status code and body, or raises if no response is received.
Transport = Callable[[Request], tuple[int, str | None]]


def http_transport(request: Request) -> tuple[int, str]:
    """Send an HTTP POST. ``assaykit.sources.oauth`` wraps this function to sign requests."""
    http_request = urllib.request.Request(
        request.url, data=request.body.encode(), method="POST"
    )
    for name, value in request.headers.items():
        # Credentials must not be forwarded on a redirect to another host.
        http_request.add_unredirected_header(name, value)
    try:
        response = urllib.request.urlopen(http_request, timeout=request.timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        charset = response.headers.get_content_charset("utf-8")
        return response.status, response.read().decode(charset, errors="replace")


def rest_query_scan(
    endpoint: str,
    queries_df: DataFrame,
    transport: Transport = http_transport,
    timeout: float = DEFAULT_TIMEOUT,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """POST each row's stripped ``q`` once and return the responses keyed by ``request_id``.

    Blank queries are skipped, with ``sent`` set to false. A request with no response within
    ``timeout`` seconds has a null status code and the error in ``failure``. Each partition sends
    requests sequentially, so the partition count of ``queries_df`` controls the load on the
    endpoint. Every action on the result resends the requests, so materialize it.
    """
    all_headers = {**QUERY_HEADERS, **(headers or {})}

    def send_query(row: dict) -> dict:
        result = {"request_id": row["request_id"], "sent": row["q"] is not None}
        if result["sent"]:
            request = Request(
                endpoint, all_headers, json.dumps({"q": row["q"]}), timeout, row
            )
            try:
                result["status_code"], result["body"] = transport(request)
            except Exception as error:
                result["failure"] = f"{type(error).__name__}: {error}"
        return result

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                rows = batch.slice(offset, _RESPONSES_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    list(map(send_query, rows)), _RESPONSE_SCHEMA
                )

    stripped_df = queries_df.withColumn("q", strip_to_null("q"))
    return stripped_df.mapInArrow(
        process_partition, from_arrow_schema(_RESPONSE_SCHEMA)
    )
