"""Fetch from live rate feeds, splitting a long date range into slices that executors request in parallel."""

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame

from ratelake.config import CURRENCIES, PIVOT_CURRENCY
from ratelake.functions.sql import literal
from ratelake.operators.currencies import Codes, normalize_codes
from ratelake.session import register_module_by_value, shuffle_partitions
from ratelake.sources.payloads import parse_payloads
from ratelake.warehouse.table import Table

# Takes a request row and a timeout in seconds; returns the HTTP status and the body, or raises OSError.
Transport = Callable[[dict, float], tuple[int, str | None]]

SLICE_KEY = ("source_id", "slice_start", "slice_end")
_RESPONSE_SCHEMA = (
    "source_id bigint, slice_start date, slice_end date, "
    "fetched_at timestamp, http_status int, body string, attempts int"
)
_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "fetched_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int32(),
        "body": pa.string(),
        "attempts": pa.int32(),
    }
)


def http_get(request: dict, timeout: float) -> tuple[int, str]:
    """Send an HTTP GET to the request's `url`. This is the default transport."""
    try:
        with urllib.request.urlopen(request["url"], timeout=timeout) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as exc:
        return exc.code, exc.read().decode(errors="replace")
    except http.client.HTTPException as exc:
        raise OSError(f"broken answer: {exc!r}") from exc


@dataclass(frozen=True)
class FeedClient:
    """Feed client that retries timeouts, rate limits and server errors with exponential backoff."""

    transport: Transport = http_get
    timeout_seconds: float = 30
    attempts: int = 3
    first_delay_seconds: float = 5
    requests_per_task: int = 4

    def ask(self, request: dict) -> dict:
        """Send a request with retries and return the last result. Its status is null if there was no response."""
        for attempt in range(1, self.attempts + 1):
            try:
                status, body = self.transport(request, self.timeout_seconds)
            except OSError:
                status, body = None, None
            is_retryable = status is None or status == 429 or status >= 500
            if not is_retryable or attempt == self.attempts:
                return {
                    "fetched_at": datetime.now(UTC),
                    "http_status": status,
                    "body": body,
                    "attempts": attempt,
                }
            time.sleep(self.first_delay_seconds * 2 ** (attempt - 1))
        raise ValueError("attempts must be at least 1")


def build_slice_requests(
    feeds: DataFrame,
    start_date: date,
    end_date: date,
    slice_days: int = 90,
    currencies: Codes = CURRENCIES,
) -> DataFrame:
    """Build one request, with its `url`, per feed (`source_id`, `feed_url`) and slice of the date range."""
    if end_date < start_date or slice_days < 1:
        raise ValueError("the date range and its slices must cover at least one day")
    symbols = ",".join(
        code for code in normalize_codes(currencies) if code != PIVOT_CURRENCY
    )
    slice_starts = f"sequence(DATE '{start_date}', DATE '{end_date}', INTERVAL {slice_days:d} DAYS)"
    return (
        feeds.selectExpr("*", f"explode({slice_starts}) AS slice_start")
        .selectExpr(
            "*",
            f"least(slice_start + {slice_days - 1}, DATE '{end_date}') AS slice_end",
        )
        .selectExpr(
            "*",
            f"concat(feed_url, '/', slice_start, '..', slice_end, '?symbols=', {literal(symbols)}) AS url",
        )
    )


def backfill(
    requests: DataFrame, folder: str, client: FeedClient = FeedClient()
) -> DataFrame:
    """Fetch slices with no successful response in `folder`, append the results, and return all stored responses.

    The result has the payload table columns, so it can be passed directly to the extract step or the archive.
    """
    spark = requests.sparkSession
    response_table = Table(
        spark, folder, f"payload_id bigint, {_RESPONSE_SCHEMA}", id_column="payload_id"
    )
    pending = find_pending_requests(requests, response_table.read()).repartition(
        shuffle_partitions(spark), *SLICE_KEY
    )
    response_table.append(_fetch(pending, client), gather=False)
    return response_table.read()


def find_pending_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the requests that have no HTTP 200 response with well-formed (possibly empty) rates."""
    valid_payloads = parse_payloads(responses).filter("status IN ('ok', 'empty')")
    return requests.join(
        responses.join(valid_payloads, "payload_id", "left_semi"),
        list(SLICE_KEY),
        "left_anti",
    )


def _fetch(requests: DataFrame, client: FeedClient) -> DataFrame:
    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(client.requests_per_task) as pool:
            for batch in batches:
                # Response bodies are far larger than requests, so yield them in small batches.
                for offset in range(0, len(batch), 64):
                    chunk = batch.slice(offset, 64)
                    responses = pa.RecordBatch.from_pylist(
                        list(pool.map(client.ask, chunk.to_pylist())),
                        _RESPONSE_ARROW_SCHEMA,
                    )
                    yield pa.RecordBatch.from_arrays(
                        [*chunk.select(SLICE_KEY).columns, *responses.columns],
                        [*SLICE_KEY, *responses.schema.names],
                    )

    register_module_by_value(__name__)
    return requests.mapInArrow(fetch_batches, _RESPONSE_SCHEMA)
