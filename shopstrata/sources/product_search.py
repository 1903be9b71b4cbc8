"""Query an external product search API over HTTP from the executors."""

import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from time import sleep, time_ns
from urllib.parse import urlencode

import pyarrow as pa
from pyspark.sql import DataFrame

# Query parameters sent with every search term to request a single result as JSON.
_SEARCH_PARAMS = {"search_simple": 1, "action": "process", "json": 1, "page_size": 1}

_RESPONSE_SCHEMA = (
    "search_term string, fetched_micros long, http_status int, body string"
)
_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "search_term": pa.string(),
        "fetched_micros": pa.int64(),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return the status code and body, including for HTTP error responses."""
    try:
        response = urllib.request.urlopen(
            urllib.request.Request(url, headers={"User-Agent": "shopstrata"}),
            None,
            timeout,
        )
    except urllib.error.HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class ProductSearch:
    """Rate-limited client for the product search API.

    Requests are throttled regardless of cluster size: ``connections`` tasks send requests concurrently,
    and each waits ``pause`` seconds after every request.
    """

    endpoint: str
    timeout: float = 5.0
    pause: float = 0.2
    connections: int = 4
    get: Callable[[str, float], tuple[int, str]] = http_get

    def ask(self, term: str) -> dict:
        """Send one search request. On a timeout or connection failure, the status and body are None."""
        url = f"{self.endpoint}?{urlencode({'search_terms': term, **_SEARCH_PARAMS})}"
        try:
            status, body = self.get(url, self.timeout)
        except (OSError, http.client.HTTPException):
            status, body = None, None
        response = {
            "search_term": term,
            "fetched_micros": time_ns() // 1000,
            "http_status": status,
            "body": body,
        }
        sleep(self.pause)
        return response

    def answers(self, terms: DataFrame) -> DataFrame:
        """Fetch a raw response for each row's ``search_term``.

        Every evaluation resends the requests, so write the result to storage before reusing it.
        """

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_pylist(
                    list(map(self.ask, batch.column(0).to_pylist())),
                    _RESPONSE_ARROW_SCHEMA,
                )

        return (
            terms.select("search_term")
            .repartition(self.connections, "search_term")
            .mapInArrow(fetch_batches, _RESPONSE_SCHEMA)
            .selectExpr(
                "shiftrightunsigned(xxhash64(search_term, fetched_micros), 1) response_id",
                "search_term",
                "timestamp_micros(fetched_micros) fetched_at",
                "http_status",
                "body",
            )
        )
