"""Fetch pages of a paged JSON API on executors, into the fetch-log shape.

Pages are spread over ``partitions`` tasks, which also caps the requests made
at one time.  A page is requested until a reply is usable, but at most
``max_requests`` times.  Each request gives one row of the log, so failures stay
visible, and the choice of a page's reply downstream
(``quarry.operators.pages.collect_pages``) reads the log as it is.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_LOG_SCHEMA = "fetch_id long, run_id long, page long, fetched_at timestamp, status_code int, body string"
#: Bits of a fetch id that hold the page and the number of the request; the run stands before them.
PAGE_BITS, REQUEST_BITS = 32, 6

#: Requests an address and returns the status code and the text of the reply.
Connection = Callable[[str], tuple[int, str | None]]


def http_connection(timeout_seconds: float = 30) -> Connection:
    """Requests over HTTP.  Status 0 stands for no reply at all."""

    def get(url: str) -> tuple[int, str | None]:
        try:
            with urllib.request.urlopen(url, timeout=timeout_seconds) as reply:
                return reply.status, reply.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode("utf-8", "replace")
        except OSError:
            return 0, None

    return get


def _no_number(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def is_usable(status_code: int, body: str | None) -> bool:
    """Status 200 and exactly one JSON object whose ``results`` is an array; of a repeated key the last value counts."""
    if status_code != 200 or body is None:
        return False
    try:
        value = json.loads(body, parse_constant=_no_number)
    except (ValueError, RecursionError):
        return False
    return isinstance(value, dict) and isinstance(value.get("results"), list)


def fetch_pages(
    pages: DataFrame,
    base_url: str,
    run_id: int,
    connect: Callable[[], Connection] = http_connection,
    max_requests: int = 4,
    pause_seconds: float = 0.5,
    partitions: int = 8,
) -> DataFrame:
    """One row per request of the pages in column ``page``: fetch_id, run_id, page, fetched_at, status_code, body.

    The address is ``base_url`` followed by the page number.  ``connect`` is
    called once in each task.  Between requests of a page the pause grows.
    fetch_id is made of run, page and request, so it never repeats within a
    log and grows with each request of a page.  Every evaluation of the result
    fetches anew: write it once, as ``quarry.plans.fetch_run`` does.
    """
    if not 0 < max_requests <= 1 << REQUEST_BITS:
        raise ValueError(f"max_requests must lie between 1 and {1 << REQUEST_BITS}")

    def requests_of(page: int, get: Connection) -> Iterator[tuple]:
        before = 0
        for request in range(max_requests):
            if request:
                time.sleep(pause_seconds * request)
            status_code, body = get(f"{base_url}{page}")
            before = max(before + 1, time.time_ns() // 1000)
            fetch_id = (((run_id << PAGE_BITS) + page) << REQUEST_BITS) + request
            yield fetch_id, run_id, page, pd.Timestamp(before, unit="us"), status_code, body
            if is_usable(status_code, body):
                return

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = connect()
        for batch in batches:
            for page in batch["page"].tolist():
                yield pd.DataFrame(list(requests_of(page, get)), columns=["fetch_id", "run_id", "page", "fetched_at", "status_code", "body"])

    wanted = pages.select(F.col("page").cast("long")).where(F.col("page").isNotNull()).distinct()
    return wanted.repartition(partitions, "page").mapInPandas(fetch, FETCH_LOG_SCHEMA)
