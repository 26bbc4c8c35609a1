"""Rate-limited vendor API calls from Spark tasks."""

import http.client
import math
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from quotelake.functions.text import upper_case

DEFAULT_PAUSE_SECONDS = 15.0

# Takes (feed, symbol) and returns (HTTP status, body), or None if there is no response.
Connection = Callable[[str, str], tuple[int | None, str | None] | None]

RESPONSE_SCHEMA = (
    "ticker string, api_called string, http_status int, failed boolean, response_body string, "
    "error_text string, received_at timestamp"
)
_RESPONSES_PER_BATCH = 200


@dataclass(frozen=True)
class HttpConnection:
    """HTTP client for the vendor's query endpoint at `url`."""

    url: str
    api_key: str = field(repr=False)
    timeout_seconds: float = 30.0

    def __call__(self, feed: str, symbol: str) -> tuple[int, str | None]:
        query = urllib.parse.urlencode(
            {"function": feed, "symbol": symbol, "apikey": self.api_key}
        )
        try:
            with urllib.request.urlopen(
                f"{self.url}?{query}", timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as error:
            return error.code, None
        except (ValueError, http.client.InvalidURL):
            # These errors include the full URL with the API key, and error messages are persisted.
            raise ValueError(f"{self.url!r} is not a usable address.") from None


def call_vendor(
    requests_df: DataFrame,
    connection: Connection,
    pause_seconds: float = DEFAULT_PAUSE_SECONDS,
    lanes: int | None = None,
) -> DataFrame:
    """Call the API once per (`ticker`, `api_called`) row. Failures are returned as rows, not raised.

    Calls run in `lanes` parallel tasks, one per core by default, staggered to start at least
    `pause_seconds` apart. Every action on the result repeats the calls, so materialize it first.
    """
    lanes = lanes or requests_df.sparkSession.sparkContext.defaultParallelism

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partition_id = TaskContext.get().partitionId()
        for batch in batches:
            for start in range(0, len(batch), _RESPONSES_PER_BATCH):
                responses = []
                for ticker, feed, symbol in batch.to_numpy()[
                    start : start + _RESPONSES_PER_BATCH
                ]:
                    time.sleep(
                        seconds_until_next_slot(
                            time.time(), partition_id, lanes, pause_seconds
                        )
                    )
                    response = _fetch_response(connection, feed, symbol)
                    responses.append((ticker, feed, *response, datetime.now(UTC)))
                yield pd.DataFrame(responses)

    calls_df = requests_df.selectExpr(
        "ticker", "api_called", f"{upper_case('ticker')} AS symbol"
    )
    return calls_df.repartition(lanes, "ticker", "api_called").mapInPandas(
        fetch_partition, RESPONSE_SCHEMA
    )


def seconds_until_next_slot(
    now: float, partition_id: int, lanes: int, pause_seconds: float
) -> float:
    """Return the delay until a task's next slot. Slots use wall-clock time, so tasks need no coordination."""
    if pause_seconds <= 0:
        return 0.0
    cycle = lanes * pause_seconds
    offset = partition_id * pause_seconds
    return (math.floor((now - offset) / cycle) + 1) * cycle + offset - now


def _fetch_response(connection: Connection, feed: str, symbol: str) -> tuple:
    """Make one API call and return (status, failed, body, error text)."""
    try:
        status, body = connection(feed, symbol) or (None, None)
    except Exception as error:
        return None, True, None, f"{type(error).__name__}: {error}"
    if status is None:
        return None, True, None, "The vendor gave no answer."
    if not 200 <= status <= 299:
        return status, True, None, f"The vendor answered with HTTP status {status}."
    return status, False, body, None
