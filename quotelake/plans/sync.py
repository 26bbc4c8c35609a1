"""Sync jobs that fetch and load vendor responses for the stocks on the watchlist."""

import math
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.feeds.records import get_finished_tickers, get_latest_outcomes
from quotelake.operators.execution import run_concurrently
from quotelake.operators.sequences import with_position
from quotelake.plans import gold
from quotelake.plans.load import received, store_records
from quotelake.schemas import FEEDS, PRICE_FEED
from quotelake.sources.scratch import materialize, short_lived
from quotelake.sources.store import Store
from quotelake.sources.vendor import (
    RESPONSE_SCHEMA,
    DEFAULT_PAUSE_SECONDS,
    Connection,
    call_vendor,
)
from quotelake.watchlist import schedule

_CHUNK_SECONDS = 600
_MIN_CALL_SECONDS = 0.005


def fetch(
    store: Store,
    connection: Connection,
    stocks: DataFrame | None = None,
    feeds: Sequence[str] = FEEDS,
    pause_seconds: float = DEFAULT_PAUSE_SECONDS,
    parallelism: int | None = None,
    *,
    job: str = "fetch",
    calls_per_chunk: int | None = None,
) -> DataFrame:
    """Fetch each feed from the vendor API for the given stocks, by default all tracked stocks.

    Responses are persisted in chunks, by default about ten minutes of calls each. If the previous run
    of the same `job` was interrupted, this one resumes it and makes only the outstanding calls.
    Returns the responses and failures stored in `vendor_answers`, so reading them triggers no API calls.
    """
    if stocks is None:
        stocks = schedule.tracked(store.stocks.read())
    requests = stocks.select(
        "ticker", F.explode(F.lit(list(feeds))).alias("api_called")
    )
    marker_dir = f"vendor_answers/{job}/_finished"
    run_id = f"{int(max(store.folder.names(marker_dir), default=0)) + 1:06d}"
    response_log = store.log(
        f"vendor_answers/{job}/{run_id}", RESPONSE_SCHEMA, requests.columns
    )
    chunk_size = calls_per_chunk or math.ceil(
        _CHUNK_SECONDS / max(pause_seconds, _MIN_CALL_SECONDS)
    )

    with short_lived(store.spark):
        pending = materialize(
            with_position(
                requests.join(response_log.read(), response_log.key, "left_anti"),
                response_log.key,
            )
        )
        for offset in range(0, pending.count(), chunk_size):
            chunk = pending.filter(
                F.col("position").between(offset + 1, offset + chunk_size)
            )
            response_log.append(
                call_vendor(chunk, connection, pause_seconds, parallelism)
            )
    store.folder.make(f"{marker_dir}/{run_id}")
    return response_log.read().join(requests, response_log.key, "left_semi")


def as_responses(fetched: DataFrame) -> DataFrame:
    """Convert fetched responses to the schema that the load jobs expect.

    Each id combines the response's epoch millisecond with a sequence number within that millisecond,
    so ids increase over time and are deterministic across reads of the stored responses.
    """
    epoch_millis = "unix_millis(received_at)"
    sequence_number = (
        f"row_number() OVER (PARTITION BY {epoch_millis} ORDER BY ticker, api_called)"
    )
    return fetched.selectExpr(
        f"{epoch_millis} * 1000000 + {sequence_number} AS response_id",
        "api_called",
        "ticker",
        "http_status",
        "response_body",
        "received_at",
    )


def sync_tracked(store: Store, responses: DataFrame) -> None:
    """Run a manual sync: load both feeds for every tracked stock, then refresh gold once.

    Sync timestamps are not updated, so stocks that were due stay due.
    """
    with received(
        store, responses, FEEDS, schedule.tracked(store.stocks.read())
    ) as batches:
        store_records(store, batches)
    gold.refresh(store)


def sync_due(
    store: Store,
    responses: DataFrame,
    feed: str,
    run_at: datetime,
    *,
    refresh_gold: bool | None = None,
    retry_api_errors: bool = False,
    on_step: Callable[[str], None] = lambda step: None,
) -> DataFrame:
    """Run a scheduled sync: load one feed for the stocks due on the date of `run_at`.

    A stock is marked as synced if its latest call finished, and only after all other writes. Gold is
    refreshed if any stock synced, by default only for the price feed. `on_step` is called with
    `facts`, `gold` and `stamps` as each step is committed, for heartbeats and logging.

    Returns every stock's `outcome`, also written to `sync_outcomes/<feed>` unless nothing was due.
    """
    stocks = store.stocks.read()
    default_outcome = f"if({schedule.is_due(feed, run_at)}, 'NO_RESPONSE', 'NOT_DUE')"
    due_stocks = schedule.get_due_stocks(stocks, feed, run_at)
    if due_stocks.isEmpty():
        return stocks.selectExpr("ticker", f"{default_outcome} AS outcome")

    with received(store, responses, [feed], due_stocks) as [batch]:
        stock_outcomes = stocks.join(
            get_latest_outcomes(batch.records), "ticker", "left"
        ).selectExpr("ticker", f"coalesce(outcome, {default_outcome}) AS outcome")
        outcomes, _ = run_concurrently(
            store.spark,
            lambda: store.publish(f"sync_outcomes/{feed}", stock_outcomes),
            lambda: store_records(store, [batch]),
        )
    on_step("facts")

    finished_tickers = get_finished_tickers(outcomes, retry_api_errors)
    if not finished_tickers.isEmpty():
        if refresh_gold or (refresh_gold is None and feed == PRICE_FEED):
            gold.refresh(store)
            on_step("gold")
        store.stocks.replace(
            schedule.mark_synced(store.stocks.read(), finished_tickers, feed, run_at)
        )
        on_step("stamps")
    return outcomes


class InjectedFailure(Exception):
    """Raised to abort a job deliberately during a recovery drill."""


def run_recovery_drill(
    store: Store,
    responses: DataFrame,
    feed: str,
    run_at: datetime,
    fail_after: str = "facts",
) -> Store:
    """Abort a scheduled sync after the given step, then reopen the store and rerun the sync."""

    def inject_failure(step: str) -> None:
        if step == fail_after:
            raise InjectedFailure(step)

    with suppress(InjectedFailure):
        sync_due(store, responses, feed, run_at, on_step=inject_failure)
    reopened = Store(store.spark, store.location)
    sync_due(reopened, responses, feed, run_at)
    return reopened
