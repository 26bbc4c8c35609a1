"""Streaming ingestion from the raw log into the watchlist, fact and gold tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from quotelake.feeds.responses import get_logged_payloads
from quotelake.operators.execution import run_concurrently
from quotelake.plans import gold
from quotelake.plans.load import Batch, register_stocks, parsed, store_records
from quotelake.schemas import FEEDS, PRICE_FEED
from quotelake.sources.store import Store
from quotelake.streaming.runner import StreamJob


def load_batch(store: Store, log_rows: DataFrame, feeds: Sequence[str] = FEEDS) -> None:
    """Load raw log rows and refresh the snapshots of the given feeds.

    The fact from the latest call is kept regardless of arrival order, so late or duplicate rows are safe.
    """
    with parsed(store, get_logged_payloads(log_rows, *feeds), feeds) as batches:
        registration = register_stocks(store, batches, run_at=None, retrack=True)
        # A stale snapshot also lacks changes from outside this batch, so the batch's bound doesn't apply.
        since = registration.newest_since if gold.prices_are_current(store) else None

        def load_feed(batch: Batch) -> None:
            store_records(store, [batch], registration.buckets, newer_only=True)
            if batch.feed == PRICE_FEED:
                gold.refresh_prices(store, since)
            else:
                gold.refresh_statements(store)

        run_concurrently(store.spark, *(partial(load_feed, batch) for batch in batches))


def ingest_stream(store: Store, log_rows: DataFrame) -> StreamJob:
    """Build the job that loads both feeds and refreshes both snapshots after each micro-batch."""
    return StreamJob(
        store,
        "ingest",
        log_rows,
        lambda batch_df, batch_id: load_batch(store, batch_df),
    )
