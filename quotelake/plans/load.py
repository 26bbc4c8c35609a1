"""Load vendor responses into the store, and rebuild the fact tables from the raw log."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.feeds.records import (
    summarize_call_outcomes,
    get_latest_valid_records,
    build_feed_records,
    get_rejected_records,
    valid,
)
from quotelake.feeds.responses import classify, get_logged_payloads, filter_by_feeds
from quotelake.functions.text import concat_distinct, equals_ignore_case
from quotelake.operators.execution import cached, run_concurrently
from quotelake.plans.upsert import upsert
from quotelake.schemas import FEEDS, PRICE_FEED
from quotelake.sources.scratch import materialize_and_measure, short_lived
from quotelake.sources.store import Store
from quotelake.watchlist import edits


@dataclass(frozen=True)
class Batch:
    """One feed's validated records, with the partition periods and call id range they cover.

    A call with no records keeps a placeholder row so that it still gets an outcome.
    """

    feed: str
    records: DataFrame
    periods: list[str]
    id_range: list[int | None]


@dataclass(frozen=True)
class LoadScope:
    """Partition pruning bounds for the tickers in a load.

    `buckets` contain all of their existing facts. `newest_since` is the earliest month of any ticker's
    latest price record, or None if there are no price records.
    """

    buckets: list[str]
    newest_since: str | None


def log_responses(store: Store, responses: DataFrame) -> None:
    """Append delivered responses, including vendor errors, to the raw log, skipping any already logged."""
    _append_to_raw_log(store, responses, classify(responses))


def _append_to_raw_log(store: Store, responses: DataFrame, calls: DataFrame) -> None:
    id_range = responses.selectExpr("min(response_id)", "max(response_id)").first()
    store.raw_log.append_new(calls.filter("status != 'FAILED'"), id_range)


@contextmanager
def parsed(
    store: Store, calls: DataFrame, feeds: Sequence[str]
) -> Iterator[list[Batch]]:
    """Parse the calls once and yield one materialized batch per feed, reused by all writes in the block."""
    added_measures = store.added_measures()

    def parse_feed(feed: str) -> Batch:
        records, metrics = materialize_and_measure(
            build_feed_records(calls, feed, keep_empty=True, added=added_measures),
            periods=concat_distinct(store.facts(feed).period),
            least="min(id)",
            greatest="max(id)",
        )
        return Batch(
            feed,
            records,
            metrics["periods"].split(),
            [metrics["least"], metrics["greatest"]],
        )

    with short_lived(store.spark):
        yield run_concurrently(
            store.spark, *(partial(parse_feed, feed) for feed in feeds)
        )


@contextmanager
def received(
    store: Store,
    responses: DataFrame,
    feeds: Sequence[str],
    stocks: DataFrame | None = None,
) -> Iterator[list[Batch]]:
    """Filter responses by feed and optionally by stock, append them to the raw log, and yield parsed batches."""
    with ExitStack() as stack:
        with cached(classify(filter_by_feeds(responses, *feeds), stocks)) as calls:
            _append_to_raw_log(store, responses, calls)
            batches = stack.enter_context(parsed(store, calls, feeds))
        yield batches


def register_stocks(
    store: Store, batches: Sequence[Batch], run_at: datetime | None, retrack: bool
) -> LoadScope:
    """Ensure that every ticker with a valid record is on the watchlist.

    The watchlist is not rewritten in the common case where all of them already are.
    """

    def select_ticker_dates(batch: Batch) -> DataFrame:
        date_expr = (
            "price_date"
            if batch.feed == PRICE_FEED
            else "CAST(NULL AS DATE) AS price_date"
        )
        return valid(batch.records).selectExpr("ticker", date_expr)

    stocks = store.stocks.read()
    ticker_dates = reduce(DataFrame.union, map(select_ticker_dates, batches))
    tickers = ticker_dates.groupBy("ticker").agg(
        F.max("price_date").alias("price_date")
    )
    is_pending = "should_fetch IS NOT TRUE" if retrack else "stock_id IS NULL"
    joined, metrics = materialize_and_measure(
        tickers.join(stocks.withColumnRenamed("id", "stock_id"), "ticker", "left"),
        pending=f"count_if({is_pending})",
        buckets=concat_distinct(f"nvl2(stock_id, {store.prices.bucket}, NULL)"),
        newest_since=f"string(min({store.prices.period}))",
    )
    if metrics["pending"]:
        run_at = run_at or datetime.now(UTC)
        store.stocks.replace(
            edits.resolve_stocks(
                stocks, joined.filter(is_pending), run_at, store.purged_ids.read()
            )
        )
    return LoadScope(metrics["buckets"].split(), metrics["newest_since"])


def store_records(
    store: Store,
    batches: Sequence[Batch],
    buckets: Sequence[str] | None = None,
    newer_only: bool = False,
) -> None:
    """Upsert valid records for known stocks into the fact tables, and quarantine rejected records.

    Only `buckets` are scanned for these stocks' existing facts; the default is to scan all buckets.
    """

    def merge_facts(batch: Batch) -> None:
        table = store.facts(batch.feed)
        partitions = table.partitions_in(
            batch.periods, range(store.buckets) if buckets is None else buckets
        )
        upsert(table, _build_facts(store, batch), partitions, newer_only)

    def quarantine_rejects(batch: Batch) -> None:
        rejects = get_rejected_records(batch.records).hint("rebalance")
        store.quarantine(batch.feed).append_new(rejects, batch.id_range)

    steps = (
        partial(step, batch)
        for step in (merge_facts, quarantine_rejects)
        for batch in batches
    )
    run_concurrently(store.spark, *steps)


def ingest(
    store: Store,
    responses: DataFrame,
    feeds: Sequence[str] = FEEDS,
    ticker: str | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Load responses for all tickers or a single one, creating and re-tracking stocks as needed.

    Gold tables and sync timestamps are not updated. `run_at` is the creation time of new stocks. Returns
    each response's `outcome`, `loaded_rows` and `skipped_rows`, as stored in `ingest_outcomes`.
    """
    if ticker:
        responses = responses.filter(equals_ignore_case("ticker", ticker))
    with received(store, responses, feeds) as batches:
        buckets = register_stocks(store, batches, run_at, retrack=True).buckets
        outcomes = reduce(
            DataFrame.union,
            (summarize_call_outcomes(batch.records) for batch in batches),
        )
        outcome_columns = ("outcome", "loaded_rows", "skipped_rows")
        outcomes = outcomes.selectExpr(
            "id AS response_id",
            "api_called",
            "ticker",
            "extracted_at",
            *outcome_columns,
        )
        publish = partial(store.publish, "ingest_outcomes", outcomes)
        return run_concurrently(
            store.spark, publish, partial(store_records, store, batches, buckets)
        )[0]


def replay(
    store: Store, feeds: Sequence[str] = FEEDS, run_at: datetime | None = None
) -> None:
    """Rebuild the fact and quarantine tables from the raw log and its archive, e.g. after a rule change.

    Facts that are not in the log are dropped. Unknown stocks are created, but untracked stocks
    stay untracked. Readers see the previous version of each table until its rebuild is complete.
    """

    def rebuild_facts(batch: Batch) -> None:
        store.facts(batch.feed).replace(_build_facts(store, batch))

    def rebuild_quarantine(batch: Batch) -> None:
        store.rebuilt_quarantine(batch.feed).replace(
            get_rejected_records(batch.records).hint("rebalance")
        )

    with parsed(
        store, get_logged_payloads(store.raw_log.read(feeds)), feeds
    ) as batches:
        register_stocks(store, batches, run_at, retrack=False)
        steps = (rebuild_facts, rebuild_quarantine)
        run_concurrently(
            store.spark, *(partial(step, batch) for step in steps for batch in batches)
        )


def _build_facts(store: Store, batch: Batch) -> DataFrame:
    """Return the latest valid records keyed by stock id. Deduplicating before the join limits ticker skew."""
    latest_records = get_latest_valid_records(
        batch.records, batch.feed, store.added_measures()
    )
    stock_ids = store.stocks.read().selectExpr("ticker", "id AS stock_id")
    return latest_records.join(stock_ids, "ticker").drop("ticker")
