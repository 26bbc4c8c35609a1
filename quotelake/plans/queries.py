"""Run each batch job on a scratch store seeded from an export, without modifying the export.

Every result is read back from the job's persisted output.
"""

from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.feeds.records import build_feed_records, get_rejected_records
from quotelake.feeds.responses import classify, filter_by_feeds
from quotelake.operators.execution import run_concurrently
from quotelake.plans import gold, load, raw_log, sync, watchlist
from quotelake.plans.upsert import merge_writes, with_merge_results
from quotelake.schemas import (
    BAR,
    FEEDS,
    LINEAGE,
    PRICE_FEED,
    STATEMENT_FEED,
    STATEMENT_VALUES,
)
from quotelake.serving.views import with_stock
from quotelake.sources.exports import DEFAULT_RUN_TIME, read_table
from quotelake.sources.landing import write_landing
from quotelake.sources.store import Store
from quotelake.watchlist.schedule import is_due

DEFAULT_ARCHIVE_CUTOFF = datetime(2024, 1, 1, tzinfo=UTC)

_STATEMENT_TICKER_KEY = ("ticker", "fiscal_date_ending", "period_type")


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vendor_responses")


def _stocks(store: Store) -> DataFrame:
    return store.stocks.read().withColumnRenamed("id", "stock_id")


def _read_facts_with_stock(store: Store, feed: str) -> DataFrame:
    return with_stock(store.facts(feed).read(), store.stocks.read())


def _with_counts(stocks: DataFrame, key: str, **tables: DataFrame) -> DataFrame:
    """Add a per-stock row count column for each table, named after its keyword argument."""
    for name, df in tables.items():
        stocks = stocks.join(
            df.groupBy(key).agg(F.expr(f"count(*) AS {name}")), key, "left"
        )
    return stocks.fillna(0, list(tables))


def _merge_staged_writes(
    spark: SparkSession, data_dir: str, feed: str, staging_table: str
) -> DataFrame:
    store = Store.from_export(spark, data_dir)
    results = merge_writes(store, feed, read_table(spark, data_dir, staging_table))
    return with_merge_results(store.facts(feed), results).drop(*LINEAGE)


def land_payload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the responses to a landing folder, ingest it into a raw log, and return one row per file."""
    store = Store.create(spark)
    folder = f"{store.location}/landing"
    write_landing(_read_responses(spark, data_dir), folder)
    return raw_log.land_files(store, folder)


def bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw log after appending the delivered responses."""
    store = Store.from_export(spark, data_dir)
    load.log_responses(store, _read_responses(spark, data_dir))
    return store.raw_log.read().selectExpr(
        "* EXCEPT (response_json)",
        "CAST(length(response_json) AS BIGINT) AS json_length",
    )


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected price entry and report, with its source, reject reason and raw content."""
    store = Store.create(spark)
    responses = _read_responses(spark, data_dir)

    def quarantine_rejects(feed: str) -> DataFrame:
        table = store.quarantine(feed)
        table.append_new(
            get_rejected_records(
                build_feed_records(classify(filter_by_feeds(responses, feed)), feed)
            )
        )
        return table.read()

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(quarantine_rejects, feed) for feed in FEEDS)),
    )


def ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price table after loading every price response."""
    store = Store.from_export(spark, data_dir)
    load.ingest(store, _read_responses(spark, data_dir), [PRICE_FEED])
    return _read_facts_with_stock(store, PRICE_FEED).select(
        "ticker", "price_date", "company_name", "should_fetch", *BAR
    )


def ingest_balance_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statement table after loading every statement response."""
    store = Store.from_export(spark, data_dir)
    load.ingest(store, _read_responses(spark, data_dir), [STATEMENT_FEED])
    return _read_facts_with_stock(store, STATEMENT_FEED).select(
        *_STATEMENT_TICKER_KEY, "company_name", "should_fetch", *STATEMENT_VALUES
    )


def replay_bronze_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price table rebuilt from the raw log, with each price's source log id."""
    store = Store.from_export(spark, data_dir)
    load.replay(store, [PRICE_FEED])
    return _read_facts_with_stock(store, PRICE_FEED).select(
        "ticker", "price_date", *BAR, "source_id", "should_fetch"
    )


def replay_bronze_balance_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statement table rebuilt from the raw log, with each statement's source log id."""
    store = Store.from_export(spark, data_dir)
    load.replay(store, [STATEMENT_FEED])
    return _read_facts_with_stock(store, STATEMENT_FEED).select(
        *_STATEMENT_TICKER_KEY, *STATEMENT_VALUES, "source_id", "should_fetch"
    )


def upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price table after merging the staged writes, with each row's merge result."""
    return _merge_staged_writes(spark, data_dir, PRICE_FEED, "staged_prices")


def upsert_balance_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statement table after merging the staged writes, with each row's merge result."""
    return _merge_staged_writes(
        spark, data_dir, STATEMENT_FEED, "staged_balance_sheets"
    )


def sync_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both gold snapshots after a manual sync of all tracked stocks."""
    store = Store.from_export(spark, data_dir)
    sync.sync_tracked(store, _read_responses(spark, data_dir))
    return gold.read_published_series(store)


def sync_due_prices(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each stock's outcome, sync timestamp and price stats after the nightly price sync."""
    store = Store.from_export(spark, data_dir)
    outcomes = sync.sync_due(
        store, _read_responses(spark, data_dir), PRICE_FEED, run_at
    )
    prices = store.prices.read()
    price_stats = prices.groupBy("stock_id").agg(
        F.expr("count(*) AS price_rows"),
        F.expr("max(price_date) AS latest_date"),
        F.expr("max_by(close_price, price_date) AS latest_close"),
    )
    return (
        outcomes.join(_stocks(store), "ticker")
        .join(price_stats, "stock_id", "left")
        .fillna(0, ["price_rows"])
        .select("ticker", "outcome", "last_price_sync_at", *price_stats.columns[1:])
    )


def sync_due_balance_sheets(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each stock's outcome, sync timestamp and statement stats after the weekly statement sync."""
    store = Store.from_export(spark, data_dir)
    outcomes = sync.sync_due(
        store, _read_responses(spark, data_dir), STATEMENT_FEED, run_at
    )
    statements = store.statements.read().withColumn(
        "quarter", F.expr("if(period_type = 'Quarterly', fiscal_date_ending, NULL)")
    )
    statement_stats = statements.groupBy("stock_id").agg(
        F.expr("count_if(period_type = 'Annual') AS annual_rows"),
        F.expr("count(quarter) AS quarterly_rows"),
        F.expr("max(quarter) AS latest_quarter"),
        F.expr("max_by(total_assets, quarter) AS latest_assets"),
    )
    return (
        outcomes.join(_stocks(store), "ticker")
        .join(statement_stats, "stock_id", "left")
        .fillna(0, ["annual_rows", "quarterly_rows"])
        .select(
            "ticker",
            "outcome",
            "last_balance_sheet_sync_at",
            *statement_stats.columns[1:],
        )
    )


def resume_price_sync(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each stock's row counts and sync state after interrupting and rerunning a nightly sync."""
    store = Store.from_export(spark, data_dir)
    store = sync.run_recovery_drill(
        store, _read_responses(spark, data_dir), PRICE_FEED, run_at
    )
    stocks = _with_counts(
        _with_counts(_stocks(store), "stock_id", price_rows=store.prices.read()),
        "ticker",
        log_rows=store.raw_log.read(),
        quarantined_rows=store.quarantine(PRICE_FEED).read(),
    )
    return stocks.selectExpr(
        "ticker",
        "log_rows",
        "quarantined_rows",
        "price_rows",
        "last_price_sync_at",
        f"{is_due(PRICE_FEED, run_at)} AS still_due",
    )


def apply_watchlist_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist after applying the pending track and untrack requests."""
    store = Store.from_export(spark, data_dir)
    watchlist.apply_requests(store, read_table(spark, data_dir, "watchlist_requests"))
    return store.stocks.read().selectExpr("ticker", "* EXCEPT (ticker)")


def track_and_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update and sync the watchlist, then return each stock's latest close and annual assets."""
    store = Store.from_export(spark, data_dir)
    watchlist.apply_requests(store, read_table(spark, data_dir, "watchlist_requests"))
    sync.sync_tracked(store, _read_responses(spark, data_dir))
    latest_prices = gold.read_published_prices(store).select(
        "ticker", "price_date", "close_price", "volume"
    )
    annual_assets = gold.read_published_statements(store, "Annual").selectExpr(
        "ticker", "fiscal_date_ending AS annual_date", "total_assets"
    )
    stocks = store.stocks.read().select("ticker", "company_name", "should_fetch")
    return stocks.join(latest_prices, "ticker", "left").join(
        annual_assets, "ticker", "left"
    )


def purge_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the purge requests and return each stock's deleted and remaining row counts."""
    store = Store.from_export(spark, data_dir)
    before = _with_counts(
        _stocks(store),
        "stock_id",
        prices=store.prices.read(),
        statements=store.statements.read(),
    )
    watchlist.purge(store, read_table(spark, data_dir, "watchlist_requests"))
    after = _with_counts(
        before,
        "stock_id",
        listed=_stocks(store),
        prices_left=store.prices.read(),
        statements_left=store.statements.read(),
    )
    return after.selectExpr(
        "stock_id",
        "ticker",
        "listed = 0 AS purged",
        "prices - prices_left AS prices_removed",
        "prices_left",
        "statements - statements_left AS statements_removed",
        "statements_left",
    )


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh both gold snapshots from the fact tables and return them."""
    store = Store.from_export(spark, data_dir)
    gold.refresh(store)
    return gold.read_published_series(store)


def gold_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published snapshot of each stock's latest price."""
    store = Store.from_export(spark, data_dir)
    gold.refresh_prices(store)
    return gold.read_published_prices(store)


def gold_latest_balance_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published snapshot of each stock's latest statement per period type."""
    store = Store.from_export(spark, data_dir)
    gold.refresh_statements(store)
    return gold.read_published_statements(store, None)


def gold_balances_by_period(
    spark: SparkSession, data_dir: str, period: str = "annual"
) -> DataFrame:
    """Return the statement snapshot for one period type, unaffected by a merge run after the refresh."""
    store = Store.from_export(spark, data_dir)
    gold.refresh_statements(store)
    merge_writes(
        store, STATEMENT_FEED, read_table(spark, data_dir, "staged_balance_sheets")
    )
    return gold.read_published_statements(store, period)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price snapshot updated incrementally from the staged writes, with each stock's `change_kind`."""
    store = Store.from_export(spark, data_dir)
    gold.refresh_prices(store)
    changes = gold.update_price_snapshot(
        store, read_table(spark, data_dir, "staged_prices")
    )
    return (
        gold.read_published_prices(store)
        .join(changes.select("ticker", "change_kind"), "ticker", "left")
        .fillna("unchanged", ["change_kind"])
    )


def bronze_archive(
    spark: SparkSession, data_dir: str, before: datetime = DEFAULT_ARCHIVE_CUTOFF
) -> DataFrame:
    """Archive old raw responses and return the manifest of the archive and live tiers."""
    store = Store.from_export(spark, data_dir)
    raw_log.archive(store, before)
    return raw_log.build_manifest(store)


def retrofit_balance_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statement table with a backfilled `treasury_stock` column and each value's source log id."""
    store = Store.from_export(spark, data_dir)
    backfilled = raw_log.add_measure(store, "treasury_stock", "treasuryStock")
    return backfilled.drop(*LINEAGE).withColumnRenamed("filled_from", "source_id")
