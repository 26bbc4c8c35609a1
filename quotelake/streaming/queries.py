"""Backfill each streaming job from an export in several micro-batches, restarting after each one.

Every result is read back from the job's persisted output.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotelake.plans import gold
from quotelake.schemas import BAR, TOTALS
from quotelake.serving.views import with_stock
from quotelake.sources.exports import DEFAULT_RUN_TIME, read_table, read_tables
from quotelake.sources.store import Store
from quotelake.streaming import boards, calls, ingest, prices, waits
from quotelake.streaming.runner import backfill


def _read_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_api_responses")


def _read_staged_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staged_prices")


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full raw log into the two existing fact tables and return their union."""
    store = Store.from_export(spark, data_dir)
    backfill(ingest.ingest_stream, store, _read_raw_log(spark, data_dir))
    prices_df = store.prices.read().selectExpr(
        "stock_id", "'Daily' AS series", "price_date AS row_date", *BAR
    )
    statements_df = store.statements.read().selectExpr(
        "stock_id",
        "period_type AS series",
        "fiscal_date_ending AS row_date",
        "reported_currency",
        *TOTALS
    )
    facts_df = prices_df.unionByName(statements_df, allowMissingColumns=True)
    return with_stock(facts_df, store.stocks.read()).select(
        "ticker",
        "series",
        "row_date",
        "should_fetch",
        *BAR,
        "reported_currency",
        *TOTALS
    )


def dashboard_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged price writes and return the dashboard of tracked stocks."""
    store = Store.from_export(spark, data_dir)
    backfill(boards.dashboard_stream, store, _read_staged_prices(spark, data_dir))
    if not boards.dashboard_table(store).exists():
        boards.refresh_dashboard(store)
    return boards.dashboard_table(store).read().drop("row_json")


def layer_status_feed(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Stream the raw log's price responses and return the status view of all layers."""
    store = Store.from_export(spark, data_dir)
    backfill(
        partial(boards.layer_status_stream, run_at=run_at),
        store,
        _read_raw_log(spark, data_dir),
    )
    if not boards.layer_status_table(store).exists():
        gold.refresh_prices(store)
        boards.refresh_layer_status(store, run_at)
    return boards.layer_status_table(store).read().drop("row_json")


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged price writes and return each stock's latest one from the emitted changes."""
    store = Store.create(spark)
    backfill(prices.latest_price_stream, store, _read_staged_prices(spark, data_dir))
    return prices.current_latest_prices(store)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all staged price writes and return the active alerts for moves of 5 percent or more."""
    store = Store.from_export(spark, data_dir)
    backfill(prices.alert_stream, store, _read_staged_prices(spark, data_dir))
    return (
        prices.standing_alerts(store)
        .read()
        .select(
            "ticker",
            "price_date",
            "previous_date",
            "previous_close",
            "close_price",
            "direction",
        )
    )


def stream_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return API error rates per feed over one-hour sliding windows, to detect rate limits and outages."""
    store = Store.create(spark)
    backfill(
        calls.error_rate_stream,
        store,
        _read_raw_log(spark, data_dir).drop("response_json"),
    )
    return calls.error_rate_table(store).read()


def stream_call_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize vendor API calls by ticker, to detect retry storms that exhaust the API quota."""
    store = Store.create(spark)
    backfill(
        calls.session_stream,
        store,
        _read_raw_log(spark, data_dir).drop("response_json"),
    )
    return calls.session_table(store).read().drop("last_id", "batch_id")


def stream_first_load_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track request with the next successful price response and the latency between them."""
    store = Store.create(spark)
    tables = read_tables(spark, data_dir, "watchlist_requests", "vendor_responses")
    backfill(waits.wait_stream, store, *tables)
    return waits.wait_table(store).read()
