"""Views and dry-run updates of an export's watchlist. None of them writes to a store."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quotelake.feeds.records import (
    get_finished_tickers,
    get_latest_outcomes,
    build_feed_records,
    valid,
)
from quotelake.feeds.responses import classify, filter_by_feeds
from quotelake.schemas import FEEDS, PRICE_FEED, STATEMENT_FEED
from quotelake.sources.exports import DEFAULT_RUN_TIME, read_table
from quotelake.sources.scratch import materialize
from quotelake.watchlist import edits, history, schedule


def _stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dim_stocks")


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlist_requests")


def _read_feed_records(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    responses = filter_by_feeds(read_table(spark, data_dir, "vendor_responses"), feed)
    return build_feed_records(classify(responses), feed, keep_empty=True)


def tracked_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stocks that the sync jobs fetch."""
    return schedule.tracked(_stocks(spark, data_dir)).select(
        "ticker", "company_name", "should_fetch"
    )


def stocks_due_price_sync(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the tracked stocks whose prices haven't been synced on the UTC run date."""
    stocks = schedule.get_due_stocks(_stocks(spark, data_dir), PRICE_FEED, run_at)
    return stocks.select("ticker", "company_name")


def stocks_due_balance_sync(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the tracked stocks whose statements haven't been synced on the UTC run date."""
    stocks = schedule.get_due_stocks(_stocks(spark, data_dir), STATEMENT_FEED, run_at)
    return stocks.select("ticker", "company_name")


def sync_work_list(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each tracked stock with flags for which of its two feeds are due for a sync."""
    return schedule.build_work_list(_stocks(spark, data_dir), run_at)


def track_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist with only the track requests applied."""
    requests = _read_requests(spark, data_dir).filter("request_type = 'track'")
    return edits.apply_requests(_stocks(spark, data_dir), requests)


def untrack_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watchlist with only the untrack requests applied."""
    requests = _read_requests(spark, data_dir).filter("request_type = 'untrack'")
    return edits.apply_requests(_stocks(spark, data_dir), requests)


def _mark_synced(
    spark: SparkSession, data_dir: str, feed: str, run_at: datetime
) -> DataFrame:
    finished_tickers = get_finished_tickers(
        get_latest_outcomes(_read_feed_records(spark, data_dir, feed))
    )
    return schedule.mark_synced(
        _stocks(spark, data_dir), finished_tickers, feed, run_at
    )


def mark_price_synced(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the watchlist, updating the price sync time where the latest price call finished."""
    return _mark_synced(spark, data_dir, PRICE_FEED, run_at)


def mark_balance_synced(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the watchlist, updating the statement sync time where the latest statement call finished."""
    return _mark_synced(spark, data_dir, STATEMENT_FEED, run_at)


def resolve_stock_ids(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the watchlist, ensuring every ticker with a valid record has an id and is tracked."""
    ticker_dfs = (
        valid(_read_feed_records(spark, data_dir, feed)).select("ticker")
        for feed in FEEDS
    )
    incoming_tickers = materialize(reduce(DataFrame.union, ticker_dfs).distinct())
    return edits.resolve_stocks(
        _stocks(spark, data_dir), incoming_tickers, run_at
    ).selectExpr("ticker", "* EXCEPT (ticker)")


def watchlist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracking periods for each ticker."""
    return history.build_tracking_periods(
        _stocks(spark, data_dir), _read_requests(spark, data_dir)
    )
