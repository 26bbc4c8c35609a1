"""Sync scheduling for stocks. A feed is due once per UTC calendar day, however often its job runs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.text import upper_case
from quotelake.functions.times import timestamp_literal, start_of_day
from quotelake.schemas import PRICE_FEED, STATEMENT_FEED

SYNC_COLUMNS = {
    PRICE_FEED: "last_price_sync_at",
    STATEMENT_FEED: "last_balance_sheet_sync_at",
}


def tracked(stocks: DataFrame) -> DataFrame:
    """Return the tracked stocks. A null `should_fetch` is treated as untracked."""
    return stocks.filter("should_fetch")


def is_due(feed: str, run_at: datetime) -> str:
    """Return a SQL predicate, never null, that matches tracked stocks not yet synced on the run date."""
    sync_col = SYNC_COLUMNS[feed]
    is_stale = (
        f"{sync_col} IS NULL OR {sync_col} < {timestamp_literal(start_of_day(run_at))}"
    )
    return f"(should_fetch IS TRUE AND ({is_stale}))"


def get_due_stocks(stocks: DataFrame, feed: str, run_at: datetime) -> DataFrame:
    return stocks.filter(is_due(feed, run_at))


def build_work_list(stocks: DataFrame, run_at: datetime) -> DataFrame:
    """Return each tracked stock with flags for whether its price and statement syncs are due."""
    return tracked(stocks).selectExpr(
        "ticker",
        "company_name",
        f"{is_due(PRICE_FEED, run_at)} AS price_due",
        f"{is_due(STATEMENT_FEED, run_at)} AS balance_due",
    )


def mark_synced(
    stocks: DataFrame, tickers: DataFrame, feed: str, run_at: datetime
) -> DataFrame:
    """Set a feed's sync time to `run_at` for the given tickers (case-insensitive), ignoring unknown ones."""
    sync_col = SYNC_COLUMNS[feed]
    synced_tickers = tickers.selectExpr(
        f"{upper_case('ticker')} AS ticker", "true AS synced"
    ).distinct()
    return (
        stocks.join(synced_tickers, "ticker", "left")
        .withColumn(
            sync_col, F.expr(f"if(synced, {timestamp_literal(run_at)}, {sync_col})")
        )
        .select(*stocks.columns)
    )
