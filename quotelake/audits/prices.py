"""Checks for stored prices that are missing, stale, implausible or inconsistent with the raw log."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.feeds.prices import build_price_records
from quotelake.feeds.records import get_latest_valid_records
from quotelake.feeds.responses import get_logged_payloads
from quotelake.functions.series import STOCK_WINDOW
from quotelake.functions.times import timestamp_literal, start_of_day
from quotelake.schemas import BAR, PRICE_FEED, PRICES
from quotelake.serving.views import with_stock
from quotelake.watchlist.schedule import tracked


def build_trading_calendar(prices: DataFrame) -> DataFrame:
    """Return the distinct price dates with their sequence number and previous and next trading days.

    With at most one row per calendar day, this is small enough for an unpartitioned window and a broadcast.
    """
    return F.broadcast(
        prices.select("price_date")
        .distinct()
        .selectExpr(
            "price_date",
            "count(*) OVER (ORDER BY price_date) AS day_no",
            "count(*) OVER () AS day_count",
            "lag(price_date) OVER (ORDER BY price_date) AS day_before",
            "lead(price_date) OVER (ORDER BY price_date) AS day_after",
        )
    )


def find_lagging_stocks(
    prices: DataFrame, stocks: DataFrame, run_at: datetime, min_days_behind: int = 3
) -> DataFrame:
    """Find tracked stocks that have no prices or lag by at least `min_days_behind` trading days.

    `looks_synced` flags a sync timestamp on or after the day before the run, as happens on vendor errors.
    """
    stock_lag = (
        prices.groupBy("stock_id")
        .agg(F.expr("max(price_date) AS price_date"))
        .join(build_trading_calendar(prices), "price_date")
        .selectExpr(
            "stock_id AS id",
            "price_date AS latest_date",
            "day_count - day_no AS days_behind",
        )
    )
    sync_cutoff = timestamp_literal(start_of_day(run_at) - timedelta(days=1))
    return (
        tracked(stocks)
        .join(stock_lag, "id", "left")
        .filter(f"latest_date IS NULL OR days_behind >= {int(min_days_behind)}")
        .selectExpr(
            "ticker",
            "latest_date",
            "days_behind",
            "last_price_sync_at",
            f"(last_price_sync_at >= {sync_cutoff}) IS TRUE AS looks_synced",
        )
    )


def find_price_gaps(prices: DataFrame) -> DataFrame:
    """Find ranges of missing trading days between consecutive rows of each stock."""
    return (
        prices.join(build_trading_calendar(prices), "price_date")
        .selectExpr(
            "stock_id",
            f"lag(day_after) OVER ({STOCK_WINDOW}) AS first_missing",
            "day_before AS last_missing",
            f"day_no - lag(day_no) OVER ({STOCK_WINDOW}) - 1 AS missing_days",
        )
        .filter("missing_days > 0")
    )


def flag_implausible_prices(prices: DataFrame) -> DataFrame:
    """Flag anomalies in prices that passed validation, returning one row per price and `flag`."""
    min_close = "least(close_price, previous_close)"
    max_close = "greatest(close_price, previous_close)"
    flag_predicates = {
        "zero_price": f"least({', '.join(PRICES)}) <= 0",
        "outside_range": """least(open_price, close_price) < low_price
                            OR greatest(open_price, close_price) > high_price""",
        "wide_range": "low_price > 0 AND high_price > low_price + low_price",
        "jump": f"{min_close} > 0 AND {max_close} >= 1.5 * {min_close}",
    }
    flag_exprs = ", ".join(
        f"if({predicate}, '{flag}', NULL)"
        for flag, predicate in flag_predicates.items()
    )
    return (
        prices.selectExpr(
            "*", f"lag(close_price) OVER ({STOCK_WINDOW}) AS previous_close"
        )
        .selectExpr(
            "stock_id",
            "price_date",
            f"explode(array({flag_exprs})) AS flag",
            "close_price",
            "previous_close",
        )
        .filter("flag IS NOT NULL")
    )


def reconcile_with_raw_log(
    raw_log: DataFrame, prices: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Return the discrepancies between the stored prices and a replay of the raw log.

    A stored row missing from the log is reported only if it falls within its ticker's logged date range.
    """
    bar_struct = f"struct({', '.join(BAR)})"
    key_cols = ["ticker", "price_date"]
    logged_prices = get_latest_valid_records(
        build_price_records(get_logged_payloads(raw_log, PRICE_FEED)), PRICE_FEED
    )
    stored_prices = with_stock(prices, stocks).selectExpr(
        *key_cols, f"{bar_struct} AS stored"
    )
    date_bound = "{}(if(logged IS NULL, NULL, price_date)) OVER (PARTITION BY ticker)"
    return (
        logged_prices.selectExpr(*key_cols, f"{bar_struct} AS logged")
        .unionByName(stored_prices, allowMissingColumns=True)
        # Both inputs are already unique by ticker and date, so one shuffle covers all remaining steps.
        .repartition("ticker")
        .groupBy(*key_cols)
        .agg(F.expr("max(logged) AS logged"), F.expr("max(stored) AS stored"))
        .selectExpr(
            "*",
            f"price_date BETWEEN {date_bound.format('min')} AND {date_bound.format('max')} AS in_span",
        )
        .filter("in_span AND NOT (logged <=> stored)")
        .join(stocks.select("ticker", "id"), "ticker", "left")
        .selectExpr(
            *key_cols,
            """CASE WHEN id IS NULL THEN 'unknown_stock'
                    WHEN stored IS NULL THEN 'not_stored'
                    WHEN logged IS NULL THEN 'not_logged'
                    ELSE 'different' END AS finding""",
            "logged.close_price AS logged_close",
            "stored.close_price AS stored_close",
            "logged.volume AS logged_volume",
            "stored.volume AS stored_volume",
        )
    )
