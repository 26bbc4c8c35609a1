"""Views over the fact tables.

Facts are reduced per stock before being joined to the watchlist, so the join stays small whether or
not Spark broadcasts the watchlist.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.text import equals_ignore_case
from quotelake.operators.ranking import last_per_key, top_per_key
from quotelake.schemas import BAR, HEADLINE_MEASURES, PRICE_KEY, STATEMENT_KEY, TOTALS
from quotelake.watchlist.schedule import tracked


def with_stock(facts: DataFrame, stocks: DataFrame) -> DataFrame:
    """Add ticker, company name and tracking flag. Facts with no matching stock are dropped."""
    stock_lookup = stocks.selectExpr(
        "id AS stock_id", "ticker", "company_name", "should_fetch"
    )
    return stock_lookup.join(facts, "stock_id")


def get_latest_prices(prices: DataFrame) -> DataFrame:
    """Return the latest price row per stock."""
    return last_per_key(prices.select(*PRICE_KEY, *BAR), ["stock_id"], ["price_date"])


def get_latest_statements(statements: DataFrame) -> DataFrame:
    """Return the headline measures of the latest statement per stock and period type."""
    projected = statements.select(
        *STATEMENT_KEY, "reported_currency", *HEADLINE_MEASURES
    )
    return last_per_key(projected, ["stock_id", "period_type"], ["fiscal_date_ending"])


def latest_prices(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Build the price snapshot: the latest price per stock, including untracked stocks."""
    return with_stock(get_latest_prices(prices), stocks).drop("should_fetch")


def latest_statements(statements: DataFrame, stocks: DataFrame) -> DataFrame:
    """Build the statement snapshot, including untracked stocks."""
    return with_stock(get_latest_statements(statements), stocks).select(
        "stock_id",
        "ticker",
        "company_name",
        "fiscal_date_ending",
        "period_type",
        "reported_currency",
        *HEADLINE_MEASURES,
    )


def recent_prices(prices: DataFrame, stocks: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest `limit` prices per tracked stock, with `row_rank` 1 for the most recent."""
    latest = top_per_key(
        prices, ["stock_id"], [F.desc("price_date")], limit, "row_rank"
    )
    return with_stock(latest, tracked(stocks)).select(
        "ticker", "row_rank", "price_date", *BAR
    )


def recent_statements(
    statements: DataFrame, stocks: DataFrame, period_type: str, limit: int
) -> DataFrame:
    """Return the latest `limit` statements of the given period type per tracked stock."""
    period_statements = statements.filter(F.col("period_type") == period_type)
    latest = top_per_key(
        period_statements, ["stock_id"], [F.desc("fiscal_date_ending")], limit
    )
    return with_stock(latest, tracked(stocks)).select(
        "ticker", "period_type", "fiscal_date_ending", "reported_currency", *TOTALS
    )


def peak_days(
    prices: DataFrame, stocks: DataFrame, ticker: str | None = None
) -> DataFrame:
    """Return the first day each tracked stock reached its all-time high, optionally for one ticker."""
    selected_stocks = tracked(stocks)
    if ticker:
        selected_stocks = selected_stocks.filter(equals_ignore_case("ticker", ticker))
        prices = prices.join(
            selected_stocks.selectExpr("id AS stock_id"), "stock_id", "left_semi"
        )
    output_columns = ("price_date", "high_price", "close_price", "volume")
    peaks = top_per_key(prices, ["stock_id"], [F.desc("high_price"), "price_date"], 1)
    return with_stock(peaks, selected_stocks).select("ticker", *output_columns)


def newest_calls(calls: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` API calls, newest first, with null timestamps last."""
    return calls.orderBy(F.desc("extracted_at"), F.desc("id")).limit(limit)


def log_tail(raw_log: DataFrame, limit: int) -> DataFrame:
    """Return the latest raw responses. Ids are collected first to avoid reading most response bodies."""
    latest_ids = newest_calls(raw_log, limit).agg(F.collect_list("id")).first()[0]
    responses = raw_log.filter(F.col("id").isin(latest_ids))
    projected = responses.select(
        "id", "api_called", "ticker", "status", "extracted_at", "response_json"
    )
    return newest_calls(projected, limit)


def prices_tail(
    prices: DataFrame, stocks: DataFrame, limit: int, narrowed: bool = False
) -> DataFrame:
    """Return the latest prices across all stocks, breaking ties by ticker.

    Set `narrowed` if `prices` is already filtered to the latest dates, to skip the date search and scan it once.
    """
    return _tail(prices, stocks, limit, "price_date", narrowed=narrowed).select(
        "ticker", "price_date", *BAR
    )


def statements_tail(statements: DataFrame, stocks: DataFrame, limit: int) -> DataFrame:
    """Return the latest statements across all stocks, breaking ties by ticker and period type."""
    return _tail(statements, stocks, limit, "fiscal_date_ending", "period_type").select(
        "ticker", "fiscal_date_ending", "period_type", "reported_currency", *TOTALS
    )


def _tail(
    facts: DataFrame,
    stocks: DataFrame,
    limit: int,
    date_col: str,
    *tiebreakers: str,
    narrowed: bool = False
) -> DataFrame:
    joined = (
        with_stock(facts, stocks)
        if narrowed
        else _join_stocks_on_latest_dates(facts, stocks, limit, date_col)
    )
    return joined.orderBy(F.desc(date_col), "ticker", *tiebreakers).limit(limit)


def _join_stocks_on_latest_dates(
    facts: DataFrame, stocks: DataFrame, limit: int, date_col: str
) -> DataFrame:
    """Join the latest facts to stocks, widening the date range until at least `limit` rows match."""
    joined = with_stock(facts, stocks)
    # Collects only one row per calendar day.
    daily_counts = sorted(
        facts.filter(F.col(date_col).isNotNull()).groupBy(date_col).count().collect(),
        reverse=True,
    )
    cumulative_count, target_count = 0, limit
    for start_date, count in daily_counts:
        cumulative_count += count
        if cumulative_count >= target_count:
            latest = joined.filter(F.col(date_col) >= start_date)
            target_count = 2 * cumulative_count
            if latest.count() >= limit:
                return latest
    return joined
