"""Read queries that run directly against exported tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.serving import boards, reports, views
from quotelake.sources.exports import read_table, read_tables

_PRICE_TABLES = ("fact_daily_prices", "dim_stocks")
_STATEMENT_TABLES = ("fact_balance_sheets", "dim_stocks")


def prices_with_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all prices joined with their stock's ticker, company name and tracking flag."""
    return views.with_stock(*read_tables(spark, data_dir, *_PRICE_TABLES))


def balance_sheets_with_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all statements joined with their stock's ticker, company name and tracking flag."""
    return views.with_stock(*read_tables(spark, data_dir, *_STATEMENT_TABLES))


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's latest price, which may be newer than the published snapshot."""
    return views.latest_prices(*read_tables(spark, data_dir, *_PRICE_TABLES)).drop(
        "stock_id"
    )


def latest_balance_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's latest statements, which may be newer than the published snapshot."""
    return views.latest_statements(
        *read_tables(spark, data_dir, *_STATEMENT_TABLES)
    ).drop("stock_id")


def recent_prices(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the latest `limit` prices per tracked stock, ordered by ticker, then date descending."""
    recent = views.recent_prices(*read_tables(spark, data_dir, *_PRICE_TABLES), limit)
    return recent.drop("row_rank").orderBy("ticker", F.desc("price_date"))


def recent_balance_sheets(
    spark: SparkSession, data_dir: str, period_type: str = "Quarterly", limit: int = 4
) -> DataFrame:
    """Return the latest `limit` statements of the given period type per tracked stock."""
    recent = views.recent_statements(
        *read_tables(spark, data_dir, *_STATEMENT_TABLES), period_type, limit
    )
    return recent.orderBy("ticker", F.desc("fiscal_date_ending"))


def peak_price_days(
    spark: SparkSession, data_dir: str, ticker: str | None = None
) -> DataFrame:
    """Return the day of each tracked stock's all-time high, highest first, optionally for one ticker."""
    peaks = views.peak_days(*read_tables(spark, data_dir, *_PRICE_TABLES), ticker)
    return peaks.orderBy(F.desc("high_price"), "ticker")


def bronze_tail(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the latest raw responses, for diagnostics."""
    return views.log_tail(read_table(spark, data_dir, "bronze_api_responses"), limit)


def bronze_tail_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price responses among the three latest responses across all feeds."""
    return boards.get_latest_price_calls(
        bronze_tail(spark, data_dir, boards.LATEST_RESPONSES_LIMIT)
    )


def silver_prices_tail(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the latest prices across all stocks, for diagnostics."""
    return views.prices_tail(*read_tables(spark, data_dir, *_PRICE_TABLES), limit)


def silver_balances_tail(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the latest statements across all stocks and period types, for diagnostics."""
    return views.statements_tail(
        *read_tables(spark, data_dir, *_STATEMENT_TABLES), limit
    )


def price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored prices, formatted for display."""
    return reports.format_prices(*read_tables(spark, data_dir, *_PRICE_TABLES))


def balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's total assets, liabilities and equity, formatted for display."""
    return reports.format_statements(*read_tables(spark, data_dir, *_STATEMENT_TABLES))
