"""Stored facts formatted for display."""

from pyspark.sql import DataFrame

from quotelake.functions.numbers import format_amount, format_count, format_price
from quotelake.schemas import PRICES
from quotelake.serving.views import with_stock


def format_prices(prices: DataFrame, stocks: DataFrame) -> DataFrame:
    """Join prices to stocks and format them as dollars and cents."""
    return with_stock(prices, stocks).selectExpr(
        "ticker",
        "price_date",
        "company_name",
        "should_fetch",
        *(
            f"{format_price(column)} AS {column.removesuffix('price')}text"
            for column in PRICES
        ),
        f"{format_count('volume')} AS volume_text",
    )


def format_statements(statements: DataFrame, stocks: DataFrame) -> DataFrame:
    """Join statements to stocks and format the totals, using a dollar sign regardless of currency."""
    return with_stock(statements, stocks).selectExpr(
        "ticker",
        "fiscal_date_ending",
        "period_type",
        "company_name",
        "reported_currency",
        f"{format_amount('total_assets')} AS assets_text",
        f"{format_amount('total_liabilities')} AS liabilities_text",
        f"{format_amount('total_shareholder_equity')} AS equity_text",
    )


def format_closes(snapshot: DataFrame) -> DataFrame:
    """Format the closing price and volume of each row in the price snapshot."""
    return snapshot.selectExpr(
        "ticker",
        "company_name",
        "price_date",
        f"{format_price('close_price')} AS close_text",
        f"{format_count('volume')} AS volume_text",
    )
