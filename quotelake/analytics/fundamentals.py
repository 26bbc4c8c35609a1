"""Financial ratios from statements, and valuations that combine statements with prices."""

from pyspark.sql import DataFrame

from quotelake.analytics.returns import filter_positive_closes
from quotelake.functions.numbers import safe_divide
from quotelake.operators.asof import asof_join
from quotelake.schemas import STATEMENT_KEY


def compute_valuations(prices: DataFrame, statements: DataFrame) -> DataFrame:
    """Compute daily market cap and price-to-book using an as-of join to the latest quarter end.

    Prices are assumed to be in USD, so price-to-book is null unless the statement is also in USD.
    """
    quarterly_statements = statements.filter("period_type = 'Quarterly'").selectExpr(
        "stock_id",
        "fiscal_date_ending AS price_date",
        "if(shares_outstanding > 0, shares_outstanding, NULL) AS shares",
        "if(reported_currency = 'USD', total_shareholder_equity, NULL) AS equity",
    )
    closes = filter_positive_closes(prices).select(
        "stock_id", "price_date", "close_price"
    )
    market_cap_expr = "CAST(close_price AS DOUBLE) * before.shares"
    return asof_join(
        closes, quarterly_statements, "stock_id", "price_date", same_day="before"
    ).selectExpr(
        *closes.columns,
        "before.price_date AS fiscal_date_ending",
        f"{market_cap_expr} AS market_cap",
        f"{safe_divide(market_cap_expr, 'before.equity')} AS price_to_book",
    )


def compute_financial_ratios(statements: DataFrame) -> DataFrame:
    """Compute liquidity and leverage ratios, and asset growth versus the same month of the prior year."""
    prior_year_window = """PARTITION BY stock_id, period_type
        ORDER BY year(fiscal_date_ending) * 12 + month(fiscal_date_ending)
        RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING"""
    prior_year_expr = f"max_by(struct(reported_currency, total_assets), fiscal_date_ending) OVER ({prior_year_window})"
    growth_expr = f"{safe_divide('total_assets', 'earlier.total_assets')} - 1"
    return statements.selectExpr("*", f"{prior_year_expr} AS earlier").selectExpr(
        *STATEMENT_KEY,
        f"{safe_divide('total_current_assets', 'total_current_liabilities')} AS current_ratio",
        f"{safe_divide('cash_and_short_term_investments', 'total_current_liabilities')} AS cash_ratio",
        f"{safe_divide('total_liabilities', 'total_shareholder_equity')} AS liabilities_to_equity",
        f"if(reported_currency = earlier.reported_currency, {growth_expr}, NULL) AS asset_growth",
    )
