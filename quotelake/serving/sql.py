"""DuckDB SQL reference implementations of this package's queries, used for comparison in tests."""

from quotelake.feeds.sql import BAR_COLUMNS, render_each

TOTAL_COLUMNS = "total_assets, total_liabilities, total_shareholder_equity"
HEADLINE_COLUMNS = (
    f"reported_currency, {TOTAL_COLUMNS}, retained_earnings, shares_outstanding"
)

PRICES_WITH_STOCK = """
SELECT stock_id, ticker, company_name, should_fetch, p.* EXCLUDE (stock_id)
FROM fact_daily_prices p JOIN dim_stocks ON id = stock_id
"""

STATEMENTS_WITH_STOCK = """
SELECT stock_id, ticker, company_name, should_fetch, b.* EXCLUDE (stock_id)
FROM fact_balance_sheets b JOIN dim_stocks ON id = stock_id
"""


def latest_prices(prices_query: str) -> str:
    """Build SQL for each stock's latest price. The input query must include ticker and company name."""
    return f"""
    SELECT ticker, company_name, price_date, {BAR_COLUMNS} FROM ({prices_query})
    QUALIFY price_date = max(price_date) OVER (PARTITION BY ticker)
    """


def latest_statements(statements_query: str) -> str:
    """Build SQL for each stock's latest statements. The input query must include ticker and company name."""
    return f"""
    SELECT ticker, company_name, fiscal_date_ending, period_type, {HEADLINE_COLUMNS}
    FROM ({statements_query})
    QUALIFY fiscal_date_ending = max(fiscal_date_ending) OVER (PARTITION BY ticker, period_type)
    """


LATEST_PRICES = latest_prices(PRICES_WITH_STOCK)

LATEST_STATEMENTS = latest_statements(STATEMENTS_WITH_STOCK)

RECENT_PRICES = f"""
SELECT ticker, price_date, {BAR_COLUMNS} FROM ({PRICES_WITH_STOCK}) WHERE should_fetch
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY price_date DESC) <= 10
ORDER BY ticker, price_date DESC
"""

RECENT_STATEMENTS = f"""
SELECT ticker, period_type, fiscal_date_ending, reported_currency, {TOTAL_COLUMNS}
FROM ({STATEMENTS_WITH_STOCK}) WHERE should_fetch AND period_type = 'Quarterly'
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fiscal_date_ending DESC) <= 4
ORDER BY ticker, fiscal_date_ending DESC
"""

PEAK_DAYS = f"""
SELECT ticker, price_date, high_price, close_price, volume
FROM ({PRICES_WITH_STOCK}) WHERE should_fetch
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY high_price DESC, price_date) = 1
ORDER BY high_price DESC, ticker
"""

LOG_TAIL = """
SELECT id, api_called, ticker, status, extracted_at, response_json FROM bronze_api_responses
ORDER BY extracted_at DESC NULLS LAST, id DESC LIMIT 20
"""

LATEST_PRICE_CALLS = f"""
SELECT *, (row_number() OVER (ORDER BY extracted_at DESC NULLS LAST, id DESC))::INT AS row_rank
FROM ({LOG_TAIL}) QUALIFY row_rank <= 3 AND api_called = 'TIME_SERIES_DAILY'
"""

PRICES_TAIL = f"""
SELECT ticker, price_date, {BAR_COLUMNS} FROM ({PRICES_WITH_STOCK})
ORDER BY price_date DESC, ticker LIMIT 20
"""

STATEMENTS_TAIL = f"""
SELECT ticker, fiscal_date_ending, period_type, reported_currency, {TOTAL_COLUMNS}
FROM ({STATEMENTS_WITH_STOCK}) ORDER BY fiscal_date_ending DESC, ticker, period_type LIMIT 20
"""

FORMATTED_PRICES = f"""
SELECT ticker, price_date, company_name, should_fetch,
       {render_each("printf('$%.2f', {0}_price::DOUBLE) AS {0}_text", ("open", "high", "low", "close"))},
       format('{{:,}}', volume) AS volume_text
FROM ({PRICES_WITH_STOCK})
"""

_AMOUNT_TEMPLATE = "'$' || coalesce(format('{{:,}}', nullif({}, 0)), 'N/A')"

FORMATTED_STATEMENTS = f"""
SELECT ticker, fiscal_date_ending, period_type, company_name, reported_currency,
       {_AMOUNT_TEMPLATE.format("total_assets")} AS assets_text,
       {_AMOUNT_TEMPLATE.format("total_liabilities")} AS liabilities_text,
       {_AMOUNT_TEMPLATE.format("total_shareholder_equity")} AS equity_text
FROM ({STATEMENTS_WITH_STOCK})
"""
