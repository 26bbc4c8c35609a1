"""Column names, vendor field mappings and explicit table schemas. Schemas are never inferred."""

from collections.abc import Iterable

PRICE_FEED = "TIME_SERIES_DAILY"
STATEMENT_FEED = "BALANCE_SHEET"
FEEDS = (PRICE_FEED, STATEMENT_FEED)

# Top-level keys that indicate a vendor error or rate limit.
VENDOR_ERROR_KEYS = ("Error Message", "Information", "Note")

# Payload keys for the date-keyed price object and each period type's report array.
PRICE_SERIES_KEY = "Time Series (Daily)"
REPORT_ARRAY_KEYS = {"Annual": "annualReports", "Quarterly": "quarterlyReports"}

# Price table column -> vendor key in a daily entry.
BAR_KEYS = {
    "open_price": "1. open",
    "high_price": "2. high",
    "low_price": "3. low",
    "close_price": "4. close",
    "volume": "5. volume",
}

# Statement table column -> vendor key in a report.
REPORT_HEADER_KEYS = {
    "fiscal_date_ending": "fiscalDateEnding",
    "reported_currency": "reportedCurrency",
}
MEASURE_KEYS = {
    "total_assets": "totalAssets",
    "total_current_assets": "totalCurrentAssets",
    "cash_and_cash_equivalents": "cashAndCashEquivalentsAtCarryingValue",
    "cash_and_short_term_investments": "cashAndShortTermInvestments",
    "inventory": "inventory",
    "current_net_receivables": "currentNetReceivables",
    "total_non_current_assets": "totalNonCurrentAssets",
    "property_plant_equipment": "propertyPlantEquipment",
    "accumulated_depreciation": "accumulatedDepreciationAmortizationPPE",
    "intangible_assets": "intangibleAssets",
    "goodwill": "goodwill",
    "short_term_investments": "shortTermInvestments",
    "total_liabilities": "totalLiabilities",
    "total_current_liabilities": "totalCurrentLiabilities",
    "current_accounts_payable": "currentAccountsPayable",
    "short_term_debt": "shortTermDebt",
    "total_non_current_liabilities": "totalNonCurrentLiabilities",
    "long_term_debt": "longTermDebt",
    "total_shareholder_equity": "totalShareholderEquity",
    "retained_earnings": "retainedEarnings",
    "common_stock": "commonStock",
    "shares_outstanding": "commonStockSharesOutstanding",
}

# The vendor's placeholder for a missing value in a report.
NULL_SENTINEL = "None"

BAR = tuple(BAR_KEYS)
PRICES = BAR[:4]
MEASURES = tuple(MEASURE_KEYS)
TOTALS = ("total_assets", "total_liabilities", "total_shareholder_equity")
HEADLINE_MEASURES = (*TOTALS, "retained_earnings", "shares_outstanding")

# Measure -> the two component measures that sum to it.
SUBTOTALS = {
    "total_assets": ("total_current_assets", "total_non_current_assets"),
    "total_liabilities": ("total_current_liabilities", "total_non_current_liabilities"),
    "cash_and_short_term_investments": (
        "cash_and_cash_equivalents",
        "short_term_investments",
    ),
}

PRICE_KEY = ("stock_id", "price_date")
STATEMENT_KEY = ("stock_id", "fiscal_date_ending", "period_type")
STATEMENT_VALUES = ("reported_currency", *MEASURES)

# Intended maximum string length per column, in code points.
MAX_LENGTHS = {
    "ticker": 10,
    "company_name": 255,
    "period_type": 20,
    "reported_currency": 10,
}

PRICE_TYPE = "decimal(12,4)"


def ddl(columns: Iterable[str], data_type: str) -> str:
    """Build a DDL string for columns that share a data type."""
    return ", ".join(f"{column} {data_type}" for column in columns)


BAR_DDL = f"{ddl(PRICES, PRICE_TYPE)}, volume bigint"

RESPONSES_SCHEMA = (
    "response_id bigint, api_called string, ticker string, http_status int, "
    "response_body string, received_at timestamp"
)
RAW_LOG_SCHEMA = (
    "id bigint, api_called string, ticker string, status string, "
    "response_json string, extracted_at timestamp"
)
STOCKS_SCHEMA = (
    "id bigint, ticker string, company_name string, should_fetch boolean, "
    "last_price_sync_at timestamp, last_balance_sheet_sync_at timestamp, created_at timestamp"
)
REQUESTS_SCHEMA = (
    "request_id bigint, request_type string, ticker string, company_name string, "
    "requested_at timestamp"
)
DAILY_PRICES_SCHEMA = f"stock_id bigint, price_date date, {BAR_DDL}"
STATEMENTS_SCHEMA = (
    "stock_id bigint, fiscal_date_ending date, period_type string, reported_currency string, "
    f"{ddl(MEASURES, 'bigint')}"
)
PRICE_WRITES_SCHEMA = f"write_id bigint, extracted_at timestamp, {DAILY_PRICES_SCHEMA}"
STATEMENT_WRITES_SCHEMA = (
    f"write_id bigint, extracted_at timestamp, {STATEMENTS_SCHEMA}"
)

QUARANTINE_SCHEMA = (
    "response_id bigint, entry_key string, api_called string, ticker string, "
    "period_type string, raw_date string, reject_reason string, raw_record string"
)
GOLD_PRICES_SCHEMA = (
    f"stock_id bigint, ticker string, company_name string, price_date date, {BAR_DDL}"
)
GOLD_STATEMENTS_SCHEMA = (
    "stock_id bigint, ticker string, company_name string, fiscal_date_ending date, "
    f"period_type string, reported_currency string, {ddl(HEADLINE_MEASURES, 'bigint')}"
)

# Every stored fact records its source response or write. Sorting by these columns gives oldest first.
LINEAGE = ("extracted_at", "source_id")
LINEAGE_DDL = "extracted_at timestamp, source_id bigint"
