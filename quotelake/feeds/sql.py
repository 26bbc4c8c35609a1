"""DuckDB SQL reference implementations of this package's queries, used to verify results in tests."""

from quotelake.schemas import BAR_KEYS, MEASURE_KEYS, MEASURES, PRICES


def render_each(template: str, names, separator: str = ", ") -> str:
    """Render the template per name and join the results. Names fill `{0}`; a dict's values fill `{1}`."""
    format_args = (
        names.items() if isinstance(names, dict) else ((name,) for name in names)
    )
    return separator.join(template.format(*args) for args in format_args)


CALLS = """
SELECT response_id AS id, api_called, upper(ticker) AS ticker,
       CASE WHEN body IS NULL OR json_type(body) <> 'OBJECT' THEN 'FAILED'
            WHEN list_has_any(json_keys(body), ['Error Message', 'Information', 'Note'])
                THEN 'ERROR'
            ELSE 'SUCCESS' END AS status,
       body AS response_json, received_at AS extracted_at
FROM (SELECT DISTINCT *,
             CASE WHEN http_status BETWEEN 200 AND 299 AND json_valid(response_body)
                  THEN response_body END AS body
      FROM vendor_responses)
"""

LOGGED_CALLS = "SELECT * REPLACE (upper(ticker) AS ticker) FROM bronze_api_responses"

_DATE = r"""CASE WHEN regexp_full_match(raw_date, '\d{4}-\d\d-\d\d') AND raw_date >= '0001'
                 THEN try_cast(raw_date AS DATE) END"""
_IS_NUMBER = (
    r"regexp_full_match(trim(raw_{0}, ' '), '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?')"
)
_IS_INTEGER = r"regexp_full_match(trim(raw_{0}, ' '), '[-+]?\d+(\.0+)?')"
_INTEGER = f"CASE WHEN {_IS_INTEGER} THEN try_cast(split_part(raw_{{0}}, '.', 1) AS HUGEINT) END"


def _entries_sql(calls_sql: str) -> str:
    return f"""
    SELECT c.id, c.api_called, c.ticker, c.extracted_at, e.key AS raw_date,
           {render_each('''e.value ->> '$."{1}"' AS raw_{0}''', BAR_KEYS)}
    FROM (SELECT *, response_json -> '$."Time Series (Daily)"' AS series FROM ({calls_sql})
          WHERE api_called = 'TIME_SERIES_DAILY' AND status = 'SUCCESS') c,
         json_each(CASE WHEN json_type(series) = 'OBJECT' THEN series END) e
    QUALIFY row_number() OVER (PARTITION BY c.id, e.key ORDER BY e.id DESC) = 1
    """


def _typed_entries_sql(calls_sql: str) -> str:
    price_cast = f"CASE WHEN {_IS_NUMBER} THEN try_cast(raw_{{0}} AS DECIMAL(38,18)) END AS {{0}}"
    return f"""
    SELECT *, {_DATE} AS price_date, {render_each(price_cast, PRICES)}, {_INTEGER.format("volume")} AS shares,
           coalesce(price_date IS NOT NULL AND {render_each(_IS_NUMBER, PRICES, " AND ")}
                    AND {_IS_INTEGER.format("volume")}, false) AS well_typed
    FROM ({_entries_sql(calls_sql)})
    """


def price_records_sql(calls_sql: str) -> str:
    """Build SQL that parses and validates the price entries in the calls selected by `calls_sql`."""
    rounded_price = (
        "CASE WHEN reject_reason IS NULL THEN round({0}, 4) END::DECIMAL(12,4) AS {0}"
    )
    return f"""
    SELECT id, api_called, ticker, extracted_at, raw_date,
           CASE WHEN reject_reason IS NULL THEN price_date END AS price_date,
           {render_each(rounded_price, PRICES)},
           CASE WHEN reject_reason IS NULL THEN shares END::BIGINT AS volume, reject_reason
    FROM (SELECT *,
              CASE WHEN NOT well_typed THEN 'invalid_type'
                   WHEN {render_each("{0} <= 0 OR trim(raw_{0}) LIKE '-%'", PRICES, " OR ")}
                       THEN 'non_positive_price'
                   WHEN shares < 0 THEN 'negative_volume'
                   WHEN coalesce(low_price > high_price,
                                 raw_low_price::DOUBLE > raw_high_price::DOUBLE)
                       THEN 'low_above_high'
                   WHEN {render_each("{0} IS NULL OR {0} >= 99999999.99995", PRICES, " OR ")}
                       OR try_cast(shares AS BIGINT) IS NULL THEN 'out_of_range'
              END AS reject_reason
          FROM ({_typed_entries_sql(calls_sql)}))
    """


def _reports_sql(calls_sql: str) -> str:
    return f"""
    SELECT c.id, c.api_called, c.ticker, c.extracted_at, period_type,
           e.key::INT AS report_index, e.value AS report,
           e.value ->> '$.fiscalDateEnding' AS raw_date,
           nullif(e.value ->> '$.reportedCurrency', 'None') AS reported_currency,
           {render_each("nullif(e.value ->> '$.{1}', 'None') AS raw_{0}", MEASURE_KEYS)},
           e.value ->> '$.treasuryStock' AS raw_treasury_stock
    FROM (SELECT *, response_json -> container AS reports
          FROM ({calls_sql}),
               (VALUES ('Annual', '$.annualReports'), ('Quarterly', '$.quarterlyReports'))
                   periods(period_type, container)
          WHERE api_called = 'BALANCE_SHEET' AND status = 'SUCCESS') c,
         json_each(CASE WHEN json_type(reports) = 'ARRAY' THEN reports END) e
    """


def _typed_reports_sql(calls_sql: str) -> str:
    return f"""
    SELECT *, {_DATE} AS fiscal_date_ending,
           {render_each(f"{_INTEGER} AS {{0}}", (*MEASURES, "treasury_stock"))},
           fiscal_date_ending IS NOT NULL AND reported_currency IS NOT NULL
               AND {render_each(f"coalesce({_IS_INTEGER}, true)", MEASURES, " AND ")} AS well_typed
    FROM ({_reports_sql(calls_sql)})
    """


def statement_records_sql(calls_sql: str) -> str:
    """Build SQL that parses and validates the reports in the calls selected by `calls_sql`."""
    if_valid = "CASE WHEN reject_reason IS NULL THEN {0} END"
    overflows = "raw_{0} IS NOT NULL AND try_cast({0} AS BIGINT) IS NULL"
    return f"""
    SELECT id, api_called, ticker, extracted_at, period_type, report_index, raw_date,
           {render_each(if_valid + " AS {0}", ("fiscal_date_ending", "reported_currency"))},
           {render_each(if_valid + "::BIGINT AS {0}", MEASURES)},
           try_cast(treasury_stock AS BIGINT) AS treasury_stock, reject_reason
    FROM (SELECT *,
              CASE WHEN NOT well_typed THEN 'invalid_type'
                   WHEN total_assets < 0 OR total_liabilities < 0 THEN 'negative_ledger'
                   WHEN total_assets <> 0 AND total_liabilities <> 0
                       AND total_shareholder_equity <> 0
                       AND total_assets <> total_liabilities + total_shareholder_equity
                       THEN 'unbalanced'
                   WHEN length(reported_currency) > 10 OR {render_each(overflows, MEASURES, " OR ")}
                       THEN 'out_of_range'
              END AS reject_reason
          FROM ({_typed_reports_sql(calls_sql)}))
    """


BAR_COLUMNS = ", ".join(BAR_KEYS)
STATEMENT_COLUMNS = f"reported_currency, {', '.join(MEASURES)}"
_REPORT_COLUMNS = (
    "id AS response_id, period_type, report_index, ticker, fiscal_date_ending"
)

RESPONSE_STATUSES = (
    f"SELECT id AS response_id, api_called, ticker, status FROM ({CALLS})"
)

FLAT_PRICES = f"""
SELECT id AS response_id, raw_date, ticker, {render_each("raw_{0}", BAR_KEYS)} FROM ({_entries_sql(CALLS)})
"""

CAST_PRICES = f"""
SELECT id AS response_id, raw_date, ticker, price_date, {", ".join(PRICES)},
       try_cast(shares AS BIGINT) AS volume, well_typed
FROM ({_typed_entries_sql(CALLS)})
"""

VALIDATED_PRICES = f"""
SELECT id AS response_id, raw_date, ticker, price_date, {BAR_COLUMNS}, reject_reason
FROM ({price_records_sql(CALLS)})
"""

NORMALIZED_STATEMENTS = f"""
SELECT {_REPORT_COLUMNS}, reported_currency, {render_each("try_cast({0} AS BIGINT) AS {0}", MEASURES)}, well_typed
FROM ({_typed_reports_sql(CALLS)})
"""

VALIDATED_STATEMENTS = f"""
SELECT {_REPORT_COLUMNS}, {STATEMENT_COLUMNS}, reject_reason FROM ({statement_records_sql(CALLS)})
"""

STRICT_PRICES = f"""
WITH checked AS ({VALIDATED_PRICES})
SELECT response_id, price_date, ticker, {BAR_COLUMNS} FROM checked
WHERE response_id NOT IN (SELECT response_id FROM checked WHERE reject_reason IS NOT NULL)
"""

STRICT_STATEMENTS = f"""
WITH checked AS ({VALIDATED_STATEMENTS})
SELECT * EXCLUDE (reject_reason) FROM checked
WHERE response_id NOT IN (SELECT response_id FROM checked WHERE reject_reason IS NOT NULL)
"""

PRICE_LOAD_STATS = f"""
SELECT c.id AS response_id, c.ticker,
       CASE WHEN status = 'FAILED' THEN 'CALL_FAILED' WHEN status = 'ERROR' THEN 'API_ERROR'
            WHEN count(price_date) > 0 THEN 'LOADED' ELSE 'NO_VALID_ROWS' END AS outcome,
       count(price_date) AS loaded_rows, count(reject_reason) AS skipped_rows
FROM ({CALLS}) c LEFT JOIN ({VALIDATED_PRICES}) v ON v.response_id = c.id
WHERE api_called = 'TIME_SERIES_DAILY'
GROUP BY c.id, c.ticker, status
"""

STATEMENT_LOAD_STATS = f"""
SELECT c.id AS response_id, c.ticker,
       CASE status WHEN 'FAILED' THEN 'CALL_FAILED' WHEN 'ERROR' THEN 'API_ERROR'
            ELSE 'LOADED' END AS outcome,
       count(fiscal_date_ending) FILTER (period_type = 'Annual') AS annual_loaded,
       count(fiscal_date_ending) FILTER (period_type = 'Quarterly') AS quarterly_loaded,
       count(reject_reason) AS quarantined
FROM ({CALLS}) c LEFT JOIN ({VALIDATED_STATEMENTS}) v ON v.response_id = c.id
WHERE api_called = 'BALANCE_SHEET'
GROUP BY c.id, c.ticker, status
"""
