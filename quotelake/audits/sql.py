"""DuckDB SQL reference implementations of this package's queries, used to verify them in tests."""

from quotelake.feeds import sql as feeds
from quotelake.feeds.sql import BAR_COLUMNS, LOGGED_CALLS, render_each
from quotelake.plans.sql import REPLAYED_PRICES
from quotelake.schemas import BAR, MEASURES, PRICE_KEY, STATEMENT_KEY, SUBTOTALS
from quotelake.serving.sql import PRICES_WITH_STOCK

_STATEMENT_KEY = ", ".join(STATEMENT_KEY)
_MEASURE_NAMES = f"""unnest([{render_each("'{0}'", MEASURES)}]) AS measure"""


def _violations_sql(
    table: str, key: str, rules: dict[str, str], row_filter: str = "true"
) -> str:
    count_exprs = {
        rule: f"count(*) FILTER ({predicate})" for rule, predicate in rules.items()
    }
    count_exprs["repeated_key"] = f"count(*) - count(DISTINCT row({key}))"
    select_template = (
        f"SELECT '{table}' AS table_name, '{{0}}' AS rule_name, {{1}} AS violations"
    )
    return render_each(
        f"{select_template} FROM {table} WHERE {row_filter}",
        count_exprs,
        "\nUNION ALL ",
    )


_PRICE_RULES = {
    "unknown_stock": "stock_id NOT IN (SELECT id FROM dim_stocks)",
    "missing_value": render_each("{0} IS NULL", (*PRICE_KEY, *BAR), " OR "),
}
_STATEMENT_RULES = {
    "unknown_stock": "stock_id NOT IN (SELECT id FROM dim_stocks)",
    "missing_value": render_each("{0} IS NULL", STATEMENT_KEY, " OR "),
    "too_long": "length(period_type) > 20 OR length(reported_currency) > 10",
}
_LISTING_RULES = {
    "missing_value": "ticker IS NULL OR company_name IS NULL",
    "too_long": "length(ticker) > 10 OR length(company_name) > 255",
}

CONSTRAINT_VIOLATIONS = "\nUNION ALL ".join(
    [
        _violations_sql("fact_daily_prices", "stock_id, price_date", _PRICE_RULES),
        _violations_sql("staged_prices", "stock_id, price_date", _PRICE_RULES),
        _violations_sql("fact_balance_sheets", _STATEMENT_KEY, _STATEMENT_RULES),
        _violations_sql("staged_balance_sheets", _STATEMENT_KEY, _STATEMENT_RULES),
        _violations_sql("dim_stocks", "upper(ticker)", _LISTING_RULES),
        _violations_sql(
            "watchlist_requests",
            "upper(ticker)",
            _LISTING_RULES,
            "request_type = 'track'",
        ),
    ]
)

DUPLICATE_PAYLOADS = """
SELECT api_called, ticker, count(*) AS responses, count(DISTINCT response_json) AS distinct_bodies,
       count(*) FILTER (same) AS unchanged,
       coalesce(sum(strlen(response_json)) FILTER (same), 0)::BIGINT AS unchanged_bytes
FROM (SELECT *, response_json = lag(response_json) OVER (
                    PARTITION BY api_called, ticker ORDER BY extracted_at NULLS FIRST, id) AS same
      FROM bronze_api_responses WHERE status = 'SUCCESS')
GROUP BY ALL
"""

ERROR_STREAKS = """
SELECT first(id ORDER BY extracted_at, id) AS first_id, api_called, ticker, count(*) AS errors,
       min(extracted_at) AS started_at, max(extracted_at) AS ended_at,
       last(next_at ORDER BY extracted_at, id) AS recovered_at
FROM (SELECT *, lead(extracted_at) OVER w AS next_at,
             count(*) FILTER (status <> 'ERROR') OVER w AS successes_before
      FROM bronze_api_responses WHERE extracted_at IS NOT NULL
      WINDOW w AS (PARTITION BY api_called, ticker ORDER BY extracted_at, id))
WHERE status = 'ERROR'
GROUP BY api_called, ticker, successes_before
"""

OBSERVED_FIELDS = """
WITH bodies AS (
    FROM bronze_api_responses WHERE status = 'SUCCESS' AND json_type(response_json) = 'OBJECT'),
containers AS (
    SELECT id, response_json -> path AS container
    FROM bodies JOIN (VALUES ('TIME_SERIES_DAILY', '$."Time Series (Daily)"', 'OBJECT'),
                             ('BALANCE_SHEET', '$.annualReports', 'ARRAY'),
                             ('BALANCE_SHEET', '$.quarterlyReports', 'ARRAY'))
                     known(api_called, path, shape) USING (api_called)
    WHERE json_type(container) = shape),
sent AS (
    SELECT id, 'top' AS field_level, unnest(list_distinct(json_keys(response_json))) AS field_name
    FROM bodies
    UNION ALL
    SELECT c.id, 'record', unnest(list_distinct(json_keys(e.value)))
    FROM containers c, json_each(container) e WHERE e.type = 'OBJECT')
SELECT api_called, field_level, field_name, count(*) AS occurrences,
       count(DISTINCT id) AS responses, min(extracted_at) AS first_seen,
       max(extracted_at) AS last_seen
FROM sent JOIN bodies USING (id) GROUP BY ALL
"""

SYMBOL_MISMATCHES = """
SELECT id, api_called, ticker,
       CASE api_called WHEN 'TIME_SERIES_DAILY' THEN response_json ->> '$."Meta Data"."2. Symbol"'
                       WHEN 'BALANCE_SHEET' THEN response_json ->> '$.symbol' END AS body_symbol,
       extracted_at
FROM bronze_api_responses WHERE status = 'SUCCESS' AND upper(body_symbol) <> upper(ticker)
"""

WEEKLY_VALIDATION_SUMMARY = f"""
SELECT date_trunc('week', extracted_at AT TIME ZONE 'UTC')::DATE AS week_start, api_called,
       coalesce(reject_reason, 'valid') AS verdict, count(*) AS records,
       count(DISTINCT ticker) AS tickers,
       records / sum(records) OVER (PARTITION BY week_start, api_called) AS record_share
FROM (FROM ({feeds.price_records_sql(LOGGED_CALLS)})
      UNION ALL BY NAME FROM ({feeds.statement_records_sql(LOGGED_CALLS)}))
WHERE extracted_at IS NOT NULL
GROUP BY week_start, api_called, verdict
"""

REJECT_RESOLUTIONS = f"""
WITH checked AS (
    SELECT *, dense_rank() OVER (ORDER BY extracted_at NULLS FIRST, id) AS turn
    FROM ({feeds.price_records_sql(LOGGED_CALLS)})),
rejects AS (
    SELECT ticker, raw_date, count(*) AS rejections, arg_max(id, turn) AS last_id,
           arg_max(reject_reason, turn) AS last_reason, max(turn) AS last_turn
    FROM checked WHERE reject_reason IS NOT NULL GROUP BY ALL)
SELECT ticker, raw_date, rejections, last_id, last_reason,
       CASE WHEN bool_or(turn > last_turn) THEN 'fixed' WHEN count(turn) > 0 THEN 'earlier_value'
            ELSE 'never_loaded' END AS resolution,
       arg_min(id, turn) FILTER (turn > last_turn) AS fixed_by
FROM rejects LEFT JOIN (FROM checked WHERE reject_reason IS NULL) USING (ticker, raw_date)
GROUP BY ALL
"""

PRICE_VERSIONS = f"""
WITH ordered AS (
    SELECT *, row_number() OVER w AS turn,
           ({BAR_COLUMNS}) IS DISTINCT FROM lag(({BAR_COLUMNS})) OVER w AS differs
    FROM (SELECT DISTINCT * FROM staged_prices)
    WINDOW w AS (PARTITION BY stock_id, price_date ORDER BY extracted_at NULLS FIRST, write_id)),
versions AS (
    SELECT stock_id, price_date, version_no::INT AS version_no, {BAR_COLUMNS}, count(*) AS writes,
           first(extracted_at ORDER BY turn) AS valid_from
    FROM (SELECT *, sum(differs::INT) OVER (PARTITION BY stock_id, price_date ORDER BY turn)
                        AS version_no FROM ordered)
    GROUP BY ALL)
SELECT *, lead(valid_from) OVER w AS valid_to, lead(version_no) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY stock_id, price_date ORDER BY version_no)
"""

PRICES_AS_OF = f"""
WITH timed AS (
    SELECT *, dense_rank() OVER (ORDER BY extracted_at, write_id) AS turn
    FROM (SELECT DISTINCT * FROM staged_prices WHERE extracted_at IS NOT NULL)),
known AS (
    FROM timed WHERE extracted_at <= TIMESTAMPTZ '2024-01-17 01:00:00+00'
    QUALIFY turn = max(turn) OVER (PARTITION BY stock_id, price_date)),
newest AS (FROM timed QUALIFY turn = max(turn) OVER (PARTITION BY stock_id, price_date))
SELECT stock_id, price_date, k.write_id, {render_each("k.{0}", BAR)},
       {render_each("k.{0} <> n.{0}", BAR, " OR ")} AS revised_later
FROM known k JOIN newest n USING (stock_id, price_date)
"""

RESTATEMENTS = f"""
WITH versions AS (
    SELECT *, {_MEASURE_NAMES}, unnest([{", ".join(MEASURES)}]) AS new_value
    FROM (SELECT DISTINCT *, 1 AS stage FROM staged_balance_sheets
          UNION ALL BY NAME SELECT *, 0 AS stage FROM fact_balance_sheets))
SELECT write_id, measure, {_STATEMENT_KEY}, extracted_at, lag(new_value) OVER w AS old_value,
       new_value
FROM versions
WINDOW w AS (PARTITION BY {_STATEMENT_KEY}, measure
             ORDER BY stage, extracted_at NULLS FIRST, write_id)
QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value
"""

# Exact counts to compare against the HyperLogLog estimates.
EXACT_DAILY_CARDINALITY = """
WITH dated AS (
    SELECT *, (extracted_at AT TIME ZONE 'UTC')::DATE AS write_date
    FROM staged_prices WHERE extracted_at IS NOT NULL)
SELECT write_date, count(*) AS write_rows, count(DISTINCT stock_id) AS distinct_stocks,
       count(DISTINCT (stock_id, price_date)) AS distinct_keys,
       (SELECT count(DISTINCT (stock_id, price_date)) FROM dated e
        WHERE e.write_date <= d.write_date) AS keys_so_far
FROM dated d GROUP BY write_date
"""

RAW_LOG_MISMATCHES = f"""
WITH logged AS ({REPLAYED_PRICES}),
spans AS (SELECT ticker, min(price_date) AS since, max(price_date) AS till FROM logged GROUP BY ALL)
SELECT ticker, price_date,
       CASE WHEN ticker NOT IN (SELECT ticker FROM dim_stocks) THEN 'unknown_stock'
            WHEN s.volume IS NULL THEN 'not_stored' WHEN l.volume IS NULL THEN 'not_logged'
            WHEN {render_each("l.{0} <> s.{0}", BAR, " OR ")} THEN 'different' END AS finding,
       l.close_price AS logged_close, s.close_price AS stored_close,
       l.volume AS logged_volume, s.volume AS stored_volume
FROM logged l FULL JOIN ({PRICES_WITH_STOCK}) s USING (ticker, price_date) JOIN spans USING (ticker)
WHERE price_date BETWEEN since AND till AND finding IS NOT NULL
"""

LAGGING_STOCKS = """
WITH days AS (SELECT DISTINCT price_date FROM fact_daily_prices),
latest AS (
    SELECT ticker, last_price_sync_at, max(price_date) AS latest_date
    FROM dim_stocks LEFT JOIN fact_daily_prices ON stock_id = id WHERE should_fetch GROUP BY ALL)
SELECT ticker, latest_date, if(latest_date IS NULL, NULL, count(price_date)) AS days_behind,
       last_price_sync_at,
       coalesce(last_price_sync_at >= TIMESTAMPTZ '2024-01-30 00:00:00+00', false) AS looks_synced
FROM latest LEFT JOIN days ON price_date > latest_date
GROUP BY ticker, latest_date, last_price_sync_at
HAVING latest_date IS NULL OR days_behind >= 3
"""

PRICE_GAPS = """
SELECT stock_id, min(day) AS first_missing, max(day) AS last_missing, count(*) AS missing_days
FROM (SELECT stock_id, price_date,
             lead(price_date) OVER (PARTITION BY stock_id ORDER BY price_date) AS next_date
      FROM fact_daily_prices)
JOIN (SELECT DISTINCT price_date AS day FROM fact_daily_prices)
    ON day > price_date AND day < next_date
GROUP BY stock_id, price_date
"""

IMPLAUSIBLE_PRICES = """
WITH tested AS (
    SELECT stock_id, price_date, close_price,
           lag(close_price) OVER (PARTITION BY stock_id ORDER BY price_date) AS previous_close,
           open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0 AS zero_price,
           open_price NOT BETWEEN low_price AND high_price
               OR close_price NOT BETWEEN low_price AND high_price AS outside_range,
           low_price > 0 AND high_price > 2 * low_price AS wide_range,
           close_price > 0 AND previous_close > 0 AND (2 * close_price >= 3 * previous_close
               OR 2 * previous_close >= 3 * close_price) AS jump
    FROM fact_daily_prices)
SELECT stock_id, price_date, flag, close_price, previous_close
FROM tested UNPIVOT (earned FOR flag IN (zero_price, outside_range, wide_range, jump))
WHERE earned
"""

DUPLICATE_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT a.stock_id, b.stock_id AS other
    FROM fact_daily_prices a JOIN fact_daily_prices b USING (price_date, {BAR_COLUMNS})
    WHERE volume > 0 AND a.stock_id <> b.stock_id GROUP BY ALL HAVING count(*) >= 20),
reach AS (
    FROM links UNION SELECT r.stock_id, l.other FROM reach r JOIN links l ON l.stock_id = r.other)
SELECT stock_id, min(other) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links l WHERE l.stock_id = r.stock_id) AS direct_links
FROM reach r GROUP BY stock_id
"""

_SUBTOTAL_CHECK = f"""
SELECT {_STATEMENT_KEY}, 'subtotal', '{{0}}', {{0}}, {{1[0]}}::DECIMAL(38,0) + {{1[1]}}
FROM fact_balance_sheets"""

STATEMENT_INCONSISTENCIES = f"""
FROM (
    SELECT stock_id, fiscal_date_ending, a.period_type, 'year_end' AS check_name, {_MEASURE_NAMES},
           unnest([{render_each("a.{0}", MEASURES)}]) AS reported,
           unnest([{render_each("q.{0}", MEASURES)}])::DECIMAL(38,0) AS expected
    FROM fact_balance_sheets a JOIN fact_balance_sheets q USING (stock_id, fiscal_date_ending)
    WHERE a.period_type = 'Annual' AND q.period_type = 'Quarterly'
    UNION ALL {render_each(_SUBTOTAL_CHECK, SUBTOTALS, " UNION ALL ")})
WHERE reported <> expected
"""

MEASURE_COVERAGE = f"""
SELECT period_type, year(fiscal_date_ending)::INT AS fiscal_year, measure, count(*) AS statements,
       count(*) FILTER (amount IS NULL) AS null_values, count(*) FILTER (amount = 0) AS zero_values,
       count(*) FILTER (amount < 0) AS negative_values,
       count(DISTINCT stock_id) FILTER (amount IS NOT NULL) AS stocks_reporting
FROM fact_balance_sheets UNPIVOT INCLUDE NULLS (amount FOR measure IN ({", ".join(MEASURES)}))
GROUP BY ALL
"""
