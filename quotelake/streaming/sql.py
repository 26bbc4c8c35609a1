"""Batch reference queries in DuckDB SQL, used by the tests to verify the streaming jobs' final results."""

from quotelake.feeds.sql import BAR_COLUMNS, CALLS, LOGGED_CALLS
from quotelake.plans import sql as plans
from quotelake.serving import sql as serving
from quotelake.watchlist.sql import PRICE_DUE

STREAMED_FACTS = f"""
WITH loaded AS (
    SELECT ticker FROM ({plans.REPLAYED_PRICES})
    UNION SELECT ticker FROM ({plans.REPLAYED_STATEMENTS}))
SELECT * REPLACE (should_fetch OR ticker IN (FROM loaded) AS should_fetch)
FROM (SELECT ticker, 'Daily' AS series, price_date AS row_date, should_fetch, {BAR_COLUMNS}
      FROM ({plans.prices_after_load(LOGGED_CALLS)})
      UNION ALL BY NAME
      SELECT ticker, period_type AS series, fiscal_date_ending AS row_date, should_fetch,
             reported_currency, {serving.TOTAL_COLUMNS}
      FROM ({plans.statements_after_load(LOGGED_CALLS)}))
"""

DASHBOARD = f"""
WITH prices AS (FROM ({plans.MERGED_PRICES_WITH_STOCK}) WHERE should_fetch)
SELECT section, ticker, row_rank::INT AS row_rank, company_name, price_date, {BAR_COLUMNS}
FROM (SELECT 'stocks' AS section, ticker, 1 AS row_rank, company_name
      FROM dim_stocks WHERE should_fetch
      UNION ALL BY NAME
      SELECT 'max_days' AS section, ticker, price_date, high_price, close_price, volume,
             row_number() OVER (PARTITION BY id ORDER BY high_price DESC, price_date) AS row_rank
      FROM prices QUALIFY row_rank = 1
      UNION ALL BY NAME
      SELECT 'history' AS section, ticker, price_date, {BAR_COLUMNS},
             row_number() OVER (PARTITION BY id ORDER BY price_date DESC) AS row_rank
      FROM prices QUALIFY row_rank <= 10)
"""

LAYER_STATUS = f"""
WITH prices AS ({plans.prices_after_load(LOGGED_CALLS)}),
stocks AS (
    SELECT ticker, coalesce(p.company_name, s.company_name) AS company_name,
           p.should_fetch OR s.should_fetch AS should_fetch, last_price_sync_at
    FROM dim_stocks s
    FULL JOIN (SELECT DISTINCT ticker, company_name, should_fetch FROM prices) p USING (ticker))
SELECT section, ticker, coalesce(row_rank, 1)::INT AS row_rank, company_name, log_id, status,
       price_date, {BAR_COLUMNS}
FROM (SELECT 'pending_syncs' AS section, ticker, company_name FROM stocks WHERE {PRICE_DUE}
      UNION ALL BY NAME
      SELECT 'bronze_data' AS section, ticker, row_rank, id AS log_id, status
      FROM ({serving.LATEST_PRICE_CALLS})
      UNION ALL BY NAME
      SELECT 'silver_data' AS section, ticker, price_date, {BAR_COLUMNS},
             row_number() OVER (ORDER BY price_date DESC, ticker) AS row_rank
      FROM prices QUALIFY row_rank <= 6
      UNION ALL BY NAME
      SELECT 'gold_data' AS section, * FROM ({serving.latest_prices("FROM prices")}))
"""

LATEST_WRITES = f"""
SELECT stock_id, price_date, {BAR_COLUMNS}, write_id, extracted_at FROM staged_prices
QUALIFY row_number() OVER (
    PARTITION BY stock_id ORDER BY price_date DESC, extracted_at DESC NULLS LAST, write_id DESC) = 1
"""

ACTIVE_ALERTS = f"""
SELECT ticker, price_date, lag(price_date) OVER w AS previous_date,
       lag(close_price) OVER w AS previous_close, close_price,
       if(close_price > previous_close, 'UP', 'DOWN') AS direction
FROM ({plans.latest_writes("staged_prices", "price_date")}) JOIN dim_stocks ON id = stock_id
WHERE should_fetch AND close_price > 0
WINDOW w AS (PARTITION BY stock_id ORDER BY price_date)
QUALIFY 20 * abs(close_price - previous_close) >= previous_close
"""

ERROR_RATES = """
SELECT time_bucket(INTERVAL 15 MINUTE, extracted_at) - quarters * INTERVAL 15 MINUTE
           AS window_start,
       api_called, count(*) AS calls, count(*) FILTER (status = 'ERROR') AS errors,
       errors / calls AS error_rate, errors >= 3 AND error_rate >= 0.5 AS alert
FROM (SELECT *, unnest([0, 1, 2, 3]) AS quarters FROM bronze_api_responses)
WHERE extracted_at IS NOT NULL
GROUP BY window_start, api_called
"""

CALL_SESSIONS = """
WITH calls AS (
    SELECT *, row_number() OVER w AS turn,
           epoch_us(extracted_at) - epoch_us(lag(extracted_at) OVER w) > 1800e6 AS after_pause
    FROM bronze_api_responses WHERE extracted_at IS NOT NULL
    WINDOW w AS (PARTITION BY ticker ORDER BY extracted_at, id))
SELECT ticker, min(extracted_at) AS started_at, max(extracted_at) AS ended_at, count(*) AS calls,
       count(*) FILTER (status = 'ERROR') AS errors, arg_max(status, turn) AS last_status
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY ticker ORDER BY turn) AS session_no
      FROM calls)
GROUP BY ticker, session_no
"""

FIRST_LOAD_WAITS = f"""
SELECT request_id, upper(r.ticker) AS ticker, requested_at, id AS response_id,
       extracted_at AS received_at,
       (epoch_us(extracted_at) - epoch_us(requested_at)) // 1000000 AS wait_seconds
FROM watchlist_requests r
LEFT JOIN (FROM ({CALLS}) WHERE api_called = 'TIME_SERIES_DAILY' AND status = 'SUCCESS') c
    ON c.ticker = upper(r.ticker)
   AND extracted_at BETWEEN requested_at AND requested_at + INTERVAL 24 HOUR
WHERE request_type = 'track' AND company_name IS NOT NULL AND requested_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY extracted_at, id) = 1
"""
