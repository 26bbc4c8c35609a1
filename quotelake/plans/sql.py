"""DuckDB reference SQL for this package's queries, used by the tests to compute expected results."""

from quotelake.feeds import sql as feeds
from quotelake.feeds.sql import (
    BAR_COLUMNS,
    CALLS,
    LOGGED_CALLS,
    STATEMENT_COLUMNS,
    render_each,
)
from quotelake.schemas import BAR, STATEMENT_VALUES
from quotelake.serving import sql as serving
from quotelake.watchlist import sql as watchlist
from quotelake.watchlist.sql import PRICE_DUE, RUN_TIME, STATEMENT_DUE

_PRICE_KEY = "price_date"
_STATEMENT_KEY = "fiscal_date_ending, period_type"
_LATEST_CALL_ORDER = "extracted_at DESC NULLS LAST, id DESC"


def deduplicated_prices(calls: str) -> str:
    """Return SQL for the latest valid entry per ticker and date."""
    return f"""
    SELECT * FROM ({feeds.price_records_sql(calls)}) WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, price_date ORDER BY {_LATEST_CALL_ORDER}) = 1
    """


def deduplicated_statements(calls: str) -> str:
    """Return SQL for the latest valid report per ticker, date and period type."""
    return f"""
    SELECT * FROM ({feeds.statement_records_sql(calls)}) WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, {_STATEMENT_KEY}
                               ORDER BY {_LATEST_CALL_ORDER}, report_index DESC) = 1
    """


def _load_sql(incoming: str, existing: str, key: str, value_columns: str) -> str:
    return f"""
    WITH winners AS (SELECT ticker, {key}, {value_columns} FROM ({incoming})),
    facts AS (
        FROM winners UNION ALL
        SELECT ticker, {key}, {value_columns} FROM ({existing}) ANTI JOIN winners USING (ticker, {key}))
    SELECT ticker, {key}, coalesce(company_name, ticker || ' Inc') AS company_name,
           ticker IN (SELECT ticker FROM winners) OR should_fetch AS should_fetch, {value_columns}
    FROM facts LEFT JOIN dim_stocks USING (ticker)
    """


def prices_after_load(calls: str) -> str:
    """Return SQL for the price table, keyed by ticker, after loading `calls`."""
    return _load_sql(
        deduplicated_prices(calls), serving.PRICES_WITH_STOCK, _PRICE_KEY, BAR_COLUMNS
    )


def statements_after_load(calls: str) -> str:
    """Return SQL for the statement table, keyed by ticker, after loading `calls`."""
    existing = serving.STATEMENTS_WITH_STOCK
    return _load_sql(
        deduplicated_statements(calls), existing, _STATEMENT_KEY, STATEMENT_COLUMNS
    )


def _calls_for(condition: str, stocks_table: str = "dim_stocks") -> str:
    return f"FROM ({CALLS}) WHERE ticker IN (SELECT ticker FROM {stocks_table} WHERE {condition})"


def _series_sql(prices: str, statements: str) -> str:
    return f"""
    SELECT ticker, 'Daily' AS series, company_name, price_date AS latest_date, {BAR_COLUMNS}
    FROM ({serving.latest_prices(prices)})
    UNION ALL BY NAME
    SELECT ticker, period_type AS series, company_name, fiscal_date_ending AS latest_date,
           {serving.HEADLINE_COLUMNS}
    FROM ({serving.latest_statements(statements)})
    """


LANDED_FILES = f"""
SELECT DISTINCT response_id, c.api_called, c.ticker,
       replace(status, 'FAILED', 'UNREADABLE') AS status, length(response_body) AS json_length
FROM ({CALLS}) c JOIN vendor_responses ON response_id = id
WHERE http_status BETWEEN 200 AND 299 AND response_body <> ''
"""

APPENDED_LOG = f"""
SELECT id, api_called, ticker, status, extracted_at, length(response_json) AS json_length
FROM (FROM bronze_api_responses UNION ALL
      FROM ({CALLS}) ANTI JOIN bronze_api_responses USING (id) WHERE status <> 'FAILED')
"""

# Excludes `raw_record`, whose format is unspecified.
QUARANTINED_RECORDS = f"""
SELECT id AS response_id, raw_date AS entry_key, api_called, ticker, NULL AS period_type,
       raw_date, reject_reason
FROM ({feeds.price_records_sql(CALLS)}) WHERE reject_reason IS NOT NULL
UNION ALL
SELECT id, period_type || '/' || report_index, api_called, ticker, period_type,
       raw_date, reject_reason
FROM ({feeds.statement_records_sql(CALLS)}) WHERE reject_reason IS NOT NULL
"""

INGESTED_PRICES = prices_after_load(CALLS)

INGESTED_STATEMENTS = statements_after_load(CALLS)

_REPLAY_TEMPLATE = """
SELECT ticker, {}, {}, w.id AS source_id, s.id IS NULL OR should_fetch AS should_fetch
FROM ({}) w LEFT JOIN dim_stocks s USING (ticker)
"""

REPLAYED_PRICES = _REPLAY_TEMPLATE.format(
    _PRICE_KEY, BAR_COLUMNS, deduplicated_prices(LOGGED_CALLS)
)

REPLAYED_STATEMENTS = _REPLAY_TEMPLATE.format(
    _STATEMENT_KEY, STATEMENT_COLUMNS, deduplicated_statements(LOGGED_CALLS)
)


def latest_writes(staging_table: str, key: str) -> str:
    """Return SQL for the latest staged write per key."""
    return f"""
    FROM {staging_table} QUALIFY row_number() OVER (
        PARTITION BY stock_id, {key} ORDER BY extracted_at DESC NULLS LAST, write_id DESC) = 1
    """


def _merge_sql(
    target_table: str, staging_table: str, key: str, value_columns: tuple[str, ...]
) -> str:
    return f"""
    SELECT stock_id, {key},
           {render_each("CASE WHEN write_id IS NULL THEN f.{0} ELSE w.{0} END AS {0}", value_columns)},
           CASE WHEN write_id IS NULL THEN 'untouched' WHEN f.stock_id IS NULL THEN 'inserted'
                WHEN {render_each("(f.{0} IS DISTINCT FROM w.{0})", value_columns, " OR ")} THEN 'updated'
                ELSE 'same' END AS merge_result
    FROM {target_table} f FULL JOIN (
        FROM ({latest_writes(staging_table, key)}) WHERE stock_id IN (SELECT id FROM dim_stocks)
    ) w USING (stock_id, {key})
    """


MERGED_PRICES = _merge_sql("fact_daily_prices", "staged_prices", _PRICE_KEY, BAR)

MERGED_STATEMENTS = _merge_sql(
    "fact_balance_sheets", "staged_balance_sheets", _STATEMENT_KEY, STATEMENT_VALUES
)

GOLD_SERIES = _series_sql(serving.PRICES_WITH_STOCK, serving.STATEMENTS_WITH_STOCK)

SYNCED_SERIES = _series_sql(
    prices_after_load(_calls_for("should_fetch")),
    statements_after_load(_calls_for("should_fetch")),
)


def _after_due_sync(is_due: str, sync_column: str, load_stats: str) -> str:
    return f"""
    SELECT ticker, should_fetch,
           CASE WHEN {is_due} THEN coalesce(o.outcome, 'NO_RESPONSE') ELSE 'NOT_DUE' END AS outcome,
           CASE WHEN {is_due} AND o.outcome IN ('LOADED', 'API_ERROR') THEN {RUN_TIME}
                ELSE {sync_column} END AS {sync_column}
    FROM dim_stocks LEFT JOIN ({watchlist.latest_outcomes_sql(load_stats)}) o USING (ticker)
    """


PRICE_SYNC_OUTCOMES = f"""
SELECT ticker, outcome, last_price_sync_at, count(price_date) AS price_rows,
       max(price_date) AS latest_date, arg_max(close_price, price_date) AS latest_close
FROM ({_after_due_sync(PRICE_DUE, "last_price_sync_at", feeds.PRICE_LOAD_STATS)})
LEFT JOIN ({prices_after_load(_calls_for(PRICE_DUE))}) USING (ticker)
GROUP BY ALL
"""

STATEMENT_SYNC_OUTCOMES = f"""
SELECT ticker, outcome, last_balance_sheet_sync_at,
       count(*) FILTER (period_type = 'Annual') AS annual_rows,
       count(*) FILTER (period_type = 'Quarterly') AS quarterly_rows,
       max(fiscal_date_ending) FILTER (period_type = 'Quarterly') AS latest_quarter,
       last(total_assets ORDER BY fiscal_date_ending) FILTER (period_type = 'Quarterly')
           AS latest_assets
FROM ({_after_due_sync(STATEMENT_DUE, "last_balance_sheet_sync_at", feeds.STATEMENT_LOAD_STATS)})
LEFT JOIN ({statements_after_load(_calls_for(STATEMENT_DUE))}) USING (ticker)
GROUP BY ALL
"""

STORE_AFTER_PRICE_SYNC = f"""
WITH logged AS (
    SELECT ticker FROM bronze_api_responses UNION ALL
    SELECT ticker FROM ({_calls_for(PRICE_DUE)}) ANTI JOIN bronze_api_responses USING (id)
    WHERE status <> 'FAILED' AND api_called = 'TIME_SERIES_DAILY'),
checked AS ({feeds.price_records_sql(_calls_for(PRICE_DUE))})
SELECT ticker, (SELECT count(*) FROM logged l WHERE l.ticker = s.ticker) AS log_rows,
       (SELECT count(reject_reason) FROM checked c WHERE c.ticker = s.ticker) AS quarantined_rows,
       price_rows, last_price_sync_at, {PRICE_DUE} AS still_due
FROM ({PRICE_SYNC_OUTCOMES}) s JOIN (SELECT ticker, should_fetch FROM dim_stocks) USING (ticker)
"""

EDITED_WATCHLIST = f"SELECT ticker, * EXCLUDE (ticker) FROM ({watchlist.watchlist_after_requests_sql('true')})"

_EDITED_CALLS = _calls_for("should_fetch", "edited")

TRACKED_AND_SYNCED = f"""
WITH edited AS ({EDITED_WATCHLIST})
SELECT ticker, edited.company_name, should_fetch, price_date, close_price, volume,
       fiscal_date_ending AS annual_date, total_assets
FROM edited
LEFT JOIN ({serving.latest_prices(prices_after_load(_EDITED_CALLS))}) USING (ticker)
LEFT JOIN (FROM ({serving.latest_statements(statements_after_load(_EDITED_CALLS))})
           WHERE period_type = 'Annual') USING (ticker)
"""

PURGE_COUNTS = """
SELECT stock_id, ticker, purged,
       if(purged, prices, 0) AS prices_removed, if(purged, 0, prices) AS prices_left,
       if(purged, statements, 0) AS statements_removed, if(purged, 0, statements) AS statements_left
FROM (SELECT id AS stock_id, ticker,
             ticker IN (SELECT upper(ticker) FROM watchlist_requests WHERE request_type = 'purge')
                 AS purged,
             (SELECT count(*) FROM fact_daily_prices p WHERE p.stock_id = id) AS prices,
             (SELECT count(*) FROM fact_balance_sheets b WHERE b.stock_id = id) AS statements
      FROM dim_stocks)
"""

ANNUAL_SNAPSHOT = f"FROM ({serving.LATEST_STATEMENTS}) WHERE period_type = 'Annual'"

MERGED_PRICES_WITH_STOCK = f"FROM ({MERGED_PRICES}) JOIN dim_stocks ON id = stock_id"

UPDATED_SNAPSHOT = f"""
SELECT n.*,
       CASE WHEN o.ticker IS NULL THEN 'added' WHEN n.price_date > o.price_date THEN 'advanced'
            WHEN {render_each("n.{0} <> o.{0}", BAR, " OR ")} THEN 'corrected'
            ELSE 'unchanged' END AS change_kind
FROM ({serving.latest_prices(MERGED_PRICES_WITH_STOCK)}) n
LEFT JOIN ({serving.LATEST_PRICES}) o ON o.ticker = n.ticker
"""

ARCHIVE_MANIFEST = """
SELECT if(extracted_at < TIMESTAMPTZ '2024-01-01 00:00:00+00', 'archive', 'live') AS tier,
       api_called,
       coalesce(strftime(extracted_at AT TIME ZONE 'UTC', '%Y-%m'), 'unknown') AS log_month,
       count(*) AS responses, count(*) FILTER (status = 'ERROR') AS errors,
       sum(strlen(response_json))::BIGINT AS json_bytes, min(id) AS first_id, max(id) AS last_id
FROM bronze_api_responses GROUP BY ALL
"""

WIDENED_STATEMENTS = f"""
SELECT b.*, treasury_stock, source_id
FROM fact_balance_sheets b LEFT JOIN (
    SELECT s.id AS stock_id, {_STATEMENT_KEY}, treasury_stock, w.id AS source_id
    FROM ({deduplicated_statements(LOGGED_CALLS)}) w JOIN dim_stocks s USING (ticker)
) USING (stock_id, {_STATEMENT_KEY})
"""
