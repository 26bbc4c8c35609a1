"""Reference queries in DuckDB SQL, used by the tests to verify this package's results."""

from quotelake.feeds import sql as feeds

RUN_TIME = "TIMESTAMPTZ '2024-01-31 01:00:00+00'"

_STALE = "coalesce({} < TIMESTAMPTZ '2024-01-31 00:00:00+00', true)"
PRICE_DUE = f"(should_fetch IS TRUE AND {_STALE.format('last_price_sync_at')})"
STATEMENT_DUE = (
    f"(should_fetch IS TRUE AND {_STALE.format('last_balance_sheet_sync_at')})"
)

_NEW_ID = """coalesce(id, (SELECT coalesce(max(id), 0) FROM dim_stocks)
                         + row_number() OVER (PARTITION BY id IS NULL ORDER BY ticker))"""

TRACKED_STOCKS = (
    "SELECT ticker, company_name, should_fetch FROM dim_stocks WHERE should_fetch"
)

DUE_FOR_PRICES = f"SELECT ticker, company_name FROM dim_stocks WHERE {PRICE_DUE}"

DUE_FOR_STATEMENTS = (
    f"SELECT ticker, company_name FROM dim_stocks WHERE {STATEMENT_DUE}"
)

WORK_LIST = f"""
SELECT ticker, company_name, {PRICE_DUE} AS price_due, {STATEMENT_DUE} AS balance_due
FROM dim_stocks WHERE should_fetch
"""

_EFFECTIVE_REQUESTS = """
SELECT *, row_number() OVER (ORDER BY requested_at NULLS FIRST, request_id) AS turn
FROM (SELECT DISTINCT * REPLACE (upper(ticker) AS ticker) FROM watchlist_requests)
WHERE request_type = 'untrack' OR (request_type = 'track' AND company_name IS NOT NULL)
"""


def watchlist_after_requests_sql(condition: str) -> str:
    """Return SQL for the watchlist after applying the requests that match `condition`."""
    return f"""
    WITH requests AS (SELECT * FROM ({_EFFECTIVE_REQUESTS}) WHERE {condition}),
    tracks AS (
        SELECT ticker, last(company_name ORDER BY turn) AS new_name,
               first(requested_at ORDER BY turn) AS first_at
        FROM requests WHERE request_type = 'track' GROUP BY ticker),
    flags AS (
        SELECT ticker, last(request_type ORDER BY turn) = 'track' AS flag
        FROM requests GROUP BY ticker)
    SELECT {_NEW_ID} AS id, ticker, coalesce(new_name, company_name) AS company_name,
           coalesce(flag, should_fetch) AS should_fetch, last_price_sync_at,
           last_balance_sheet_sync_at,
           CASE WHEN s.id IS NULL THEN first_at ELSE created_at END AS created_at
    FROM dim_stocks s FULL JOIN tracks USING (ticker) LEFT JOIN flags USING (ticker)
    """


AFTER_TRACKING = watchlist_after_requests_sql("request_type = 'track'")

AFTER_UNTRACKING = watchlist_after_requests_sql("request_type = 'untrack'")


def latest_outcomes_sql(load_stats_sql: str) -> str:
    """Return SQL for each ticker's latest outcome, given a query of per-response outcomes."""
    return f"""
    SELECT s.ticker, last(outcome ORDER BY received_at NULLS FIRST, response_id) AS outcome
    FROM ({load_stats_sql}) s JOIN vendor_responses USING (response_id) GROUP BY s.ticker
    """


def _mark_synced_sql(sync_col: str, load_stats_sql: str) -> str:
    return f"""
    SELECT s.* REPLACE (
        CASE WHEN outcome IN ('LOADED', 'API_ERROR') THEN {RUN_TIME} ELSE {sync_col} END AS {sync_col})
    FROM dim_stocks s LEFT JOIN ({latest_outcomes_sql(load_stats_sql)}) USING (ticker)
    """


AFTER_PRICE_SYNC = _mark_synced_sql("last_price_sync_at", feeds.PRICE_LOAD_STATS)

AFTER_STATEMENT_SYNC = _mark_synced_sql(
    "last_balance_sheet_sync_at", feeds.STATEMENT_LOAD_STATS
)

RESOLVED_STOCKS = f"""
WITH loadable AS (
    SELECT ticker, true AS loads FROM ({feeds.VALIDATED_PRICES}) WHERE reject_reason IS NULL
    UNION SELECT ticker, true FROM ({feeds.VALIDATED_STATEMENTS}) WHERE reject_reason IS NULL)
SELECT ticker, {_NEW_ID} AS id, coalesce(company_name, ticker || ' Inc') AS company_name,
       coalesce(loads, should_fetch) AS should_fetch, last_price_sync_at,
       last_balance_sheet_sync_at,
       CASE WHEN s.id IS NULL THEN {RUN_TIME} ELSE created_at END AS created_at,
       s.id IS NULL AS is_new
FROM dim_stocks s FULL JOIN loadable USING (ticker)
"""

TRACKING_PERIODS = f"""
WITH events AS (
    SELECT ticker, turn, request_type, request_id, requested_at FROM ({_EFFECTIVE_REQUESTS})
    UNION ALL SELECT ticker, 0, 'track', NULL, NULL FROM dim_stocks WHERE should_fetch),
switches AS (
    SELECT * FROM events
    QUALIFY request_type <> lag(request_type, 1, 'untrack') OVER (PARTITION BY ticker ORDER BY turn))
SELECT ticker, (count(*) FILTER (request_type = 'track') OVER w)::INT AS spell_no,
       request_id AS opened_by, requested_at AS opened_at,
       lead(request_id) OVER w AS closed_by, lead(requested_at) OVER w AS closed_at
FROM switches WINDOW w AS (PARTITION BY ticker ORDER BY turn)
QUALIFY request_type = 'track'
"""
