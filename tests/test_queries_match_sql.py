"""Check that every query expressible in SQL returns the same rows as its DuckDB reference."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from quotelake.analytics import queries as analytics
from quotelake.analytics import sql as analytics_sql
from quotelake.audits import queries as audits
from quotelake.audits import sql as audits_sql
from quotelake.cli import discover_queries
from quotelake.feeds import queries as feeds
from quotelake.feeds import sql as feeds_sql
from quotelake.plans import queries as plans
from quotelake.plans import sql as plans_sql
from quotelake.serving import queries as serving
from quotelake.serving import sql as serving_sql
from quotelake.streaming import queries as streaming
from quotelake.streaming import sql as streaming_sql
from quotelake.watchlist import queries as watchlist
from quotelake.watchlist import sql as watchlist_sql
from tests.awkward_export import generate_edge_case_tables, write_export
from tests.support import assert_matches_sql, hot_key_settings, settings

REFERENCE_SQL = {
    feeds.classify_responses: feeds_sql.RESPONSE_STATUSES,
    feeds.flatten_prices: feeds_sql.FLAT_PRICES,
    feeds.cast_prices: feeds_sql.CAST_PRICES,
    feeds.validate_prices: feeds_sql.VALIDATED_PRICES,
    feeds.normalize_balance_sheets: feeds_sql.NORMALIZED_STATEMENTS,
    feeds.validate_balance_sheets: feeds_sql.VALIDATED_STATEMENTS,
    feeds.parse_prices_strict: feeds_sql.STRICT_PRICES,
    feeds.parse_balance_sheets_strict: feeds_sql.STRICT_STATEMENTS,
    feeds.price_load_stats: feeds_sql.PRICE_LOAD_STATS,
    feeds.balance_load_stats: feeds_sql.STATEMENT_LOAD_STATS,
    watchlist.tracked_stocks: watchlist_sql.TRACKED_STOCKS,
    watchlist.stocks_due_price_sync: watchlist_sql.DUE_FOR_PRICES,
    watchlist.stocks_due_balance_sync: watchlist_sql.DUE_FOR_STATEMENTS,
    watchlist.sync_work_list: watchlist_sql.WORK_LIST,
    watchlist.track_stocks: watchlist_sql.AFTER_TRACKING,
    watchlist.untrack_stocks: watchlist_sql.AFTER_UNTRACKING,
    watchlist.mark_price_synced: watchlist_sql.AFTER_PRICE_SYNC,
    watchlist.mark_balance_synced: watchlist_sql.AFTER_STATEMENT_SYNC,
    watchlist.resolve_stock_ids: watchlist_sql.RESOLVED_STOCKS,
    watchlist.watchlist_history: watchlist_sql.TRACKING_PERIODS,
    serving.prices_with_stock: serving_sql.PRICES_WITH_STOCK,
    serving.balance_sheets_with_stock: serving_sql.STATEMENTS_WITH_STOCK,
    serving.latest_prices: serving_sql.LATEST_PRICES,
    serving.latest_balance_sheets: serving_sql.LATEST_STATEMENTS,
    serving.recent_prices: serving_sql.RECENT_PRICES,
    serving.recent_balance_sheets: serving_sql.RECENT_STATEMENTS,
    serving.peak_price_days: serving_sql.PEAK_DAYS,
    serving.bronze_tail: serving_sql.LOG_TAIL,
    serving.bronze_tail_prices: serving_sql.LATEST_PRICE_CALLS,
    serving.silver_prices_tail: serving_sql.PRICES_TAIL,
    serving.silver_balances_tail: serving_sql.STATEMENTS_TAIL,
    serving.price_report: serving_sql.FORMATTED_PRICES,
    serving.balance_report: serving_sql.FORMATTED_STATEMENTS,
    plans.land_payload_files: plans_sql.LANDED_FILES,
    plans.bronze_append: plans_sql.APPENDED_LOG,
    plans.ingest_prices: plans_sql.INGESTED_PRICES,
    plans.ingest_balance_sheets: plans_sql.INGESTED_STATEMENTS,
    plans.replay_bronze_prices: plans_sql.REPLAYED_PRICES,
    plans.replay_bronze_balance_sheets: plans_sql.REPLAYED_STATEMENTS,
    plans.upsert_prices: plans_sql.MERGED_PRICES,
    plans.upsert_balance_sheets: plans_sql.MERGED_STATEMENTS,
    plans.sync_all: plans_sql.SYNCED_SERIES,
    plans.sync_due_prices: plans_sql.PRICE_SYNC_OUTCOMES,
    plans.sync_due_balance_sheets: plans_sql.STATEMENT_SYNC_OUTCOMES,
    plans.resume_price_sync: plans_sql.STORE_AFTER_PRICE_SYNC,
    plans.apply_watchlist_requests: plans_sql.EDITED_WATCHLIST,
    plans.track_and_sync: plans_sql.TRACKED_AND_SYNCED,
    plans.purge_stocks: plans_sql.PURGE_COUNTS,
    plans.gold_refresh: plans_sql.GOLD_SERIES,
    plans.gold_latest_prices: serving_sql.LATEST_PRICES,
    plans.gold_latest_balance_sheets: serving_sql.LATEST_STATEMENTS,
    plans.gold_balances_by_period: plans_sql.ANNUAL_SNAPSHOT,
    plans.gold_incremental_refresh: plans_sql.UPDATED_SNAPSHOT,
    plans.bronze_archive: plans_sql.ARCHIVE_MANIFEST,
    plans.retrofit_balance_field: plans_sql.WIDENED_STATEMENTS,
    audits.constraint_violations: audits_sql.CONSTRAINT_VIOLATIONS,
    audits.unchanged_responses: audits_sql.DUPLICATE_PAYLOADS,
    audits.vendor_error_streaks: audits_sql.ERROR_STREAKS,
    audits.payload_schema_drift: audits_sql.OBSERVED_FIELDS,
    audits.payload_symbol_mismatches: audits_sql.SYMBOL_MISMATCHES,
    audits.reject_trend: audits_sql.WEEKLY_VALIDATION_SUMMARY,
    audits.reject_follow_up: audits_sql.REJECT_RESOLUTIONS,
    audits.price_revision_history: audits_sql.PRICE_VERSIONS,
    audits.prices_as_known_at: audits_sql.PRICES_AS_OF,
    audits.balance_restatements: audits_sql.RESTATEMENTS,
    audits.reconcile_bronze_silver: audits_sql.RAW_LOG_MISMATCHES,
    audits.stale_stocks: audits_sql.LAGGING_STOCKS,
    audits.price_gaps: audits_sql.PRICE_GAPS,
    audits.suspect_prices: audits_sql.IMPLAUSIBLE_PRICES,
    audits.copied_series_groups: audits_sql.DUPLICATE_GROUPS,
    audits.balance_consistency_breaks: audits_sql.STATEMENT_INCONSISTENCIES,
    audits.balance_measure_coverage: audits_sql.MEASURE_COVERAGE,
    analytics.daily_returns: analytics_sql.RETURNS_WITH_VOLATILITY,
    analytics.moving_averages: analytics_sql.MOVING_AVERAGES,
    analytics.year_high_low: analytics_sql.YEARLY_EXTREMES,
    analytics.max_drawdown: analytics_sql.WORST_DRAWDOWNS,
    analytics.price_bars: analytics_sql.PERIOD_BARS,
    analytics.filled_daily_closes: analytics_sql.CALENDAR_CLOSES,
    analytics.top_movers: analytics_sql.DAILY_MOVERS,
    analytics.market_index: analytics_sql.BREADTH_AND_INDEX,
    analytics.market_beta: analytics_sql.MARKET_BETAS,
    analytics.capped_index_weights: analytics_sql.CAPPED_WEIGHTS,
    analytics.daily_valuation: analytics_sql.VALUATIONS,
    analytics.balance_ratios: analytics_sql.STATEMENT_RATIOS,
    analytics.momentum_backtest: analytics_sql.MOMENTUM_QUINTILES,
    analytics.top_correlated_peers: analytics_sql.CORRELATED_PEERS,
    streaming.stream_ingest: streaming_sql.STREAMED_FACTS,
    streaming.dashboard_feed: streaming_sql.DASHBOARD,
    streaming.layer_status_feed: streaming_sql.LAYER_STATUS,
    streaming.stream_latest_prices: streaming_sql.LATEST_WRITES,
    streaming.stream_price_alerts: streaming_sql.ACTIVE_ALERTS,
    streaming.stream_error_rates: streaming_sql.ERROR_RATES,
    streaming.stream_call_sessions: streaming_sql.CALL_SESSIONS,
    streaming.stream_first_load_delay: streaming_sql.FIRST_LOAD_WAITS,
}

# Other test modules check the values returned by these queries.
QUERIES_WITHOUT_SQL = [
    query for query in discover_queries().values() if query not in REFERENCE_SQL
]

ORDERED_QUERIES = {
    serving.recent_prices,
    serving.recent_balance_sheets,
    serving.peak_price_days,
    serving.bronze_tail,
    serving.silver_prices_tail,
    serving.silver_balances_tail,
}

# Query results must not depend on any of these settings.
EDGE_CASE_SETTINGS = {
    "spark.sql.session.timeZone": "Asia/Kathmandu"
} | hot_key_settings(max_group_rows=9)


@pytest.fixture(scope="module", params=["given", "awkward", "empty"])
def data_dir(request, spark, export, tmp_path_factory):
    if request.param == "given":
        yield export
    elif request.param == "empty":
        yield write_export(tmp_path_factory.mktemp("empty"), {})
    else:
        tables = generate_edge_case_tables(request.config.getoption("--seed", 0))
        with settings(spark, EDGE_CASE_SETTINGS):
            yield write_export(tmp_path_factory.mktemp("awkward"), tables)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since each mostly waits on small Spark jobs."""
    callspecs = (getattr(item, "callspec", None) for item in request.session.items)
    selected_queries = {
        callspec.params.get("query") for callspec in callspecs if callspec
    }
    with ThreadPoolExecutor(6) as pool:
        yield {
            query: pool.submit(lambda query: query(spark, data_dir).toArrow(), query)
            for query in [*REFERENCE_SQL, *QUERIES_WITHOUT_SQL]
            if query in selected_queries
        }


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(results, data_dir, query):
    assert_matches_sql(
        results[query].result(),
        REFERENCE_SQL[query],
        data_dir,
        in_order=query in ORDERED_QUERIES,
    )


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SQL, ids=lambda query: query.__name__)
def test_query_without_sql_returns_only_finite_numbers(results, query):
    for column in results[query].result().columns:
        assert all(
            math.isfinite(value)
            for value in column.to_pylist()
            if isinstance(value, float)
        )
