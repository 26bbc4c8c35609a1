"""Check the physical plan properties that the jobs rely on at scale."""

import pytest

from quotelake.cli import discover_queries
from quotelake.sources.store import Store
from tests.support import settings

QUERIES = discover_queries()


@pytest.fixture
def plan(spark, export, capsys):
    def explain_query(name: str) -> str:
        QUERIES[name](spark, export).explain()
        return capsys.readouterr().out

    explain_settings = {
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.debug.maxToStringFields": "200",
    }
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", **explain_settings}
    ):
        yield explain_query


@pytest.mark.parametrize(
    "name",
    [
        "validate_prices",
        "validate_balance_sheets",
        "parse_prices_strict",
        "price_load_stats",
    ],
)
def test_validation_parses_each_json_level_once_with_one_shuffle_and_no_python_udfs(
    plan, name
):
    plan_text = plan(name)
    assert (plan_text.count("from_json("), plan_text.count("json_tuple(")) == (2, 1)
    assert plan_text.count("Exchange") == 1
    assert "Python" not in plan_text and "Arrow" not in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "daily_returns",
        "moving_averages",
        "year_high_low",
        "max_drawdown",
        "smoothed_indicators",
        "price_bars",
        "filled_daily_closes",
        "daily_valuation",
        "balance_ratios",
        "suspect_prices",
        "prices_as_known_at",
        "balance_restatements",
        "vendor_error_streaks",
        "watchlist_history",
    ],
)
def test_query_uses_single_shuffle(plan, name):
    assert plan(name).count("Exchange") == 1


@pytest.mark.parametrize(
    "name", ["latest_prices", "peak_price_days", "recent_prices", "top_movers"]
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in plan(name).splitlines()
    )


@pytest.mark.parametrize(
    "name", ["bronze_tail", "silver_prices_tail", "silver_balances_tail"]
)
def test_tail_queries_avoid_global_sort(plan, name):
    plan_text = plan(name)
    assert "TakeOrderedAndProject" in plan_text and "rangepartitioning" not in plan_text


@pytest.mark.parametrize(
    "name", ["latest_prices", "price_report", "top_movers", "constraint_violations"]
)
def test_watchlist_joins_do_not_force_broadcast(plan, name):
    assert "Broadcast" not in plan(name)


def test_scans_use_column_pruning_and_predicate_pushdown(plan):
    assert "response_json" not in plan("vendor_error_streaks")
    assert "EqualTo(period_type,Quarterly)" in plan("recent_balance_sheets")
    assert "open_price" not in plan("daily_returns")


def test_export_month_filter_is_pushed_down_to_parquet(spark, export, plan, capsys):
    Store.from_export(spark, export).prices.read(only=["2024-01-01_0"]).explain()
    assert "GreaterThanOrEqual(price_date,2024-01-01)" in capsys.readouterr().out
