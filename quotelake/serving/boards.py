"""Live dashboard and layer status views. Each is a union of sections with unused columns set to null."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.ranking import top_per_key
from quotelake.schemas import BAR, BAR_DDL, DAILY_PRICES_SCHEMA, PRICE_FEED
from quotelake.serving import views
from quotelake.watchlist.schedule import get_due_stocks, tracked

HISTORY_ROWS = 10
LATEST_RESPONSES_LIMIT = 3
LATEST_PRICES_LIMIT = 6

_HEADER_DDL = "section string, ticker string, row_rank int, company_name string"
HIGHLIGHTS_SCHEMA = f"section string, row_rank int, {DAILY_PRICES_SCHEMA}"
DASHBOARD_SCHEMA = f"{_HEADER_DDL}, price_date date, {BAR_DDL}"
LAYER_STATUS_SCHEMA = (
    f"{_HEADER_DDL}, log_id bigint, status string, price_date date, {BAR_DDL}"
)


def select_highlights(
    prices: DataFrame, existing_highlights: DataFrame | None = None
) -> DataFrame:
    """Select each stock's peak day (`max_days`) and latest prices (`history`) for the dashboard.

    `existing_highlights` are precomputed from other price rows and are ranked in place of those rows.
    """

    def get_candidates(section: str) -> DataFrame:
        if existing_highlights is None:
            return prices
        return prices.union(
            existing_highlights.filter(F.col("section") == section).select(
                prices.columns
            )
        )

    peaks = top_per_key(
        get_candidates("max_days"),
        ["stock_id"],
        [F.desc("high_price"), "price_date"],
        1,
        "row_rank",
    )
    latest = top_per_key(
        get_candidates("history"),
        ["stock_id"],
        [F.desc("price_date")],
        HISTORY_ROWS,
        "row_rank",
    )
    return peaks.selectExpr("*", "'max_days' AS section").union(
        latest.selectExpr("*", "'history'")
    )


def dashboard(highlights: DataFrame, stocks: DataFrame) -> DataFrame:
    """Build the dashboard from the tracked stocks and the output of `select_highlights`."""
    joined = views.with_stock(highlights, tracked(stocks)).drop("company_name")
    return _union_sections(
        ["company_name", "price_date", *BAR],
        stocks=tracked(stocks).select("ticker", "company_name"),
        max_days=joined.filter("section = 'max_days'").drop("open_price", "low_price"),
        history=joined.filter("section = 'history'"),
    )


def get_latest_price_calls(raw_log: DataFrame) -> DataFrame:
    """Rank the three latest responses, then keep only the price calls."""
    latest = _with_row_rank(
        views.newest_calls(raw_log, LATEST_RESPONSES_LIMIT),
        "extracted_at DESC, id DESC",
    )
    return latest.filter(f"api_called = '{PRICE_FEED}'")


def layer_status(
    raw_log: DataFrame,
    prices: DataFrame,
    stocks: DataFrame,
    gold: DataFrame,
    run_at: datetime,
    narrowed: bool = False,
) -> DataFrame:
    """Return the stocks due for a price sync and the latest bronze, silver and gold rows.

    Set `narrowed` if `prices` is already filtered to the latest dates.
    """
    price_calls = get_latest_price_calls(raw_log)
    latest_prices = views.prices_tail(prices, stocks, LATEST_PRICES_LIMIT, narrowed)
    return _union_sections(
        ["company_name", "log_id", "status", "price_date", *BAR],
        pending_syncs=get_due_stocks(stocks, PRICE_FEED, run_at).select(
            "ticker", "company_name"
        ),
        bronze_data=price_calls.selectExpr(
            "ticker", "row_rank", "id AS log_id", "status"
        ),
        silver_data=_with_row_rank(latest_prices, "price_date DESC, ticker"),
        gold_data=gold,
    )


def with_json(df: DataFrame) -> DataFrame:
    """Serialize each row into a `row_json` column, ready to be pushed to a browser."""
    return df.selectExpr("*", "to_json(struct(*)) AS row_json")


def _with_row_rank(small_df: DataFrame, order_by: str) -> DataFrame:
    return small_df.selectExpr(
        "*", f"row_number() OVER (ORDER BY {order_by}) AS row_rank"
    )


def _union_sections(columns: Sequence[str], **sections: DataFrame) -> DataFrame:
    section_dfs = (
        df.withColumn("section", F.lit(name)) for name, df in sections.items()
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), section_dfs
    )
    return combined.selectExpr(
        "section", "ticker", "coalesce(row_rank, 1) AS row_rank", *columns
    )
