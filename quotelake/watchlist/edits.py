"""Transformations that take the current watchlist and return the updated one.

Requests are aggregated to one row per ticker, so a ticker can have any number of requests.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.text import upper_case
from quotelake.functions.times import timestamp_literal
from quotelake.operators.sequences import with_position

REQUEST_ORDER = ("requested_at", "request_id")

# Ids are allocated within one of 65,536 blocks, each far larger than any possible number of stocks.
_ID_BLOCK_BITS = 48
_ID_BLOCKS = range(-(2**15), 2**15)


def get_effective_requests(requests: DataFrame) -> DataFrame:
    """Return the valid track and untrack requests, with upper-cased tickers and a `tracks` flag."""
    return requests.filter(
        "request_type = 'untrack' OR (request_type = 'track' AND company_name IS NOT NULL)"
    ).selectExpr(
        f"{upper_case('ticker')} AS ticker",
        "request_type = 'track' AS tracks",
        "company_name",
        *REQUEST_ORDER,
    )


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the distinct track requests with a null company name."""
    return requests.filter("request_type = 'track' AND company_name IS NULL").distinct()


def apply_requests(
    stocks: DataFrame, requests: DataFrame, purged_ids: DataFrame | None = None
) -> DataFrame:
    """Apply track and untrack requests to the watchlist, as if processed sequentially in time order.

    A track request upserts the ticker and overwrites its name; an untrack request only clears the flag.
    Existing ids, sync times and creation times are preserved, and `purged_ids` are never reused.
    """
    sort_key = f"struct({', '.join(REQUEST_ORDER)})"
    updates = (
        get_effective_requests(requests)
        .groupBy("ticker")
        .agg(
            F.expr(f"max_by(tracks, {sort_key}) AS ends_tracked"),
            F.expr(
                f"max_by(company_name, {sort_key}) FILTER (WHERE tracks) AS new_name"
            ),
            F.expr(
                f"min_by(requested_at, {sort_key}) FILTER (WHERE tracks) AS first_tracked_at"
            ),
        )
    )
    existing_stocks = stocks.join(updates, "ticker", "left").withColumns(
        {
            "company_name": F.coalesce("new_name", "company_name"),
            "should_fetch": F.coalesce("ends_tracked", "should_fetch"),
        }
    )
    new_stocks = (
        updates.filter("new_name IS NOT NULL")
        .join(stocks, "ticker", "left_anti")
        .selectExpr(
            "ticker",
            "new_name AS company_name",
            "ends_tracked AS should_fetch",
            "first_tracked_at AS created_at",
        )
    )
    return existing_stocks.select(*stocks.columns).unionByName(
        _assign_stock_ids(new_stocks, stocks, purged_ids)
    )


def resolve_stocks(
    stocks: DataFrame,
    tickers: DataFrame,
    run_at: datetime,
    purged_ids: DataFrame | None = None,
) -> DataFrame:
    """Return the watchlist with a tracked stock for each upper-case ticker that a load has data for.

    New tickers are inserted with a placeholder name and `is_new` set to true. Existing stocks keep
    their id and name. `purged_ids` are never reused.
    """
    incoming_tickers = tickers.selectExpr("ticker", "true AS loadable").distinct()
    existing_stocks = (
        stocks.join(incoming_tickers, "ticker", "left")
        .withColumn("should_fetch", F.coalesce("loadable", "should_fetch"))
        .select(*stocks.columns)
    )
    new_stocks = incoming_tickers.join(stocks, "ticker", "left_anti").selectExpr(
        "ticker",
        "concat(ticker, ' Inc') AS company_name",
        "true AS should_fetch",
        f"{timestamp_literal(run_at)} AS created_at",
    )
    return existing_stocks.selectExpr("*", "false AS is_new").unionByName(
        _assign_stock_ids(new_stocks, stocks, purged_ids).selectExpr(
            "*", "true AS is_new"
        )
    )


def get_stock_ids_to_purge(stocks: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the `stock_id` of every stock with a purge request."""
    purge_tickers = requests.filter("request_type = 'purge'").selectExpr(
        f"{upper_case('ticker')} AS ticker"
    )
    return stocks.join(purge_tickers.distinct(), "ticker", "left_semi").selectExpr(
        "id AS stock_id"
    )


def _assign_stock_ids(
    new_stocks: DataFrame, stocks: DataFrame, purged_ids: DataFrame | None
) -> DataFrame:
    """Assign consecutive unused ids to new stocks in ticker order, so the result is deterministic."""
    ids = stocks.select("id").union(new_stocks.selectExpr("NULL"))
    ids = ids if purged_ids is None else ids.union(purged_ids)
    new_stock_count, max_id, used_blocks = ids.selectExpr(
        "count_if(id IS NULL)",
        "max(id)",
        f"collect_set(shiftright(id, {_ID_BLOCK_BITS}))",
    ).first()
    if not new_stock_count:
        return stocks.limit(0)
    return with_position(new_stocks, ["ticker"], total=new_stock_count).selectExpr(
        f"position - 1 + {_first_free_id(max_id or 0, used_blocks)}L AS id",
        "ticker",
        "company_name",
        "should_fetch",
        "CAST(NULL AS TIMESTAMP) AS last_price_sync_at",
        "CAST(NULL AS TIMESTAMP) AS last_balance_sheet_sync_at",
        "created_at",
    )


def _first_free_id(max_id: int, used_blocks: list[int]) -> int:
    """Return `max_id + 1`, or the first id of an unused block if `max_id` is close to overflowing."""
    if max_id >> _ID_BLOCK_BITS < _ID_BLOCKS[-1]:
        return max_id + 1
    free_blocks = set(_ID_BLOCKS) - set(used_blocks)
    return min(free_blocks, key=lambda block: (block < 0, block)) << _ID_BLOCK_BITS
