"""Publish and read the gold snapshots, which don't change between refreshes."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.execution import run_concurrently
from quotelake.operators.merge import struct_fields_expr, join_old_and_new
from quotelake.operators.ranking import last_per_key
from quotelake.schemas import BAR, PRICE_KEY
from quotelake.serving import views
from quotelake.sources.scratch import Scratch
from quotelake.sources.store import Store
from quotelake.sources.tables import Table


def prices_are_current(store: Store) -> bool:
    """Return whether the price snapshot was built from the current version of the price table."""
    return store.prices.changed_since(store.gold_prices) == set()


def refresh_prices(store: Store, start_month: str | None = None) -> None:
    """Publish the price snapshot.

    `start_month` is the first day of a month, such as "2024-01-01". Earlier partitions are skipped, so
    pass it only if every stock that changed since the last refresh has a price on or after that date.
    """
    _refresh_snapshot(
        store, store.prices, store.gold_prices, views.latest_prices, start_month
    )


def refresh_statements(store: Store) -> None:
    """Publish the statement snapshot."""
    _refresh_snapshot(
        store, store.statements, store.gold_statements, views.latest_statements
    )


def _refresh_snapshot(
    store: Store,
    facts: Table,
    snapshot: Table,
    get_latest: Callable[..., DataFrame],
    start_month: str | None = None,
) -> None:
    """Refresh a snapshot incrementally from the fact partitions changed since any job last refreshed it.

    Facts are only deleted together with their stock, so the snapshot can be reused for other partitions.
    """
    version, changed_partitions = facts.version(), facts.changed_since(snapshot)
    if changed_partitions and start_month:
        changed_partitions = {
            partition for partition in changed_partitions if partition >= start_month
        }
    candidates = facts.read(changed_partitions)
    if changed_partitions is not None:
        unchanged_rows = snapshot.read().filter(
            f"NOT {facts.lies_in(changed_partitions)}"
        )
        candidates = candidates.unionByName(unchanged_rows, allowMissingColumns=True)
    snapshot.replace(get_latest(candidates, store.stocks.read()), built_from=version)


def refresh(store: Store) -> None:
    """Refresh both snapshots from the fact tables without blocking readers."""
    run_concurrently(
        store.spark, lambda: refresh_prices(store), lambda: refresh_statements(store)
    )


def read_published_prices(store: Store) -> DataFrame:
    """Read the latest published price snapshot, which is empty before the first refresh."""
    return store.gold_prices.read().drop("stock_id")


def read_published_statements(store: Store, period: str | None = "Annual") -> DataFrame:
    """Read the latest published statement snapshot for `period` (case-insensitive), or all periods if None."""
    statements = store.gold_statements.read().drop("stock_id")
    return (
        statements
        if period is None
        else statements.filter(F.col("period_type") == period.capitalize())
    )


def read_published_series(store: Store) -> DataFrame:
    """Union both snapshots, with one row per stock and series (Daily, Annual or Quarterly)."""
    prices = read_published_prices(store).selectExpr(
        "ticker", "'Daily' AS series", "company_name", "price_date AS latest_date", *BAR
    )
    statements = read_published_statements(store, None).withColumnsRenamed(
        {"period_type": "series", "fiscal_date_ending": "latest_date"}
    )
    return prices.unionByName(statements, allowMissingColumns=True)


def update_price_snapshot(store: Store, writes: DataFrame) -> DataFrame:
    """Upsert typed writes into the price snapshot without reading the price history.

    Returns the changed rows as published to `gold_price_changes`. Their `change_kind` is `added`
    for a stock's first price, `advanced` for a newer date and `corrected` for the same date.
    """
    latest_writes = last_per_key(
        writes, ["stock_id"], ["price_date", "extracted_at", "write_id"]
    )
    joined = join_old_and_new(
        store.gold_prices.read().select(*PRICE_KEY, *BAR), latest_writes, ["stock_id"]
    )
    latest_prices = joined.selectExpr(
        "stock_id",
        "if(new IS NULL OR new.price_date < old.price_date, old, new) AS latest",
        f"""CASE WHEN old IS NULL THEN 'added'
                 WHEN new.price_date > old.price_date THEN 'advanced'
                 WHEN new.price_date = old.price_date
                     AND {struct_fields_expr('new', BAR)} != {struct_fields_expr('old', BAR)} THEN 'corrected'
            END AS change_kind""",
    ).selectExpr("stock_id", "latest.*", "change_kind")
    with Scratch(store.spark, "snapshot") as scratch:
        snapshot = scratch.keep(
            views.with_stock(latest_prices, store.stocks.read()).drop("should_fetch")
        )
        changes = store.publish(
            "gold_price_changes", snapshot.filter("change_kind IS NOT NULL")
        )
        store.gold_prices.replace(snapshot)
    return changes
