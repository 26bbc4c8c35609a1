"""Refresh the dashboard and layer status views after each micro-batch or on demand."""

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.operators.execution import run_concurrently
from quotelake.operators.merge import join_old_and_new
from quotelake.plans import gold
from quotelake.plans.upsert import merge_writes
from quotelake.serving import boards
from quotelake.serving.views import newest_calls
from quotelake.sources.scratch import materialize, short_lived
from quotelake.sources.store import Store
from quotelake.sources.tables import FactTable, Table
from quotelake.streaming.ingest import load_batch
from quotelake.streaming.runner import StreamJob


def dashboard_table(store: Store) -> Table:
    return store.table("dashboard", f"{boards.DASHBOARD_SCHEMA}, row_json string")


def refresh_dashboard(store: Store) -> None:
    """Refresh the dashboard from the stored tables. Also required after a watchlist edit.

    The few highlighted prices are stored in a separate table, which is updated incrementally from the
    partitions written since the last refresh.
    """
    prices = store.prices
    target = store.table(
        "dashboard_prices",
        boards.HIGHLIGHTS_SCHEMA,
        ["stock_id"],
        partition=prices.bucket,
    )
    version = prices.version()
    changed = prices.changed_since(target)
    if changed is None:
        target.replace(boards.select_highlights(prices.read()), version)
    elif changed:
        buckets = prices.buckets_of(changed)
        with short_lived(store.spark):
            target.replace_partitions(
                _update_highlights(prices, changed, target), buckets, version
            )
    dashboard_table(store).replace(
        boards.with_json(boards.dashboard(target.read(), store.stocks.read()))
    )


def _update_highlights(
    prices: FactTable, changed: Collection[str], target: Table
) -> DataFrame:
    """Recompute highlights from the changed partitions and the existing highlights in `target`.

    An unchanged row can't outrank the previous peak, so unchanged partitions are read only for stocks
    whose peak is now lower, or equal but later. Finding those stocks joins just one row per stock.
    """
    columns = [*prices.key, *schemas.BAR]
    old_df = target.read(prices.buckets_of(changed))
    retained_df = (
        old_df.select(columns).filter(f"NOT {prices.lies_in(changed)}").distinct()
    )
    new_df = materialize(
        boards.select_highlights(
            prices.read(changed).select(columns).union(retained_df)
        )
    )
    rank_expr = "struct(-high_price AS depth, price_date) AS place"
    peak_dfs = (
        df.filter("section = 'max_days'").selectExpr("stock_id", rank_expr)
        for df in (old_df, new_df)
    )
    lower_peaks_df = join_old_and_new(*peak_dfs, ["stock_id"]).filter(
        "new.place > old.place"
    )
    rescan_ids_df, buckets = target.locate(lower_peaks_df.select("stock_id"))
    if not buckets:
        return new_df
    unchanged_df = prices.read_buckets(buckets, without=changed).select(columns)
    history_df = materialize(unchanged_df.join(rescan_ids_df, "stock_id", "left_semi"))
    changed_df = new_df.filter(prices.lies_in(changed)).join(
        rescan_ids_df, "stock_id", "left_semi"
    )
    recomputed_df = boards.select_highlights(history_df, changed_df)
    return new_df.join(rescan_ids_df, "stock_id", "left_anti").unionByName(
        recomputed_df
    )


def dashboard_stream(store: Store, writes: DataFrame) -> StreamJob:
    """Build the job that merges typed price writes and refreshes the dashboard."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_writes(store, schemas.PRICE_FEED, batch_df, newer_only=True)
        refresh_dashboard(store)

    return StreamJob(store, "dashboard", writes, process_batch)


def layer_status_table(store: Store) -> Table:
    return store.table("layer_status", f"{boards.LAYER_STATUS_SCHEMA}, row_json string")


def _recent_calls_table(store: Store) -> Table:
    """Return the table of the latest log rows, which avoids a full log scan in each micro-batch."""
    schema = "id bigint, api_called string, ticker string, status string, extracted_at timestamp"
    return store.table("newest_calls", schema)


def _merge_recent_calls(store: Store, log_rows: DataFrame) -> DataFrame:
    """Return the latest calls across the stored calls and `log_rows`, without response bodies."""
    limit = boards.LATEST_RESPONSES_LIMIT
    incoming_df = newest_calls(log_rows.drop("response_json"), limit)
    return newest_calls(
        _recent_calls_table(store).read().unionByName(incoming_df).distinct(), limit
    )


def _read_recent_prices(store: Store) -> tuple[DataFrame, bool]:
    """Return a superset of the latest prices, and whether an up-to-date snapshot allowed date pruning."""
    if gold.prices_are_current(store):
        latest = (
            store.gold_prices.read()
            .orderBy(F.desc("price_date"))
            .take(boards.LATEST_PRICES_LIMIT)
        )
        if len(latest) == boards.LATEST_PRICES_LIMIT:
            return store.prices.read_since(latest[-1].price_date), True
    return store.prices.read(), False


def _publish_layer_status(
    store: Store, calls_df: DataFrame, run_at: datetime | None
) -> None:
    gold_df = store.gold_prices.read()
    stocks_df = store.stocks.read()
    prices_df, is_pruned = _read_recent_prices(store)
    status_df = boards.layer_status(
        calls_df, prices_df, stocks_df, gold_df, run_at or datetime.now(UTC), is_pruned
    )
    layer_status_table(store).replace(boards.with_json(status_df))


def refresh_layer_status(store: Store, run_at: datetime | None = None) -> None:
    """Refresh the layer status view from the stored tables. Also required when the date changes."""
    log_df = store.raw_log.recent(boards.LATEST_RESPONSES_LIMIT)
    _publish_layer_status(store, _merge_recent_calls(store, log_df), run_at)


def layer_status_stream(
    store: Store, log_rows: DataFrame, run_at: datetime | None = None
) -> StreamJob:
    """Build the job that loads price responses and refreshes the layer status view."""
    recent_calls = _recent_calls_table(store)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            store.spark,
            lambda: load_batch(store, batch_df, [schemas.PRICE_FEED]),
            lambda: recent_calls.replace(_merge_recent_calls(store, batch_df)),
        )
        _publish_layer_status(store, recent_calls.read(), run_at)

    return StreamJob(store, "layer_status", log_rows, process_batch)
