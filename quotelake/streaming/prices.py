"""Change feeds over a stream of typed price writes: latest prices and large-move alerts.

Each feed is an append-only changelog. Applying its changes in `batch_id` order reconstructs the
current state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.analytics.returns import returns
from quotelake.operators.merge import join_old_and_new
from quotelake.operators.ranking import last_per_key, top_per_key
from quotelake.plans.upsert import latest_writes, upsert
from quotelake.schemas import BAR, PRICE_KEY, PRICE_TYPE
from quotelake.serving.views import with_stock
from quotelake.sources.logs import Log
from quotelake.sources.store import Store
from quotelake.sources.tables import FactTable
from quotelake.streaming.runner import StreamJob, append_batch
from quotelake.watchlist.schedule import tracked

_ALERT_SCHEMA = (
    "stock_id bigint, price_date date, ticker string, previous_date date, "
    f"previous_close {PRICE_TYPE}, close_price {PRICE_TYPE}, direction string"
)


def latest_price_changes(store: Store) -> Log:
    """Return the changelog of writes that changed a stock's latest price, by micro-batch."""
    schema = f"batch_id bigint, {schemas.DAILY_PRICES_SCHEMA}, write_id bigint, extracted_at timestamp"
    return store.log("latest_price_changes", schema, ["batch_id", "stock_id"])


def current_latest_prices(store: Store) -> DataFrame:
    return last_per_key(
        latest_price_changes(store).read(), ["stock_id"], ["batch_id"]
    ).drop("batch_id")


def latest_price_stream(
    store: Store, writes: DataFrame, state_partitions: int = 8
) -> StreamJob:
    """Build the job that tracks each stock's latest write, ordered by date, extraction time and ID.

    Streaming state holds that write and the timestamp of the micro-batch that first delivered it. A stock
    is emitted only in that batch, so stale and duplicate writes produce no output. `state_partitions`
    can't be changed after the first run, so allow one per million expected stocks.
    """
    negated_batch_time = "-unix_micros(current_timestamp())"
    candidate_expr = (
        f"struct(price_date, extracted_at, write_id, {', '.join(BAR)}, seniority)"
    )
    changes_df = (
        writes.selectExpr("*", f"{negated_batch_time} AS seniority")
        .groupBy("stock_id")
        .agg(F.expr(f"max({candidate_expr}) AS latest"))
        .filter(f"latest.seniority = {negated_batch_time}")
        .selectExpr("stock_id", "latest.*")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(latest_price_changes(store), batch_df, batch_id)

    return StreamJob(
        store, "latest_prices", changes_df, process_batch, state_partitions
    )


def alert_changes(store: Store) -> Log:
    """Return the changelog of alerts `raised`, `changed` or `withdrawn` in each micro-batch."""
    return store.log(
        "alert_changes",
        f"batch_id bigint, action string, {_ALERT_SCHEMA}",
        ["batch_id", *PRICE_KEY],
    )


def standing_alerts(store: Store) -> FactTable:
    """Return the table of currently active alerts."""
    return store.fact_table("standing_alerts", _ALERT_SCHEMA, PRICE_KEY, "year")


def large_moves(closes_df: DataFrame, stocks_df: DataFrame, percent: int) -> DataFrame:
    """Return the closes of tracked stocks that moved at least `percent` percent from the previous close."""
    moves_df = returns(closes_df).filter(
        f"100 * abs(close_price - previous_close) >= {percent} * previous_close"
    )
    return with_stock(moves_df, tracked(stocks_df)).selectExpr(
        "*", "if(close_price > previous_close, 'UP', 'DOWN') AS direction"
    )


def alert_stream(store: Store, writes: DataFrame, percent: int = 5) -> StreamJob:
    """Build the job that raises alerts and withdraws those invalidated by corrections or late data.

    Only each stock's date range in the micro-batch, plus the next close after it, is re-evaluated.
    """
    schema = f"stock_id bigint, price_date date, close_price {PRICE_TYPE}, {schemas.LINEAGE_DDL}"
    closes = store.fact_table("alert_closes", schema, PRICE_KEY, "month")
    changelog = alert_changes(store)
    alerts = standing_alerts(store)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.select(
            *PRICE_KEY, "close_price", "extracted_at", "write_id"
        )
        latest_df, partitions = closes.locate(latest_writes(incoming_df, PRICE_KEY))
        upsert(closes, latest_df, partitions, newer_only=True)

        ranges_df = latest_df.groupBy("stock_id").agg(
            F.min("price_date").alias("since"), F.max("price_date").alias("until")
        )
        old_df = alerts.read(alerts.divided_at(partitions)[0]).join(
            ranges_df, "stock_id"
        )
        old_df = old_df.filter("price_date >= since AND previous_date <= until").select(
            alerts.columns
        )
        context_df = closes.read(
            _find_context_partitions(closes, ranges_df, partitions)
        )
        new_df = large_moves(
            _get_closes_with_neighbors(context_df, ranges_df),
            store.stocks.read(),
            percent,
        )
        diff_df, changed_partitions = alerts.locate(_diff_alerts(old_df, new_df))
        if changed_partitions:
            # Write the changelog first: a retry computes the same diff until the active alerts are updated.
            append_batch(changelog, diff_df, batch_id)
            unchanged_df = alerts.read(changed_partitions).join(
                diff_df, list(PRICE_KEY), "left_anti"
            )
            upserts_df = diff_df.filter("action != 'withdrawn'").drop("action")
            alerts.replace_partitions(
                unchanged_df.unionByName(upserts_df), changed_partitions
            )

    return StreamJob(store, "alerts", writes, process_batch)


def _find_context_partitions(
    closes: FactTable, ranges_df: DataFrame, partitions: list[str]
) -> list[str]:
    """Return the partitions that cover the date ranges and their adjacent closes.

    A stock's previous close is almost always in the month before the batch. Older months are read only
    for buckets containing a new stock or one with a long gap in its history.
    """
    recent, older = closes.divided_at(partitions)
    if not older:
        return recent
    first_dates = closes.read(recent).filter("close_price > 0").groupBy("stock_id")
    first_dates = first_dates.agg(F.min("price_date").alias("first_date"))
    missing = ranges_df.join(first_dates, "stock_id", "left").filter(
        "first_date IS NULL OR first_date >= since"
    )
    missing = closes.partitions_of(
        missing.selectExpr("stock_id", "since AS price_date")
    )
    buckets = closes.buckets_of(missing)
    return recent + [
        partition for partition in older if closes.buckets_of([partition]) <= buckets
    ]


def _get_closes_with_neighbors(closes_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Return the positive closes in each stock's date range, plus the nearest one on either side."""
    clamped_date = "greatest(least(price_date, until + 1), since - 1) AS slot"
    positive_df = closes_df.filter("close_price > 0")
    clamped_df = positive_df.join(ranges_df, "stock_id").selectExpr(
        *PRICE_KEY, "close_price", clamped_date
    )
    return top_per_key(
        clamped_df, ["stock_id", "slot"], [F.abs(F.datediff("price_date", "slot"))], 1
    )


def _diff_alerts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    action_expr = "CASE WHEN old IS NULL THEN 'raised' WHEN new IS NULL THEN 'withdrawn' ELSE 'changed' END"
    changed_df = join_old_and_new(old_df, new_df, PRICE_KEY).filter("NOT (old <=> new)")
    return changed_df.selectExpr(
        f"{action_expr} AS action", *PRICE_KEY, "inline(array(coalesce(new, old)))"
    )
