"""Monitor vendor API calls from the raw log stream: error rates and sessionization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.times import MICROS_PER_SECOND, time_bucket, utc_month
from quotelake.operators.execution import cached
from quotelake.plans.upsert import upsert
from quotelake.sources.store import Store
from quotelake.sources.tables import Table
from quotelake.streaming.runner import StreamJob

MIN_ALERT_ERRORS = 3


def error_rate_table(store: Store) -> Table:
    schema = (
        "window_start timestamp, api_called string, calls bigint, errors bigint, "
        "error_rate double, alert boolean"
    )
    key = ["window_start", "api_called"]
    return store.table("error_rates", schema, key, partition=utc_month("window_start"))


def error_rate_stream(store: Store, log_rows: DataFrame) -> StreamJob:
    """Build the job that counts calls and errors per feed in one-hour windows sliding every 15 minutes.

    Streaming state holds two counters per window and feed, so it grows with time, not call volume.
    A window triggers an alert when it has at least three errors and an error rate of at least 50%.
    """
    error_rates_df = (
        log_rows.groupBy(F.window("extracted_at", "1 hour", "15 minutes"), "api_called")
        .agg(
            F.expr("count(*) AS calls"), F.expr("count_if(status = 'ERROR') AS errors")
        )
        .selectExpr(
            "window.start AS window_start",
            "api_called",
            "calls",
            "errors",
            "errors / calls AS error_rate",
            f"errors >= {MIN_ALERT_ERRORS} AND 2 * errors >= calls AS alert",
        )
    )
    table = error_rate_table(store)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as updates_df:
            upsert(table, updates_df, table.partitions_of(updates_df))

    return StreamJob(
        store, "error_rates", error_rates_df, process_batch, state_partitions=2
    )


def session_table(store: Store) -> Table:
    """Return the sessions table. `last_id` and `batch_id` identify each session's last call and batch."""
    schema = (
        "ticker string, started_at timestamp, ended_at timestamp, calls bigint, errors bigint, "
        "last_status string, last_id bigint, batch_id bigint"
    )
    return store.table(
        "call_sessions",
        schema,
        ["ticker", "started_at"],
        partition=utc_month("ended_at"),
    )


def session_stream(
    store: Store, log_rows: DataFrame, gap_seconds: int = 1800
) -> StreamJob:
    """Build the job that groups each ticker's calls into sessions with gaps of at most `gap_seconds`.

    Spark's session windows require a watermark, which would drop late calls. Instead, each micro-batch
    is merged with the stored sessions of the affected months, so a late call can merge two sessions.
    """
    table = session_table(store)
    gap_us = gap_seconds * MICROS_PER_SECOND

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        calls_df = batch_df.filter("extracted_at IS NOT NULL").selectExpr(
            "ticker",
            "extracted_at AS started_at",
            "extracted_at AS ended_at",
            "1L AS calls",
            "CAST(status = 'ERROR' AS BIGINT) AS errors",
            "status AS last_status",
            "id AS last_id",
            f"{batch_id}L AS batch_id",
        )
        months_expr = f"collect_set({table.partition})"
        start, end, new_months = calls_df.selectExpr(
            "unix_micros(min(started_at))", "unix_micros(max(ended_at))", months_expr
        ).first()
        if not new_months:
            return
        candidates_df = table.read().filter(
            f"ended_at >= timestamp_micros({start - gap_us}) AND started_at <= timestamp_micros({end + gap_us})"
        )
        last_batch_id, stored_months = candidates_df.selectExpr(
            "max(batch_id)", months_expr
        ).first()
        if last_batch_id != batch_id:
            months = {*new_months, *stored_months}
            spans_df = _aggregate_spans(calls_df, time_bucket("started_at", gap_us))
            table.replace_partitions(
                _merge_spans(table.read(months).unionByName(spans_df), gap_us), months
            )

    return StreamJob(store, "call_sessions", log_rows, process_batch)


def _aggregate_spans(spans_df: DataFrame, group_expr: str) -> DataFrame:
    return (
        spans_df.groupBy("ticker", F.expr(f"{group_expr} AS span_group"))
        .agg(
            F.expr("min(started_at) AS started_at"),
            F.expr("max(ended_at) AS ended_at"),
            F.expr("sum(calls) AS calls"),
            F.expr("sum(errors) AS errors"),
            F.expr("max_by(last_status, struct(ended_at, last_id)) AS last_status"),
            F.expr("max_by(last_id, struct(ended_at, last_id)) AS last_id"),
            F.expr("max(batch_id) AS batch_id"),
        )
        .drop("span_group")
    )


def _merge_spans(spans_df: DataFrame, gap_us: int) -> DataFrame:
    """Merge each ticker's time spans that overlap or are at most `gap_us` microseconds apart.

    Calls are pre-aggregated into time buckets of that length, since calls in one bucket always share a
    session. This limits each ticker to a few spans per hour, regardless of call volume.
    """
    window = "PARTITION BY ticker ORDER BY started_at, last_id"
    previous_end = f"max(ended_at) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    sessionized_df = spans_df.selectExpr(
        "*",
        f"unix_micros(started_at) - unix_micros({previous_end}) > {gap_us} AS after_pause",
    ).selectExpr(
        "*",
        f"count_if(after_pause) OVER ({window} ROWS UNBOUNDED PRECEDING) AS session_no",
    )
    return _aggregate_spans(sessionized_df, "session_no")
