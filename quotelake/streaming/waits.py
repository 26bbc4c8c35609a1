"""Measure the latency from a track request to the next successful price response.

A stream-stream join would pair every request for a hot ticker with every response within a day, and
would need a watermark to emit unmatched requests. Instead, the two streams are unioned into a single
event timeline, and each request is matched to the next response.
"""

from pyspark.sql import DataFrame

from quotelake.feeds.responses import as_calls, filter_by_feeds
from quotelake.functions.times import MICROS_PER_DAY, MICROS_PER_SECOND, utc_month
from quotelake.operators.execution import cached
from quotelake.operators.sequences import OrderedGroups
from quotelake.plans.upsert import upsert
from quotelake.schemas import PRICE_FEED
from quotelake.sources.store import Store
from quotelake.sources.tables import Table
from quotelake.streaming.runner import StreamJob, append_batch
from quotelake.watchlist.edits import get_effective_requests

MAX_WAIT_MICROS = MICROS_PER_DAY


def wait_table(store: Store) -> Table:
    """Return the table of requests and their matched responses, with nulls for unmatched requests."""
    schema = (
        "request_id bigint, ticker string, requested_at timestamp, response_id bigint, "
        "received_at timestamp, wait_seconds bigint"
    )
    return store.table(
        "first_load_waits", schema, ["request_id"], partition=utc_month("requested_at")
    )


def build_event_timeline(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Union track requests and successful price responses, dropping events with a null timestamp.

    The output columns are `id`, `is_answer`, `ticker` and `at`.
    """
    track_requests = get_effective_requests(requests).filter("tracks")
    successful_calls = as_calls(filter_by_feeds(responses, PRICE_FEED)).filter(
        "status = 'SUCCESS'"
    )
    return (
        track_requests.selectExpr(
            "request_id AS id", "false AS is_answer", "ticker", "requested_at AS at"
        )
        .union(successful_calls.selectExpr("id", "true", "ticker", "extracted_at"))
        .filter("at IS NOT NULL")
    )


def match_first_responses(events: DataFrame) -> DataFrame:
    """Match each request to its ticker's first response at or up to one day after the request time."""
    wait_micros = "unix_micros(next.at) - unix_micros(at)"
    return (
        OrderedGroups.of(events, ["ticker"], ["at", "is_answer", "id"], distinct=True)
        .annotate(following={"next": "if(is_answer, struct(at, id), NULL)"})
        .rows()
        .filter("NOT is_answer")
        .selectExpr(
            "id",
            "ticker",
            "at",
            f"if({wait_micros} <= {MAX_WAIT_MICROS}, next, NULL) AS next",
        )
        .selectExpr(
            "id AS request_id",
            "ticker",
            "at AS requested_at",
            "next.id AS response_id",
            "next.at AS received_at",
            f"({wait_micros}) DIV {MICROS_PER_SECOND} AS wait_seconds",
        )
    )


def wait_stream(store: Store, requests: DataFrame, responses: DataFrame) -> StreamJob:
    """Build the job that keeps wait times up to date, regardless of which input stream is ahead.

    A micro-batch can only affect requests from one day before its earliest event up to its latest event.
    """
    schema = (
        "batch_id bigint, id bigint, is_answer boolean, ticker string, at timestamp"
    )
    event_log = store.log("first_load_events", schema, ["batch_id", "id", "is_answer"])
    target_table = wait_table(store)

    def between(column: str, start: int, end: int) -> str:
        return f"{column} BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as events:
            min_ts, max_ts = events.selectExpr(
                "unix_micros(min(at))", "unix_micros(max(at))"
            ).first()
            if min_ts is None:
                return
            append_batch(event_log, events.distinct(), batch_id)
        candidates = event_log.read().filter(
            between("at", min_ts - MAX_WAIT_MICROS, max_ts + MAX_WAIT_MICROS)
        )
        is_affected = between("requested_at", min_ts - MAX_WAIT_MICROS, max_ts)
        request_times = (
            candidates.filter("NOT is_answer")
            .selectExpr("at AS requested_at")
            .filter(is_affected)
        )
        updates = match_first_responses(candidates.drop("batch_id")).filter(is_affected)
        upsert(target_table, updates, target_table.partitions_of(request_times))

    return StreamJob(
        store,
        "first_load_waits",
        build_event_timeline(requests, responses),
        process_batch,
    )
