"""Reconstruct each ticker's tracking periods, since the watchlist is overwritten and keeps no history."""

from pyspark.sql import DataFrame

from quotelake.operators.sequences import OrderedGroups, find_consecutive_runs
from quotelake.watchlist.edits import REQUEST_ORDER, get_effective_requests
from quotelake.watchlist.schedule import tracked


def build_tracking_periods(stocks: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one row per tracking period, with the requests that opened and closed it.

    An initially tracked stock gets a synthetic request with a null timestamp and id, which sorts
    first. Runs of track and untrack requests alternate, so every second run is a tracking period.
    """
    events = get_effective_requests(requests).drop("company_name")
    initial_events = tracked(stocks).selectExpr("ticker", "true AS tracks")
    events = events.unionByName(initial_events, allowMissingColumns=True)
    groups = OrderedGroups.of(events, ["ticker"], REQUEST_ORDER, distinct=True)
    return (
        find_consecutive_runs(groups, ["tracks"])
        .filter("tracks")
        .selectExpr(
            "ticker",
            "CAST((run_no + 1) DIV 2 AS INT) AS spell_no",
            "first.request_id AS opened_by",
            "first.requested_at AS opened_at",
            "next.request_id AS closed_by",
            "next.requested_at AS closed_at",
        )
    )
