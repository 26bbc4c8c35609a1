"""Vendor response classification.

A *call* is a response in the raw log schema. Its status is SUCCESS, ERROR when the vendor returned
an error or a rate-limit notice, or FAILED when the response did not deliver exactly one JSON object.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.documents import object_keys
from quotelake.functions.text import upper_case
from quotelake.operators.execution import with_columns_no_pushdown, spread
from quotelake.operators.skew import join_lookup
from quotelake.schemas import VENDOR_ERROR_KEYS

CALL_ORDER = ("extracted_at", "id")


def with_status(responses: DataFrame) -> DataFrame:
    """Add a `status` derived from `response_json`. An error key means ERROR regardless of its value."""
    is_error = F.arrays_overlap(
        object_keys("response_json"), F.lit(list(VENDOR_ERROR_KEYS))
    )
    status = "CASE WHEN is_error THEN 'ERROR' WHEN NOT is_error THEN 'SUCCESS' ELSE 'FAILED' END"
    return with_columns_no_pushdown(responses, is_error.alias("is_error")).selectExpr(
        *responses.columns, f"{status} AS status"
    )


def as_calls(responses: DataFrame) -> DataFrame:
    """Convert batch or streaming responses to calls. Tickers are upper-cased but not trimmed."""
    return with_status(
        responses.selectExpr(
            "response_id AS id",
            "api_called",
            f"{upper_case('ticker')} AS ticker",
            "CASE WHEN http_status BETWEEN 200 AND 299 THEN response_body END AS response_json",
            "received_at AS extracted_at",
        )
    )


def classify(responses: DataFrame, stocks: DataFrame | None = None) -> DataFrame:
    """Return one call per response id, optionally filtered to the tickers in `stocks`.

    Rows with the same id are duplicates. The ticker join excludes the response bodies, so they are
    shuffled only once, by id, and a hot ticker cannot skew their partitions.
    """
    deduplicated = spread(responses, "response_id").dropDuplicates(["response_id"])
    if stocks is not None:
        tickers = responses.selectExpr(
            "response_id", f"{upper_case('ticker')} AS ticker"
        )
        matched_ids = join_lookup(tickers, stocks.select("ticker"), ["ticker"]).select(
            "response_id"
        )
        deduplicated = deduplicated.join(
            matched_ids.distinct(), "response_id", "left_semi"
        )
    return as_calls(deduplicated)


def filter_by_feeds(df: DataFrame, *feeds: str) -> DataFrame:
    """Filter responses or calls to the given feeds."""
    return df.filter(F.col("api_called").isin(*feeds))


def get_logged_payloads(raw_log: DataFrame, *feeds: str) -> DataFrame:
    """Return the log's successful calls for `feeds` (default: all), repartitioned for parsing."""
    calls = raw_log.filter("status = 'SUCCESS'")
    calls = spread(filter_by_feeds(calls, *feeds) if feeds else calls, "id")
    return calls.withColumn("ticker", F.expr(upper_case("ticker")))
