"""Audits of vendor API behavior, based on the raw log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.feeds.prices import parse_price_series
from quotelake.feeds.responses import CALL_ORDER, get_logged_payloads
from quotelake.feeds.statements import parse_report_arrays
from quotelake.functions.documents import strip_markers, parse_document, record_keys
from quotelake.functions.text import upper_case
from quotelake.operators.execution import with_columns_no_pushdown, spread
from quotelake.operators.sequences import OrderedGroups, find_consecutive_runs
from quotelake.schemas import PRICE_FEED, REPORT_ARRAY_KEYS, STATEMENT_FEED

_SERIES_KEY = ("api_called", "ticker")


def count_duplicate_payloads(raw_log: DataFrame) -> DataFrame:
    """Count successful calls whose payload is identical to the previous one, per feed and ticker.

    Payloads are compared by SHA-256 digest to avoid shuffling them.
    """
    digests = raw_log.filter("status = 'SUCCESS'").selectExpr(
        *_SERIES_KEY,
        *CALL_ORDER,
        "unhex(sha2(response_json, 256)) AS digest",
        "octet_length(response_json) AS bytes",
    )
    return (
        find_consecutive_runs(
            OrderedGroups.of(digests, _SERIES_KEY, CALL_ORDER), ["digest", "bytes"]
        )
        .groupBy(*_SERIES_KEY)
        .agg(
            F.expr("sum(run_length) AS responses"),
            F.expr("count(DISTINCT digest) AS distinct_bodies"),
            F.expr("sum(run_length - 1) AS unchanged"),
            F.expr("sum((run_length - 1) * bytes) AS unchanged_bytes"),
        )
    )


def find_error_streaks(raw_log: DataFrame) -> DataFrame:
    """Return each run of consecutive vendor errors per feed and ticker, with its recovery timestamp."""
    timestamped = raw_log.filter("extracted_at IS NOT NULL").selectExpr(
        *_SERIES_KEY, *CALL_ORDER, "status = 'ERROR' AS is_error"
    )
    return (
        find_consecutive_runs(
            OrderedGroups.of(timestamped, _SERIES_KEY, CALL_ORDER), ["is_error"]
        )
        .filter("is_error")
        .selectExpr(
            "first.id AS first_id",
            *_SERIES_KEY,
            "run_length AS errors",
            "first.extracted_at AS started_at",
            "last.extracted_at AS ended_at",
            "next.extracted_at AS recovered_at",
        )
    )


def profile_response_fields(raw_log: DataFrame) -> DataFrame:
    """Return counts and first/last seen timestamps for every top-level and record-level JSON key.

    Keys are deduplicated within each document for the response count, so the only shuffle carries
    one row per key.
    """
    documents = with_columns_no_pushdown(
        get_logged_payloads(raw_log),
        "array_distinct(json_object_keys(response_json)) AS top_keys",
        parse_price_series(_payload_for_feed(PRICE_FEED)).alias("series"),
        parse_report_arrays(_payload_for_feed(STATEMENT_FEED)).alias("arrays"),
    )
    report_arrays = ", ".join(f"arrays.{key}" for key in REPORT_ARRAY_KEYS.values())
    records = F.expr(
        f"flatten(array_compact(array(map_values(series), {report_arrays})))"
    )
    document_keys = with_columns_no_pushdown(
        documents.select(
            "api_called", "extracted_at", "top_keys", records.alias("records")
        ),
        F.flatten(F.array_compact(F.transform("records", record_keys))).alias(
            "record_keys"
        ),
    )

    def build_count_expr(
        keys_expr: str, level: str, occurrences: int, responses: int
    ) -> str:
        return f"""transform(coalesce({keys_expr}, array()), name -> struct('{level}' AS field_level,
            name AS field_name, {occurrences} AS occurrences, {responses} AS responses))"""

    count_exprs = (
        build_count_expr("top_keys", "top", 1, 1),
        build_count_expr("record_keys", "record", 1, 0),
        build_count_expr("array_distinct(record_keys)", "record", 0, 1),
    )
    return (
        document_keys.selectExpr(
            "api_called", "extracted_at", f"inline(concat({', '.join(count_exprs)}))"
        )
        .groupBy(
            "api_called",
            "field_level",
            F.expr(f"{strip_markers('field_name')} AS field_name"),
        )
        .agg(
            F.expr("sum(occurrences) AS occurrences"),
            F.expr("sum(responses) AS responses"),
            F.expr("min(extracted_at) AS first_seen"),
            F.expr("max(extracted_at) AS last_seen"),
        )
    )


def find_symbol_mismatches(raw_log: DataFrame) -> DataFrame:
    """Return successful responses whose payload symbol differs from the requested ticker."""
    price_doc = parse_document(
        _payload_for_feed(PRICE_FEED), "`Meta Data` struct<`2. Symbol`: string>"
    )
    statement_doc = parse_document(_payload_for_feed(STATEMENT_FEED), "symbol string")
    symbol = F.coalesce(price_doc["Meta Data"]["2. Symbol"], statement_doc["symbol"])
    return (
        with_columns_no_pushdown(
            spread(raw_log.filter("status = 'SUCCESS'"), "id"), symbol.alias("symbol")
        )
        .withColumn("body_symbol", F.expr(strip_markers("symbol")))
        .filter(f"{upper_case('body_symbol')} != {upper_case('ticker')}")
        .select("id", "api_called", "ticker", "body_symbol", "extracted_at")
    )


def _payload_for_feed(feed: str) -> Column:
    return F.expr(f"CASE WHEN api_called = '{feed}' THEN response_json END")
