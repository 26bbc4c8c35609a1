"""Logic shared by both feeds: valid and rejected records, strict parsing and load outcomes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.feeds.prices import build_price_records
from quotelake.feeds.responses import CALL_ORDER
from quotelake.feeds.statements import build_statement_records
from quotelake.operators.ranking import last_per_key
from quotelake.schemas import (
    BAR,
    FEEDS,
    LINEAGE,
    PRICE_FEED,
    STATEMENT_FEED,
    STATEMENT_VALUES,
)


def build_feed_records(
    calls: DataFrame,
    feed: str,
    keep_empty: bool = False,
    added: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse and validate the records in one feed's successful calls."""
    if feed == PRICE_FEED:
        return build_price_records(calls, keep_empty)
    if feed == STATEMENT_FEED:
        return build_statement_records(calls, keep_empty, added)
    raise ValueError(f"Unknown feed {feed!r}; expected one of {FEEDS}.")


def valid(records: DataFrame) -> DataFrame:
    return records.filter("reject_reason IS NULL")


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that failed validation, in the quarantine schema."""
    return records.filter(
        "reject_reason IS NOT NULL AND entry_key IS NOT NULL"
    ).selectExpr(
        "id AS response_id",
        "entry_key",
        "api_called",
        "ticker",
        "period_type",
        "raw_date",
        "reject_reason",
        "raw_record",
    )


def drop_calls_with_rejects(records: DataFrame) -> DataFrame:
    """Keep only records from calls with no rejects. Each window partition holds at most one document."""
    reject_count = F.expr("count(reject_reason) OVER (PARTITION BY id)")
    return (
        records.withColumn("rejects", reject_count)
        .filter("rejects = 0")
        .drop("rejects")
    )


def get_latest_valid_records(
    records: DataFrame, feed: str, added: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the latest valid record per ticker and date (and period type, for statements).

    A rejected correction does not overwrite earlier values. `source_id` is the id of the call that
    supplied the record.
    """
    valid_records = valid(records).withColumnRenamed("id", "source_id")
    if feed == PRICE_FEED:
        key_columns = ["ticker", "price_date"]
        value_columns = BAR
        order_by = LINEAGE
    else:
        key_columns = ["ticker", "fiscal_date_ending", "period_type"]
        value_columns = [*STATEMENT_VALUES, *(added or ())]
        order_by = [*LINEAGE, "report_index"]
    return last_per_key(
        valid_records.select(*key_columns, *value_columns, *order_by),
        key_columns,
        order_by,
    ).drop("report_index")


def summarize_call_outcomes(records: DataFrame, **extra_counts: str) -> DataFrame:
    """Return one row per call with its `outcome`, `loaded_rows` and `skipped_rows`.

    Expects records built with `keep_empty`. `extra_counts` maps additional count columns to SQL
    conditions on the valid records. A price call with no valid entries is NO_VALID_ROWS, whereas a
    statement call with no reports is normal.
    """
    conditions = {
        "loaded_rows": "reject_reason IS NULL",
        "skipped_rows": "reject_reason IS NOT NULL AND entry_key IS NOT NULL",
        **{
            name: f"reject_reason IS NULL AND {condition}"
            for name, condition in extra_counts.items()
        },
    }
    outcome = f"""
        CASE WHEN status = 'FAILED' THEN 'CALL_FAILED'
             WHEN status = 'ERROR' THEN 'API_ERROR'
             WHEN loaded_rows = 0 AND api_called = '{PRICE_FEED}' THEN 'NO_VALID_ROWS'
             ELSE 'LOADED' END"""
    return (
        records.groupBy("id", "api_called", "ticker", "status", "extracted_at")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
        .withColumn("outcome", F.expr(outcome))
    )


def get_latest_outcomes(records: DataFrame) -> DataFrame:
    """Return the `outcome` of each ticker's latest call, given one feed's records built with `keep_empty`."""
    outcomes = summarize_call_outcomes(records).select("ticker", "outcome", *CALL_ORDER)
    return last_per_key(outcomes, ["ticker"], CALL_ORDER).select("ticker", "outcome")


def get_finished_tickers(
    outcomes: DataFrame, retry_api_errors: bool = False
) -> DataFrame:
    """Return the tickers that need no more API calls today.

    A vendor error counts as finished unless `retry_api_errors` is set, since a retry would usually
    just count against an API quota that is already exhausted.
    """
    terminal_outcomes = ["LOADED"] if retry_api_errors else ["LOADED", "API_ERROR"]
    return outcomes.filter(F.col("outcome").isin(terminal_outcomes)).select("ticker")
