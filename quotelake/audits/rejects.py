"""Audits of rejected records: weekly counts, resolution status and samples."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.feeds.records import build_feed_records, valid
from quotelake.feeds.responses import get_logged_payloads
from quotelake.functions.times import utc_date
from quotelake.operators.ranking import top_per_key
from quotelake.operators.skew import join_lookup
from quotelake.schemas import FEEDS, PRICE_FEED
from quotelake.sources.scratch import materialize


def summarize_weekly_validation(raw_log: DataFrame) -> DataFrame:
    """Return the count and share of records by validation result, per UTC week and feed."""
    timestamped = raw_log.filter("extracted_at IS NOT NULL")
    feed_results = (
        build_feed_records(get_logged_payloads(timestamped, feed), feed).selectExpr(
            f"trunc({utc_date('extracted_at')}, 'week') AS week_start",
            "api_called",
            "coalesce(reject_reason, 'valid') AS verdict",
            "ticker",
        )
        for feed in FEEDS
    )
    return (
        reduce(DataFrame.union, feed_results)
        .groupBy("week_start", "api_called", "verdict")
        .agg(F.expr("count(*) AS records"), F.expr("count(DISTINCT ticker) AS tickers"))
        .selectExpr(
            "*",
            "records / sum(records) OVER (PARTITION BY week_start, api_called) AS record_share",
        )
    )


def classify_reject_resolutions(raw_log: DataFrame) -> DataFrame:
    """Return the `resolution` of each ticker and price date that was ever rejected.

    The resolution is `fixed` if a valid entry follows the last rejection, `earlier_value` if valid
    entries only precede it, and otherwise `never_loaded`, which marks a gap worth backfilling.
    """
    key_cols = ["ticker", "raw_date"]
    records = build_feed_records(get_logged_payloads(raw_log, PRICE_FEED), PRICE_FEED)
    results = materialize(
        records.selectExpr(
            *key_cols, "struct(extracted_at, id) AS call", "reject_reason"
        )
    )
    # Materialize so the join has accurate size statistics for this side, which is usually small.
    rejections = materialize(
        results.filter("reject_reason IS NOT NULL")
        .groupBy(*key_cols)
        .agg(
            F.expr("count(*) AS rejections"),
            F.expr("max(call) AS last_call"),
            F.expr("max_by(reject_reason, call) AS last_reason"),
        )
    )
    return (
        join_lookup(valid(results), rejections, key_cols)
        .unionByName(rejections, allowMissingColumns=True)
        .groupBy(*rejections.columns)
        .agg(
            F.expr("count(call) AS loads"),
            F.expr("min(if(call > last_call, call, NULL)) AS fix"),
        )
        .selectExpr(
            *key_cols,
            "rejections",
            "last_call.id AS last_id",
            "last_reason",
            """CASE WHEN fix IS NOT NULL THEN 'fixed'
                    WHEN loads > 0 THEN 'earlier_value'
                    ELSE 'never_loaded' END AS resolution""",
            "fix.id AS fixed_by",
        )
    )


def sample_per_reason(
    quarantine: DataFrame, sample_size: int = 10, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of rejected records, stratified by feed and reject reason.

    Rows are ranked by a seeded hash of their key, so the sample is independent of row order and
    partitioning.
    """
    group_cols = ["api_called", "reject_reason"]
    key_cols = ["response_id", "entry_key"]
    sample_hash = F.expr(f"xxhash64({int(seed)}L, response_id, entry_key)")
    group_counts = quarantine.groupBy(*group_cols).agg(F.expr("count(*) AS group_rows"))
    sampled = top_per_key(
        quarantine, group_cols, [sample_hash, *key_cols], sample_size, "sample_no"
    )
    return sampled.join(group_counts, group_cols).select(
        *group_cols, "sample_no", "group_rows", *key_cols, "ticker"
    )
