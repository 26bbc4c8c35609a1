"""Entry points that run the audits against exported tables."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quotelake.audits import (
    constraints,
    copies,
    prices,
    rejects,
    revisions,
    statements,
    vendor,
)
from quotelake.feeds.records import build_feed_records, get_rejected_records
from quotelake.feeds.responses import classify, filter_by_feeds
from quotelake.schemas import FEEDS
from quotelake.sources.exports import (
    DEFAULT_RUN_TIME,
    TABLE_SCHEMAS,
    read_table,
    read_tables,
)
from quotelake.sources.scratch import materialize
from quotelake.sources.store import Store

DEFAULT_AS_OF_TIME = datetime(2024, 1, 17, 1, tzinfo=UTC)


def _read_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_api_responses")


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored and staged rows that violate each integrity constraint."""
    return constraints.audit_tables(
        {name: read_table(spark, data_dir, name) for name in TABLE_SCHEMAS}
    )


def unchanged_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the API calls and bytes spent on duplicate payloads."""
    return vendor.count_duplicate_payloads(_read_raw_log(spark, data_dir))


def vendor_error_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive vendor errors per ticker and feed, with their recovery times."""
    return vendor.find_error_streaks(_read_raw_log(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields the vendor sent and when, to detect added, renamed and dropped fields."""
    return vendor.profile_response_fields(_read_raw_log(spark, data_dir))


def payload_symbol_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find responses whose symbol differs from the requested ticker they are loaded under."""
    return vendor.find_symbol_mismatches(_read_raw_log(spark, data_dir))


def reject_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize validation results and rejection reasons by week and feed."""
    return rejects.summarize_weekly_validation(_read_raw_log(spark, data_dir))


def reject_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each rejected price date was corrected by a later response."""
    return rejects.classify_reject_resolutions(_read_raw_log(spark, data_dir))


def reject_review_sample(
    spark: SparkSession, data_dir: str, size: int = 10, seed: int = 0
) -> DataFrame:
    """Randomly sample rejected records per feed and reason, to help refine the validation rules."""
    responses = read_table(spark, data_dir, "vendor_responses")
    feed_rejects = (
        get_rejected_records(
            build_feed_records(classify(filter_by_feeds(responses, feed)), feed)
        )
        for feed in FEEDS
    )
    quarantine = materialize(reduce(DataFrame.union, feed_rejects).drop("raw_record"))
    return rejects.sample_per_reason(quarantine, size, seed)


def price_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the full version history of each staged daily price."""
    versions = revisions.build_price_versions(
        read_table(spark, data_dir, "staged_prices")
    )
    return Store.create(spark).publish("price_revision_history", versions)


def prices_as_known_at(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Return the staged prices as of `moment`, avoiding look-ahead bias from later corrections."""
    return revisions.get_prices_as_of(
        read_table(spark, data_dir, "staged_prices"), moment
    )


def balance_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measure restated by a newer statement version, with its old and new values."""
    tables = read_tables(
        spark, data_dir, "fact_balance_sheets", "staged_balance_sheets"
    )
    return revisions.find_restatements(*tables)


def approx_distinct_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct stocks and price rows written, to show how much data is resent."""
    return revisions.estimate_daily_cardinality(
        read_table(spark, data_dir, "staged_prices")
    )


def reconcile_bronze_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored prices against the raw log and return the discrepancies."""
    tables = read_tables(
        spark, data_dir, "bronze_api_responses", "fact_daily_prices", "dim_stocks"
    )
    return prices.reconcile_with_raw_log(*tables)


def stale_stocks(
    spark: SparkSession, data_dir: str, run_at: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Find tracked stocks with stale prices, including those with a recent sync timestamp."""
    tables = read_tables(spark, data_dir, "fact_daily_prices", "dim_stocks")
    return prices.find_lagging_stocks(*tables, run_at)


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ranges of missing trading days within each stock's history, for backfilling."""
    return prices.find_price_gaps(read_table(spark, data_dir, "fact_daily_prices"))


def suspect_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalous stored prices: zeros, values outside the day's range, spikes and jumps."""
    return prices.flag_implausible_prices(
        read_table(spark, data_dir, "fact_daily_prices")
    )


def copied_series_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of stocks linked directly or transitively by duplicate price histories."""
    return copies.find_duplicate_groups(
        read_table(spark, data_dir, "fact_daily_prices")
    )


def balance_consistency_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent subtotals and mismatches between annual and quarterly figures for the same date."""
    return statements.find_inconsistencies(
        read_table(spark, data_dir, "fact_balance_sheets")
    )


def balance_measure_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of each measure by period type and fiscal year."""
    return statements.compute_measure_coverage(
        read_table(spark, data_dir, "fact_balance_sheets")
    )
