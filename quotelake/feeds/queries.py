"""Queries that run each parsing and validation step on an export's pending vendor responses."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.feeds import prices, records, statements
from quotelake.feeds.responses import classify, filter_by_feeds
from quotelake.functions.documents import strip_markers
from quotelake.schemas import BAR, PRICE_FEED, STATEMENT_FEED, STATEMENT_VALUES
from quotelake.sources.exports import read_table

_REPORT_COLUMNS = ("id AS response_id", "period_type", "report_index", "ticker")
_STATEMENT_COLUMNS = (*_REPORT_COLUMNS, "fiscal_date_ending", *STATEMENT_VALUES)


def _read_calls(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return classify(
        filter_by_feeds(read_table(spark, data_dir, "vendor_responses"), feed)
    )


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as a SUCCESS, a vendor ERROR or a FAILED call."""
    calls = classify(read_table(spark, data_dir, "vendor_responses"))
    return calls.selectExpr("id AS response_id", "api_called", "ticker", "status")


def flatten_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per daily entry, with its five fields as raw strings."""
    entries = prices.with_raw_fields(
        prices.flatten_entries(_read_calls(spark, data_dir, PRICE_FEED))
    )
    raw_columns = (f"raw_{name}" for name in BAR)
    return entries.selectExpr("id AS response_id", "raw_date", "ticker", *raw_columns)


def cast_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each daily entry field by field, showing which fields fail to convert."""
    entries = prices.cast_entries(
        prices.flatten_entries(_read_calls(spark, data_dir, PRICE_FEED))
    )
    return entries.selectExpr(
        "id AS response_id", "raw_date", "ticker", "price_date", *BAR, "well_typed"
    )


def validate_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily entry with its values or the first validation rule it fails."""
    return prices.build_price_records(
        _read_calls(spark, data_dir, PRICE_FEED)
    ).selectExpr(
        "id AS response_id", "raw_date", "ticker", "price_date", *BAR, "reject_reason"
    )


def flatten_balance_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each annual and quarterly report as raw text, with its position in the response."""
    reports = statements.flatten_reports(_read_calls(spark, data_dir, STATEMENT_FEED))
    return reports.selectExpr(
        *_REPORT_COLUMNS, f"{strip_markers('raw_record')} AS raw_record"
    )


def normalize_balance_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast the fields of each report, without applying the accounting rules."""
    reports = statements.flatten_reports(_read_calls(spark, data_dir, STATEMENT_FEED))
    return statements.normalize_reports(reports).selectExpr(
        *_REPORT_COLUMNS,
        "fiscal_date_ending",
        "reported_currency",
        *statements.measure_columns(),
        "well_typed",
    )


def validate_balance_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report with its values or the first validation rule it fails."""
    reports = statements.build_statement_records(
        _read_calls(spark, data_dir, STATEMENT_FEED)
    )
    return reports.selectExpr(*_STATEMENT_COLUMNS, "reject_reason")


def parse_prices_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of price responses in which every entry is valid."""
    entries = records.drop_calls_with_rejects(
        prices.build_price_records(_read_calls(spark, data_dir, PRICE_FEED))
    )
    return entries.selectExpr("id AS response_id", "price_date", "ticker", *BAR)


def parse_balance_sheets_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports of statement responses in which every report is valid."""
    reports = statements.build_statement_records(
        _read_calls(spark, data_dir, STATEMENT_FEED)
    )
    return records.drop_calls_with_rejects(reports).selectExpr(*_STATEMENT_COLUMNS)


def price_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price response's outcome and its loaded and skipped entry counts."""
    entries = prices.build_price_records(
        _read_calls(spark, data_dir, PRICE_FEED), keep_empty=True
    )
    return records.summarize_call_outcomes(entries).selectExpr(
        "id AS response_id", "ticker", "outcome", "loaded_rows", "skipped_rows"
    )


def balance_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement response's outcome and its loaded and quarantined report counts."""
    reports = statements.build_statement_records(
        _read_calls(spark, data_dir, STATEMENT_FEED), keep_empty=True
    )
    outcomes = records.summarize_call_outcomes(
        reports,
        annual_loaded="period_type = 'Annual'",
        quarterly_loaded="period_type = 'Quarterly'",
    )
    return outcomes.selectExpr(
        "id AS response_id",
        "ticker",
        "outcome",
        "annual_loaded",
        "quarterly_loaded",
        "skipped_rows AS quarantined",
    )
