"""Read a directory of exported `<name>.parquet` tables with explicit schemas."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from quotelake import schemas

# Default run time for queries over an export.
DEFAULT_RUN_TIME = datetime(2024, 1, 31, 1, tzinfo=UTC)

TABLE_SCHEMAS = {
    "vendor_responses": schemas.RESPONSES_SCHEMA,
    "bronze_api_responses": schemas.RAW_LOG_SCHEMA,
    "dim_stocks": schemas.STOCKS_SCHEMA,
    "fact_daily_prices": schemas.DAILY_PRICES_SCHEMA,
    "fact_balance_sheets": schemas.STATEMENTS_SCHEMA,
    "staged_prices": schemas.PRICE_WRITES_SCHEMA,
    "staged_balance_sheets": schemas.STATEMENT_WRITES_SCHEMA,
    "watchlist_requests": schemas.REQUESTS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an exported table, stored as either a single file or a directory of files."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several exported tables in the order given."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]
