"""Audits of the revision history of prices and statements."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.times import timestamp_literal, utc_date
from quotelake.operators.merge import struct_fields_expr
from quotelake.operators.sequences import OrderedGroups, find_consecutive_runs
from quotelake.schemas import BAR, MEASURES, PRICE_KEY, STATEMENT_KEY

WRITE_ORDER = ("extracted_at", "write_id")

# 2^15 registers give a standard error of 0.6 percent, in at most 32 KB per sketch.
_SKETCH_LG_CONFIG_K = 15


def build_price_versions(writes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of daily prices: one row per version with its validity interval."""
    return find_consecutive_runs(
        OrderedGroups.of(writes, PRICE_KEY, WRITE_ORDER, distinct=True), BAR
    ).selectExpr(
        *PRICE_KEY,
        "CAST(run_no AS INT) AS version_no",
        *BAR,
        "run_length AS writes",
        "first.extracted_at AS valid_from",
        "next.extracted_at AS valid_to",
        "next IS NULL AS is_current",
    )


def get_prices_as_of(writes: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of prices, flagging rows whose final values differ."""
    latest_expr = (
        f"max_by(struct(write_id, {', '.join(BAR)}), struct({', '.join(WRITE_ORDER)}))"
    )
    return (
        writes.filter("extracted_at IS NOT NULL")
        .groupBy(*PRICE_KEY)
        .agg(
            F.expr(
                f"{latest_expr} FILTER (WHERE extracted_at <= {timestamp_literal(as_of)}) AS known"
            ),
            F.expr(f"{latest_expr} AS final"),
        )
        .filter("known IS NOT NULL")
        .selectExpr(
            *PRICE_KEY,
            "known.*",
            f"{struct_fields_expr('known', BAR)} != {struct_fields_expr('final', BAR)} AS revised_later",
        )
    )


def find_restatements(statements: DataFrame, writes: DataFrame) -> DataFrame:
    """Return one row for each measure that a write changed from the previous version.

    The stored statement has no timestamp or write ID, so it sorts before all of its writes.
    """
    amounts_expr = f"array({', '.join(MEASURES)}) AS amounts"
    versions = writes.selectExpr(
        *STATEMENT_KEY, *WRITE_ORDER, amounts_expr
    ).unionByName(
        statements.selectExpr(*STATEMENT_KEY, amounts_expr), allowMissingColumns=True
    )
    stack_args = ", ".join(
        f"'{name}', earlier[{i}], amounts[{i}]" for i, name in enumerate(MEASURES)
    )
    return (
        OrderedGroups.of(versions, STATEMENT_KEY, WRITE_ORDER, distinct=True)
        .annotate(previous={"earlier": "amounts"})
        .rows()
        .filter("earlier != amounts")
        .selectExpr(
            "*",
            f"stack({len(MEASURES)}, {stack_args}) AS (measure, old_value, new_value)",
        )
        .filter("NOT (old_value <=> new_value)")
        .select(
            "write_id",
            "measure",
            *STATEMENT_KEY,
            "extracted_at",
            "old_value",
            "new_value",
        )
    )


def estimate_daily_cardinality(writes: DataFrame) -> DataFrame:
    """Return write counts and approximate distinct counts of stocks and price keys per UTC day.

    The cumulative estimate merges one small HyperLogLog sketch per day, so the writes are scanned
    only once.
    """
    cumulative_sketch = (
        "hll_union_agg(keys) OVER (ORDER BY write_date ROWS UNBOUNDED PRECEDING)"
    )
    return (
        writes.filter("extracted_at IS NOT NULL")
        .groupBy(F.expr(f"{utc_date('extracted_at')} AS write_date"))
        .agg(
            F.expr("count(*) AS write_rows"),
            F.expr(f"hll_sketch_agg(stock_id, {_SKETCH_LG_CONFIG_K}) AS stocks"),
            F.expr(
                f"hll_sketch_agg(xxhash64(stock_id, price_date), {_SKETCH_LG_CONFIG_K}) AS keys"
            ),
        )
        .selectExpr(
            "write_date",
            "write_rows",
            "hll_sketch_estimate(stocks) AS distinct_stocks",
            "hll_sketch_estimate(keys) AS distinct_keys",
            f"hll_sketch_estimate({cumulative_sketch}) AS keys_so_far",
        )
    )
