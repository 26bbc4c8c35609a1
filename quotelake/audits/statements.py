"""Consistency checks and measure coverage for stored statements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.schemas import MEASURES, STATEMENT_KEY, SUBTOTALS


def _find_failed_checks(
    df: DataFrame, check_name: str, expected_exprs: dict[str, str]
) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', {name}, CAST({expected} AS DECIMAL(38,0))"
        for name, expected in expected_exprs.items()
    )
    any_mismatch = " OR ".join(
        f"{name} != {expected}" for name, expected in expected_exprs.items()
    )
    return (
        df.filter(any_mismatch)
        .selectExpr(
            *STATEMENT_KEY,
            f"'{check_name}' AS check_name",
            f"stack({len(expected_exprs)}, {stack_args}) AS (measure, reported, expected)",
        )
        .filter("reported != expected")
    )


def find_inconsistencies(statements: DataFrame) -> DataFrame:
    """Return the measures that fail the `subtotal` or `year_end` check.

    A subtotal must equal the sum of its components, and an annual measure must match the quarterly
    statement for the same date. A check is skipped if any of its inputs is null.
    """
    subtotal_exprs = {
        total: f"CAST({a} AS DECIMAL(20,0)) + {b}"
        for total, (a, b) in SUBTOTALS.items()
    }
    quarterly = statements.filter("period_type = 'Quarterly'").selectExpr(
        "stock_id", "fiscal_date_ending", f"struct({', '.join(MEASURES)}) AS quarter"
    )
    annual = statements.filter("period_type = 'Annual'").join(
        quarterly, ["stock_id", "fiscal_date_ending"]
    )
    return _find_failed_checks(statements, "subtotal", subtotal_exprs).union(
        _find_failed_checks(
            annual, "year_end", {name: f"quarter.{name}" for name in MEASURES}
        )
    )


def compute_measure_coverage(statements: DataFrame) -> DataFrame:
    """Count null, zero and negative values per period type, fiscal year and measure.

    Statements are repartitioned by stock, period type and year before the measures are exploded,
    so each statement is shuffled only once.
    """
    group_cols = ["period_type", "fiscal_year"]
    stock_year_counts = (
        statements.withColumn("fiscal_year", F.year("fiscal_date_ending"))
        .repartition("stock_id", *group_cols)
        .selectExpr(
            "stock_id",
            *group_cols,
            f"posexplode(array({', '.join(MEASURES)})) AS (measure_no, value)",
        )
        .groupBy("stock_id", *group_cols, "measure_no")
        .agg(
            F.expr("count(*) AS statements"),
            F.expr("count_if(value IS NULL) AS null_values"),
            F.expr("count_if(value = 0) AS zero_values"),
            F.expr("count_if(value < 0) AS negative_values"),
            F.expr("least(count(value), 1) AS stocks_reporting"),
        )
    )
    count_cols = [
        "statements",
        "null_values",
        "zero_values",
        "negative_values",
        "stocks_reporting",
    ]
    return (
        stock_year_counts.groupBy(*group_cols, "measure_no")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in count_cols))
        .select(
            *group_cols,
            F.get(F.lit(list(MEASURES)), "measure_no").alias("measure"),
            *count_cols,
        )
    )
