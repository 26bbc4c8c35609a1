"""Checks for the unique-key, foreign-key, not-null and length constraints that Parquet doesn't enforce."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.text import upper_case
from quotelake.schemas import BAR, MAX_LENGTHS, PRICE_KEY, STATEMENT_KEY


def count_violations(
    df: DataFrame,
    key: Sequence[str],
    required_cols: Sequence[str],
    stocks: DataFrame | None = None,
) -> DataFrame:
    """Count a table's `violations` per `rule_name` in a single scan.

    `key` contains SQL expressions. Lengths are checked for every column that has a limit, and
    `stock_id` is validated as a foreign key if `stocks` is given.
    """
    row_rules = {"missing_value": [f"{name} IS NULL" for name in required_cols]}
    if length_limited_cols := [name for name in df.columns if name in MAX_LENGTHS]:
        row_rules["too_long"] = [
            f"length({name}) > {MAX_LENGTHS[name]}" for name in length_limited_cols
        ]
    key_counts = df.groupBy(*map(F.expr, key)).agg(
        F.expr("count(*) AS copies"),
        *(
            F.expr(f"count_if({' OR '.join(predicates)}) AS {rule}")
            for rule, predicates in row_rules.items()
        ),
    )
    count_exprs = {"repeated_key": "copies - 1", **{rule: rule for rule in row_rules}}
    if stocks is not None:
        key_counts = key_counts.join(
            stocks.select("id"), F.expr("stock_id = id"), "left"
        )
        count_exprs["unknown_stock"] = "if(id IS NULL, copies, 0)"
    totals = key_counts.selectExpr(
        *(f"coalesce(sum({expr}), 0) AS {rule}" for rule, expr in count_exprs.items())
    )
    return totals.unpivot([], list(count_exprs), "rule_name", "violations")


def audit_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count violations in the stored and staging tables (keyed by name), including zero counts."""
    stocks = tables["dim_stocks"]
    price_rules = (PRICE_KEY, (*PRICE_KEY, *BAR), stocks)
    statement_rules = (STATEMENT_KEY, STATEMENT_KEY, stocks)
    listing_rules = ([upper_case("ticker")], ["ticker", "company_name"])
    tables = {
        **tables,
        "watchlist_requests": tables["watchlist_requests"].filter(
            "request_type = 'track'"
        ),
    }
    rules_by_table = {
        "dim_stocks": listing_rules,
        "watchlist_requests": listing_rules,
        "fact_daily_prices": price_rules,
        "staged_prices": price_rules,
        "fact_balance_sheets": statement_rules,
        "staged_balance_sheets": statement_rules,
    }
    audits = (
        count_violations(tables[name], *rules).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, rules in rules_by_table.items()
    )
    return reduce(DataFrame.union, audits)
