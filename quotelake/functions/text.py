"""Locale-independent string functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def upper_case(text: str) -> str:
    """Build SQL that upper-cases a string with full Unicode case mapping. Plain `upper` uses the JVM locale."""
    return f"CAST(CAST(upper(collate({text}, 'UNICODE')) AS BINARY) AS STRING)"


def equals_ignore_case(column: str, text: str) -> Column:
    """Check whether a column equals a literal string after upper-casing both."""
    literal = f"CAST(X'{text.encode().hex()}' AS STRING)"
    return F.expr(f"{upper_case(column)} = {upper_case(literal)}")


def concat_distinct(expr: str) -> str:
    """Build a SQL aggregate that joins the distinct values of a low-cardinality expression with spaces."""
    return f"concat_ws(' ', collect_set(string({expr})))"
