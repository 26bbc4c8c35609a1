"""Deduplication and top-N selection per key.

Spark applies a literal rank limit on both sides of the shuffle (`WindowGroupLimit`). Each input
partition is therefore reduced first, so even a heavily skewed key shuffles only a few rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_per_key(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by `key`, keeping the last row when sorted by `order_cols` with nulls first."""
    order_by = ", ".join(f"{name} DESC" for name in order_cols)
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by}) AS _rank"
    return df.selectExpr("*", rank_expr).filter("_rank = 1").drop("_rank")


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    Limits above `spark.sql.optimizer.windowGroupLimitThreshold` (1,000) shuffle whole groups.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_cols))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {int(limit)}")
