"""Stock split detection and back-adjustment of historical prices.

A split appears as a persistent overnight price jump by a conventional ratio. A crash can look the
same, so candidates are validated against the share counts in the statements before and after. If those
are missing, the jump must be at least twofold and trading volume must move in the opposite direction.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.analytics.returns import filter_positive_closes
from quotelake.functions.series import STOCK_WINDOW, forward_window, preceding_window
from quotelake.operators.asof import asof_join
from quotelake.schemas import PRICE_KEY, PRICES

# Tolerances in natural-log units. They allow for normal overnight price moves and for share
# issuance or buybacks between two statements, respectively.
_PRICE_TOLERANCE = 0.08
_SHARE_TOLERANCE = 0.15


def detect_splits(prices: DataFrame, statements: DataFrame) -> DataFrame:
    """Return one row per detected split, dated on the first post-split trading day.

    `split_ratio` is the number of new shares per old share, below 1 for a reverse split.
    `split_evidence` is `share_count`, or `price_and_volume` when no statements can confirm the split.
    """
    share_counts = (
        statements.filter("shares_outstanding > 0")
        .groupBy("stock_id", F.expr("fiscal_date_ending AS price_date"))
        .agg(F.expr("avg(ln(shares_outstanding)) AS log_shares"))
    )
    candidates = asof_join(
        _find_persistent_jumps(prices), share_counts, *PRICE_KEY, same_day="after"
    )
    # Multiple splits between the same two statements are validated by their combined ratio.
    total_log_ratio = (
        "sum(ln(split_ratio)) OVER (PARTITION BY stock_id, before.price_date)"
    )
    return (
        candidates.selectExpr(
            "*",
            "after.log_shares - before.log_shares AS issued",
            f"{total_log_ratio} AS together",
        )
        .selectExpr(
            *PRICE_KEY,
            "split_ratio",
            f"""CASE WHEN least(abs(issued - ln(split_ratio)), abs(issued - together))
                          <= {_SHARE_TOLERANCE} AND abs(issued) > {_SHARE_TOLERANCE}
                         THEN 'share_count'
                     WHEN issued IS NULL AND multiple >= 2 AND volume_follows
                         THEN 'price_and_volume'
                END AS split_evidence""",
        )
        .filter("split_evidence IS NOT NULL")
    )


def _find_persistent_jumps(prices: DataFrame) -> DataFrame:
    """Find overnight jumps, up or down, near 3:2, 5:2 or an integer ratio that persist for several days."""
    window_before = f"OVER ({preceding_window(5)})"
    window_after = f"OVER ({forward_window(5)})"
    jump_ratio = "exp(abs(fall))"
    return (
        filter_positive_closes(prices)
        .selectExpr(
            *PRICE_KEY,
            "ln(close_price) AS close",
            "ln(if(open_price BETWEEN low_price AND high_price, open_price, NULL)) AS open",
            "ln(volume) AS log_volume",
        )
        .selectExpr(
            *PRICE_KEY,
            f"lag(close) OVER ({STOCK_WINDOW}) - coalesce(open, close) AS fall",
            f"avg(close) {window_before} - avg(close) {window_after} AS lasting_fall",
            f"avg(log_volume) {window_after} - avg(log_volume) {window_before} AS volume_rise",
        )
        .filter("abs(fall) > ln(1.25)")
        .selectExpr(
            "*",
            f"if({jump_ratio} < 2.75, rint(2 * {jump_ratio}) / 2, rint({jump_ratio})) AS multiple",
        )
        .filter(f"abs(abs(fall) - ln(multiple)) <= {_PRICE_TOLERANCE}")
        .filter("try_divide(lasting_fall, fall) > 0.7")
        .selectExpr(
            *PRICE_KEY,
            "multiple",
            "if(fall > 0, multiple, 1 / multiple) AS split_ratio",
            "volume_rise * fall > 0 AS volume_follows",
        )
    )


def adjust_for_splits(prices: DataFrame, splits: DataFrame) -> DataFrame:
    """Back-adjust prices and volumes to the current share basis, preserving price times volume.

    `split_factor` is the product of the ratios of all the stock's later splits. Each stock has few
    splits, so they are joined as a single array, which avoids sorting the prices.
    """
    splits_by_stock = splits.groupBy("stock_id").agg(
        F.expr(
            "sort_array(collect_list(struct(price_date, split_ratio, split_evidence))) AS splits"
        )
    )
    return (
        prices.join(splits_by_stock, "stock_id", "left")
        .selectExpr(
            "*",
            "get(filter(splits, split -> split.price_date = price_date), 0) AS today",
            """coalesce(aggregate(filter(splits, split -> split.price_date > price_date), 1D,
                        (product, split) -> product * split.split_ratio), 1D) AS split_factor""",
        )
        .selectExpr(
            *PRICE_KEY,
            "close_price",
            "volume",
            "today.split_ratio",
            "today.split_evidence",
            "split_factor",
            *(
                f"{name} / split_factor AS adjusted_{name.removesuffix('_price')}"
                for name in PRICES
            ),
            "volume * split_factor AS adjusted_volume",
        )
    )
