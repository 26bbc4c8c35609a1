"""Resampling of daily prices: lower-frequency bars and forward-filled daily closes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.analytics.returns import filter_positive_closes
from quotelake.functions.series import STOCK_WINDOW

GRAINS = ("week", "month", "year")


def resample_bars(prices: DataFrame) -> DataFrame:
    """Build weekly, monthly and yearly OHLCV bars with one scan, map-side aggregation and one shuffle."""
    period_structs = ", ".join(
        f"struct('{grain}' AS grain, trunc(price_date, '{grain}') AS period_start)"
        for grain in GRAINS
    )
    return (
        prices.selectExpr("*", f"inline(array({period_structs}))")
        .groupBy("stock_id", "grain", "period_start")
        .agg(
            F.expr("min_by(open_price, price_date) AS open_price"),
            F.expr("max(high_price) AS high_price"),
            F.expr("min(low_price) AS low_price"),
            F.expr("max_by(close_price, price_date) AS close_price"),
            F.expr("sum(CAST(volume AS DECIMAL(28,0))) AS volume"),
            F.expr("count(*) AS trading_days"),
        )
    )


def forward_fill_closes(prices: DataFrame) -> DataFrame:
    """Forward-fill closes for every calendar day from each stock's first close to its last."""
    fill_end_expr = (
        f"coalesce(date_sub(lead(price_date) OVER ({STOCK_WINDOW}), 1), price_date)"
    )
    return (
        filter_positive_closes(prices)
        .selectExpr("*", f"{fill_end_expr} AS last_day")
        .selectExpr(
            "*", "explode(sequence(unix_date(price_date), unix_date(last_day))) AS day"
        )
        .selectExpr(
            "stock_id",
            "date_from_unix_date(day) AS calendar_date",
            "close_price",
            "price_date AS source_date",
            "day > unix_date(price_date) AS is_filled",
        )
    )
