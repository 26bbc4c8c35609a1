"""Daily returns, the input to most analytics and models.

Rows without a positive close are ignored. Returns are measured from the stock's previous valid
close, regardless of date gaps, and are not split-adjusted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.functions.numbers import relative_change
from quotelake.functions.series import STOCK_WINDOW, CUMULATIVE_WINDOW, trailing_window

TRADING_DAYS_PER_YEAR = 252

# Keeps one unadjusted split or bad tick from dominating a stock's statistics.
CLIPPED_RETURN = "if(abs(daily_return) > 0.2D, sign(daily_return) * 0.2D, daily_return)"

_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def filter_positive_closes(prices: DataFrame) -> DataFrame:
    return prices.filter("close_price > 0")


def with_returns(prices: DataFrame) -> DataFrame:
    """Add `previous_date`, `previous_close` and `daily_return`, null on a stock's first row."""
    return (
        filter_positive_closes(prices)
        .selectExpr(
            "*",
            f"lag(price_date) OVER ({STOCK_WINDOW}) AS previous_date",
            f"lag(close_price) OVER ({STOCK_WINDOW}) AS previous_close",
        )
        .selectExpr(
            "*", f"{relative_change('close_price', 'previous_close')} AS daily_return"
        )
    )


def returns(prices: DataFrame) -> DataFrame:
    """Apply `with_returns` and drop rows that have no previous close."""
    return with_returns(prices).filter("previous_close IS NOT NULL")


def build_return_series(prices: DataFrame, clipped: bool = False) -> DataFrame:
    """Build one row per stock with date-ordered arrays of `returns` and `days` (since the Unix epoch)."""
    return_expr = CLIPPED_RETURN if clipped else "daily_return"
    observation_struct = f"struct(unix_date(price_date) AS day, {return_expr} AS value)"
    return (
        returns(prices)
        .groupBy("stock_id")
        .agg(F.expr(f"sort_array(collect_list({observation_struct})) AS series"))
        .selectExpr("stock_id", "series.day AS days", "series.value AS returns")
    )


def with_volatility(prices: DataFrame, days: int = 20) -> DataFrame:
    """Compute daily returns and the annualised standard deviation of the trailing `days` returns."""
    volatility_expr = f"stddev_samp(daily_return) OVER ({trailing_window(days)}) * sqrt({TRADING_DAYS_PER_YEAR})"
    return with_returns(prices).selectExpr(
        "stock_id",
        "price_date",
        "previous_date",
        "daily_return",
        f"if(count(daily_return) OVER ({CUMULATIVE_WINDOW}) >= {days}, {volatility_expr}, NULL) AS volatility_{days}",
    )


def compute_monthly_quantiles(prices: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate each month's return quantiles across all stocks, within 1/`accuracy` relative rank error."""
    estimates = F.percentile_approx("daily_return", list(_QUANTILES.values()), accuracy)
    return (
        returns(prices)
        .groupBy(F.expr("trunc(price_date, 'month') AS month_start"))
        .agg(F.expr("count(*) AS return_count"), estimates.alias("estimates"))
        .selectExpr(
            "month_start",
            "return_count",
            *(f"estimates[{index}] AS {name}" for index, name in enumerate(_QUANTILES)),
        )
    )
