"""Per-stock technical indicators. Each requires one shuffle and constant work per row."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.analytics.returns import filter_positive_closes
from quotelake.functions.numbers import (
    TICKS_PER_UNIT,
    relative_change,
    exact_ratio,
    to_ticks,
)
from quotelake.functions.series import (
    ALL_PRECEDING_WINDOW,
    STOCK_WINDOW,
    CUMULATIVE_WINDOW,
)
from quotelake.operators.execution import spread
from quotelake.operators.histories import History, discounted_sums, map_histories

_YEAR_DAYS = 364
_RSI_ROWS = 14


def compute_moving_averages(prices: DataFrame) -> DataFrame:
    """Compute the 20, 50 and 200-period simple moving averages of the close and flag 50/200 crossovers.

    Rolling sums are differences of an exact running total, so floating-point error cannot affect ties.
    """
    window_sizes = (20, 50, 200)
    return (
        filter_positive_closes(prices)
        .selectExpr(
            "stock_id",
            "price_date",
            f"sum({to_ticks('close_price')}) OVER ({CUMULATIVE_WINDOW}) AS total",
            f"row_number() OVER ({STOCK_WINDOW}) AS row_no",
        )
        .selectExpr(
            "*",
            *(
                f"if(row_no >= {n}, total - lag(total, {n}, 0) OVER ({STOCK_WINDOW}), NULL) AS sum_{n}"
                for n in window_sizes
            ),
        )
        .selectExpr("*", "4 * sum_50 - sum_200 AS lead_of_50")
        .selectExpr("*", f"lag(lead_of_50) OVER ({STOCK_WINDOW}) AS earlier_lead")
        .selectExpr(
            "stock_id",
            "price_date",
            *(f"sum_{n} / {n * TICKS_PER_UNIT} AS sma_{n}" for n in window_sizes),
            """CASE WHEN lead_of_50 > 0 AND earlier_lead <= 0 THEN 'UP'
                    WHEN lead_of_50 < 0 AND earlier_lead >= 0 THEN 'DOWN' END AS crossing""",
        )
    )


def compute_yearly_extremes(prices: DataFrame) -> DataFrame:
    """Compute the rolling 52-week (364-day) high and lowest positive low, and flag new highs.

    A sliding frame would rescan a year of data for every row. Instead, dates are bucketed into 364-day
    blocks: each window is a prefix of the current block plus a suffix of the previous one, both computed
    as a running min or max. Rows are replicated into the next block (`echo = 1`) to supply the suffix.
    """
    partition_clause = (
        f"PARTITION BY stock_id, floor(unix_date(price_date) / {_YEAR_DAYS}) + echo"
    )
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prefix_window = f"OVER ({partition_clause} ORDER BY day_of_block {preceding_frame})"
    suffix_window = (
        f"OVER ({partition_clause} ORDER BY day_of_block DESC, echo {preceding_frame})"
    )

    def build_lookback_exprs(agg_func: str, column: str) -> str:
        return (
            f"{agg_func}(if(echo = 0, {column}, NULL)) {prefix_window}, "
            f"{agg_func}(if(echo = 1, {column}, NULL)) {suffix_window}"
        )

    return (
        spread(prices, "stock_id")
        .selectExpr(
            "stock_id",
            "price_date",
            "high_price",
            "if(low_price > 0, low_price, NULL) AS low_price",
            f"pmod(unix_date(price_date), {_YEAR_DAYS}) AS day_of_block",
            "explode(array(0, 1)) AS echo",
        )
        .selectExpr(
            "*",
            f"greatest({build_lookback_exprs('max', 'high_price')}) AS earlier_high",
            f"least({build_lookback_exprs('min', 'low_price')}) AS earlier_low",
        )
        .filter("echo = 0")
        .selectExpr(
            "stock_id",
            "price_date",
            "greatest(high_price, earlier_high) AS high_52w",
            "least(low_price, earlier_low) AS low_52w",
            "(high_price > earlier_high) IS TRUE AS new_high",
        )
    )


def compute_max_drawdowns(prices: DataFrame) -> DataFrame:
    """Compute each stock's maximum drawdown (earliest on ties) with its peak, trough and recovery dates."""
    dates = "if(close_price < peak, struct(peak_date, price_date AS trough_date, recovery_date), NULL)"
    drawdown = f"struct(abs({relative_change('close_price', 'peak')}) AS depth, {dates} AS dates)"
    return (
        filter_positive_closes(prices)
        .selectExpr(
            "*",
            f"coalesce(max(close_price) OVER ({ALL_PRECEDING_WINDOW}), 0) AS earlier_peak",
        )
        .selectExpr(
            "stock_id",
            "price_date",
            "close_price",
            f"max(close_price) OVER ({CUMULATIVE_WINDOW}) AS peak",
            f"max(if(close_price > earlier_peak, price_date, NULL)) OVER ({CUMULATIVE_WINDOW}) AS peak_date",
            f"""lead(if(close_price >= earlier_peak, price_date, NULL)) IGNORE NULLS
                OVER ({STOCK_WINDOW}) AS recovery_date""",
        )
        .groupBy("stock_id")
        .agg(
            F.expr(
                f"min_by({drawdown}, struct({exact_ratio('close_price', 'peak')}, price_date)) AS worst"
            )
        )
        .selectExpr("stock_id", "worst.depth AS max_drawdown", "worst.dates.*")
    )


def compute_ema_and_rsi(prices: DataFrame) -> DataFrame:
    """Compute the 12 and 26-period exponential moving averages and the 14-period relative strength index.

    Each value depends on the previous one, a recurrence that SQL window functions cannot express.
    """
    closes = filter_positive_closes(prices).selectExpr(
        "stock_id", "price_date", "CAST(close_price AS DOUBLE) AS close"
    )
    return map_histories(
        closes,
        _compute_stock_indicators,
        "price_date date, ema_12 double, ema_26 double, rsi_14 double",
    )


def _compute_stock_indicators(history: History) -> History:
    close = history["close"]
    return {
        "price_date": history["price_date"],
        "ema_12": _compute_ema(close, 2 / 13),
        "ema_26": _compute_ema(close, 2 / 27),
        "rsi_14": _compute_rsi(close),
    }


def _compute_ema(values: np.ndarray, alpha: float) -> np.ndarray:
    """Compute the EMA with smoothing factor `alpha`, seeded with the first value."""
    return discounted_sums(np.append(values[0], alpha * values[1:]), 1 - alpha)


def _compute_rsi(close: np.ndarray) -> np.ndarray:
    rsi = np.full(len(close), np.nan)
    if len(close) > _RSI_ROWS:
        deltas = np.diff(close)
        avg_gain, avg_loss = (
            _compute_ema(
                np.append(values[:_RSI_ROWS].mean(), values[_RSI_ROWS:]), 1 / _RSI_ROWS
            )
            for values in (deltas.clip(min=0), (-deltas).clip(min=0))
        )
        rsi[_RSI_ROWS:] = 50
        np.divide(
            100 * avg_gain,
            avg_gain + avg_loss,
            out=rsi[_RSI_ROWS:],
            where=avg_gain + avg_loss > 0,
        )
    return rsi
