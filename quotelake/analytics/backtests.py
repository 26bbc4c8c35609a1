"""Backtests of two simple trading strategies, without transaction costs or split adjustment."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.analytics.returns import filter_positive_closes
from quotelake.functions.numbers import (
    relative_change,
    exact_ratio,
    from_ticks,
    to_ticks,
)
from quotelake.operators.histories import History, map_histories
from quotelake.operators.sequences import with_position
from quotelake.sources.scratch import materialize


def backtest_breakout_trades(
    prices: DataFrame, lookback_rows: int = 20, stop_percent: int = 90
) -> DataFrame:
    """Backtest a breakout strategy with a trailing stop.

    Enter when the close exceeds the previous `lookback_rows` closes, and exit when it falls to
    `stop_percent` percent of the peak close since entry. Trades still open at the end have a null exit.
    """

    def simulate_trades(history: History) -> History:
        entries, exits = _find_entries_and_exits(
            history["close"], lookback_rows, stop_percent
        )
        dates = np.append(history["price_date"], np.datetime64("NaT", "D"))
        closes = np.append(history["close"], 0)
        return {
            "entry_date": dates[entries],
            "entry": closes[entries],
            "exit_date": dates[exits],
            "exit": closes[exits],
        }

    closes = filter_positive_closes(prices).selectExpr(
        "stock_id", "price_date", f"{to_ticks('close_price')} AS close"
    )
    trades = map_histories(
        closes,
        simulate_trades,
        "entry_date date, entry bigint, exit_date date, exit bigint",
    )
    return trades.selectExpr(
        "stock_id",
        "entry_date",
        f"{from_ticks('entry')} AS entry_price",
        "exit_date",
        f"{from_ticks('nullif(exit, 0)')} AS exit_price",
        "nullif(exit, 0) / entry - 1 AS trade_return",
    )


def _find_entries_and_exits(
    closes: np.ndarray, lookback_rows: int, stop_percent: int
) -> tuple[list[int], list[int]]:
    """Return the entry and exit row indices. An open trade gets the exit index `len(closes)`."""
    entries, exits = [], []
    if len(closes) <= lookback_rows:
        return entries, exits
    rolling_max = np.lib.stride_tricks.sliding_window_view(
        closes[:-1], lookback_rows
    ).max(axis=1)
    for entry_idx in (
        np.flatnonzero(closes[lookback_rows:] > rolling_max) + lookback_rows
    ):
        if not exits or entry_idx > exits[-1]:
            closes_since_entry = closes[entry_idx:]
            stop_triggered = (
                100 * closes_since_entry
                <= stop_percent * np.maximum.accumulate(closes_since_entry)
            )
            entries.append(entry_idx)
            exits.append(
                entry_idx + stop_triggered.argmax()
                if stop_triggered.any()
                else len(closes)
            )
    return entries, exits


def compute_momentum_quintiles(prices: DataFrame) -> DataFrame:
    """Compute the mean monthly return per quintile, ranking stocks by their prior three-month return.

    Each month contains every stock, so ranking is distributed instead of using one window partition.
    """

    def lagged_close_expr(months: int) -> str:
        return f"""max(close) OVER (PARTITION BY stock_id
            ORDER BY year(month_start) * 12 + month(month_start)
            RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING)"""

    signals = materialize(
        filter_positive_closes(prices)
        .groupBy("stock_id", F.expr("trunc(price_date, 'month') AS month_start"))
        .agg(F.expr("max_by(close_price, price_date) AS close"))
        .selectExpr(
            "*",
            f"{lagged_close_expr(1)} AS bought_at",
            f"{lagged_close_expr(4)} AS signal_base",
        )
        .filter("bought_at IS NOT NULL AND signal_base IS NOT NULL")
        .selectExpr(
            "month_start",
            "stock_id",
            f"{exact_ratio('bought_at', 'signal_base')} AS signal",
            f"{relative_change('close', 'bought_at')} AS result",
        )
    )
    # One row per calendar month, so it can always be broadcast.
    monthly_counts = signals.groupBy("month_start").agg(F.expr("count(*) AS entrants"))
    return (
        with_position(signals, ["signal", "stock_id"], ["month_start"])
        .join(F.broadcast(monthly_counts), "month_start")
        .groupBy(
            "month_start",
            F.expr("CAST(1 + 5 * (position - 1) DIV entrants AS INT) AS quintile"),
        )
        .agg(F.expr("count(*) AS stocks"), F.expr("avg(result) AS mean_return"))
    )
