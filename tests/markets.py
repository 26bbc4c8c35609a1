"""Synthetic price histories with known structure, and helpers to collect price tables into Python."""

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame

from tests import builders as build


def random_market(
    num_stocks: int, num_days: int, sectors: int = 4, seed: int = 0
) -> list[dict]:
    """Generate sector-correlated price bars with varying volatility, missing days and staggered starts."""
    rng = np.random.default_rng(seed)
    sector_shocks = rng.normal(size=(sectors, num_days))
    bars = []
    for stock_id in range(num_stocks):
        shocks = sector_shocks[stock_id % sectors] + rng.normal(size=num_days)
        closes = 50 * np.exp(np.cumsum(shocks * rng.uniform(0.003, 0.025)))
        volumes = rng.lognormal(rng.uniform(6, 14), 0.4, num_days).astype(int).tolist()
        trading_days = np.flatnonzero(rng.random(num_days) > 0.03)[
            rng.integers(num_days // 10) :
        ]
        bars += [
            build.price(stock_id, day, closes[day], volumes[day])
            for day in trading_days
        ]
    return bars


EDGE_CASE_HISTORIES = [
    *build.history(-1, [5]),
    *build.history(-2, [0, -1, 0]),
    *build.history(-3, [7] * 120),
    *build.history(2**62, [1, 0, 1000, 0.0001, 99_999_999] * 30),
]


def closes_by_stock(prices_df: DataFrame) -> dict[int, list[tuple]]:
    """Return each stock's (date, close) pairs in date order, excluding non-positive closes."""
    histories = defaultdict(list)
    for row in sorted(prices_df.collect(), key=lambda row: row.price_date):
        if row.close_price > 0:
            histories[row.stock_id].append((row.price_date, row.close_price))
    return histories


def returns_by_stock(prices_df: DataFrame, limit: float = np.inf) -> dict[int, dict]:
    """Compute each stock's returns keyed by date, clipped to [-limit, limit]."""
    return {
        stock_id: {
            day: min(max(float(close / prev_close - 1), -limit), limit)
            for (_, prev_close), (day, close) in zip(history, history[1:])
        }
        for stock_id, history in closes_by_stock(prices_df).items()
    }


def return_matrix(prices_df: DataFrame) -> tuple[list[int], list, np.ndarray]:
    """Return stock IDs, dates and the matrix of clipped returns, with missing values filled with 0."""
    returns = returns_by_stock(prices_df, 0.2)
    days = sorted({day for by_day in returns.values() for day in by_day})
    matrix = np.array(
        [[by_day.get(day, 0.0) for day in days] for by_day in returns.values()]
    )
    return list(returns), days, matrix
