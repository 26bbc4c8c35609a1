"""Test analytics that have no SQL equivalent against brute force and synthetic data with known structure."""

import math
from collections import defaultdict
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from quotelake.analytics import (
    backtests,
    correlation,
    factor,
    returns,
    similarity,
    splits,
    tiles,
    trends,
)
from quotelake.analytics.market import with_capped_weights, rank_daily_movers
from tests import markets
from tests import builders as build
from tests.builders import day
from tests.support import assert_same_rows, rows, to_tuples

pytestmark = pytest.mark.usefixtures("spark")


def test_ema_and_rsi_match_recursive_definitions(market):
    expected = []
    for stock_id, history in markets.closes_by_stock(market).items():
        fast_ema = slow_ema = prev_close = float(history[0][1])
        gain = loss = 0.0
        for row_number, (date, decimal_close) in enumerate(history, start=1):
            close = float(decimal_close)
            fast_ema = fast_ema + 2 / 13 * (close - fast_ema)
            slow_ema = slow_ema + 2 / 27 * (close - slow_ema)
            prev_weight = 14 if row_number <= 15 else 13
            gain = (prev_weight * gain + max(close - prev_close, 0)) / 14
            loss = (prev_weight * loss + max(prev_close - close, 0)) / 14
            rsi = 100 * gain / (gain + loss) if gain + loss else 50.0
            expected.append(
                (stock_id, date, fast_ema, slow_ema, rsi if row_number >= 15 else None)
            )
            prev_close = close
    assert_same_rows(rows(trends.compute_ema_and_rsi(market)), expected)


def test_breakout_trades_match_daily_simulation(market):
    expected = []
    for stock_id, history in markets.closes_by_stock(market).items():
        entry = peak_close = None
        for i, (date, close) in enumerate(history):
            if entry:
                peak_close = max(peak_close, close)
                if close <= Decimal("0.9") * peak_close:
                    expected.append(
                        (stock_id, *entry, date, close, float(close / entry[1] - 1))
                    )
                    entry = None
            elif i >= 20 and all(
                close > prior_close for _, prior_close in history[i - 20 : i]
            ):
                entry, peak_close = (date, close), close
        if entry:
            expected.append((stock_id, *entry, None, None, None))
    assert_same_rows(rows(backtests.backtest_breakout_trades(market)), expected)


def test_trailing_stop_triggers_at_exactly_90_percent_of_peak():
    prices_df = build.prices(
        *build.history(1, [10] * 21 + [10.1, 11.1, 9.9901, 9.99, 12])
    )
    trades = rows(
        backtests.backtest_breakout_trades(prices_df), "entry_date", "exit_date"
    )
    assert trades == [(day(21), day(24)), (day(25), None)]


def test_monthly_quantiles_are_within_rank_error_bound(market):
    returns_by_month = defaultdict(list)
    for by_day in markets.returns_by_stock(market).values():
        for date, value in by_day.items():
            returns_by_month[date.replace(day=1)].append(value)
    actual = rows(returns.compute_monthly_quantiles(market))
    assert [row[:2] for row in actual] == [
        (month, len(returns_by_month[month])) for month in sorted(returns_by_month)
    ]
    for month, n, *estimates in actual:
        values = sorted(returns_by_month[month])
        for q, estimate in zip((0.01, 0.05, 0.5, 0.95, 0.99), estimates):
            min_rank = max(math.floor((q - 0.001) * n), 1)
            max_rank = min(math.ceil((q + 0.001) * n) + 1, n)
            assert (
                values[min_rank - 1] - 1e-12 <= estimate <= values[max_rank - 1] + 1e-12
            )


def test_market_factor_matches_leading_singular_vector(market):
    _, days, matrix = markets.return_matrix(market)
    _, singular_values, vectors = np.linalg.svd(matrix, full_matrices=False)
    dates, _, values, explained_ratios = zip(
        *rows(factor.compute_leading_factor(market))
    )
    assert list(dates) == days
    assert values == pytest.approx(vectors[0] * np.sign(vectors[0].sum()), abs=1e-6)
    assert explained_ratios == pytest.approx(
        [singular_values[0] ** 2 / (matrix**2).sum()] * len(days)
    )


def test_constant_prices_yield_no_factor_or_similar_stocks():
    flat_prices_df = build.prices(
        *build.history(1, [5] * 70), *build.history(2, [6] * 70)
    )
    assert factor.compute_leading_factor(flat_prices_df).isEmpty()
    assert similarity.find_similar_stocks(flat_prices_df).isEmpty()


def check_similarity_gap(actual: list[tuple], prices_df) -> float:
    """Validate ranks and cosine similarities, and return the mean similarity gap to the exact top 5."""
    ids, _, matrix = markets.return_matrix(prices_df)
    is_nonzero = matrix.any(axis=1)
    index_by_id = {
        stock_id: n for n, stock_id in enumerate(np.array(ids)[is_nonzero].tolist())
    }
    unit_vectors = matrix[is_nonzero] / np.linalg.norm(
        matrix[is_nonzero], axis=1, keepdims=True
    )
    cosines = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    assert [row[:2] for row in actual] == [
        (s, rank) for s in sorted(index_by_id) for rank in range(1, 6)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert len({(row[0], row[2]) for row in actual}) == len(actual)
    scores = [row[3] for row in actual]
    assert scores == pytest.approx(
        [cosines[index_by_id[s], index_by_id[p]] for s, _, p, _ in actual], abs=1e-6
    )
    return np.sort(cosines)[:, -5:].mean() - np.mean(scores)


def test_similarity_search_is_exact_for_small_universe(market):
    assert (
        check_similarity_gap(rows(similarity.find_similar_stocks(market)), market)
        < 1e-6
    )


def test_cell_based_similarity_search_approximates_exact_peers():
    prices_df = build.prices(*markets.random_market(1500, 60, sectors=50))
    assert (
        0
        < check_similarity_gap(
            rows(similarity.find_similar_stocks(prices_df, cell_size=40)), prices_df
        )
        <= 0.05
    )


def test_correlated_peers_are_independent_of_block_size():
    prices_df = build.prices(
        *markets.random_market(30, 90), *markets.EDGE_CASE_HISTORIES
    )
    stocks_df = build.stocks(*(build.stock(n, f"S{n}") for n in range(-3, 30)))
    large_block_rows, small_block_rows = (
        rows(correlation.find_correlated_peers(prices_df, stocks_df, block_size=n))
        for n in (100, 2)
    )
    assert len(large_block_rows) == 150
    assert_same_rows(small_block_rows, large_block_rows)


def generate_return_series(num_stocks: int) -> pa.Table:
    """Generate returns with uneven date ranges, missing days, spikes, near-duplicates and constant periods."""
    rng = np.random.default_rng(0)
    values = rng.normal(0, 0.02, (num_stocks, 300)) + rng.normal(0, 0.01, 300)
    values[:12] = values[0] + rng.normal(0, 1e-6, (12, 300))
    values[12:20, 150] = 1e11
    values[20:23, 200:] = 0.5 + 1e-9 * values[20:23, 200:]
    values[23, 200:] = values[24] = 0.1
    days = np.arange(300)
    starts = rng.choice([0, 90, 200], (num_stocks, 1))
    ends = rng.choice([262, 300], (num_stocks, 1))
    starts[20:30], ends[25:30] = 0, 80
    is_present = (days >= starts) & (days < ends) & (rng.random(values.shape) > 0.01)
    return pa.table(
        {
            "stock_id": np.arange(num_stocks),
            "days": [days[mask].astype(np.int32) for mask in is_present],
            "returns": [row[mask] for row, mask in zip(values, is_present)],
        }
    )


@pytest.mark.parametrize("block_size", [64, 1024])
def test_finds_top_peers_without_exactly_scoring_most_pairs(spark, block_size):
    series = generate_return_series(1500)
    scored_pairs = spark.sparkContext.accumulator(0)
    exact_scorer = partial(correlation.pairwise_correlation, min_days=60)

    def count_and_score(left, right):
        scored_pairs.add(len(left) * len(right))
        return exact_scorer(left, right)

    estimator = partial(correlation.estimated_correlation, min_days=60)
    result_df = tiles.find_exact_candidates(
        spark.createDataFrame(series), count_and_score, estimator, 5, block_size
    )
    expected = tiles.find_top_peers_in_tile(series, series, exact_scorer, 5)
    assert_same_rows(
        rows(result_df.drop("sort_score")),
        to_tuples(expected.drop_columns("sort_score")),
    )
    assert 0 < scored_pairs.value < len(series) ** 2 / 3


def test_estimated_correlations_are_within_error_bound():
    block = tiles.Block(generate_return_series(200))
    estimates, error_bound = correlation.estimated_correlation(block, block, 60)
    scores, _ = correlation.pairwise_correlation(block.returns, block.returns, 60)
    has_estimate = estimates != np.inf
    assert error_bound < 1e-3 and 0.95 < has_estimate.mean() < 1
    assert np.allclose(
        estimates[has_estimate],
        scores[has_estimate],
        rtol=0,
        atol=error_bound,
        equal_nan=True,
    )


def test_correlation_is_numerically_stable_for_near_constant_overlap():
    noise = np.random.default_rng(0).normal(size=70)
    overlap = np.stack([0.5 + 1e-9 * noise, np.full(70, 0.1)])
    left = np.hstack([overlap, np.full((2, 200), -0.3)])
    right = np.append(noise, np.full(200, np.nan))[None]
    scores, days = correlation.pairwise_correlation(left, right, 60)
    assert scores[:, 0] == pytest.approx([1, np.nan], abs=1e-9, nan_ok=True)
    assert days[:, 0].tolist() == [70, 70]


def test_daily_movers_are_ranked_exactly_beyond_double_precision():
    close_pairs = {
        1: ("99999999.9998", "99999999.9999"),
        2: ("99999999.9997", "99999999.9998"),
    }
    prices_df = build.prices(
        *(bar for n, closes in close_pairs.items() for bar in build.history(n, closes))
    )
    movers_df = rank_daily_movers(
        prices_df, build.stocks(build.stock(1, "A"), build.stock(2, "B"))
    )
    assert rows(movers_df, "mover_rank", "ticker") == [(1, "B"), (2, "A")]


def test_yearly_window_lookback_is_exactly_363_days():
    bars = [
        build.price(start, start + gap, 9 if gap else 20)
        for start in range(364)
        for gap in (0, 363, 364)
    ]
    actual = rows(
        trends.compute_yearly_extremes(build.prices(*bars)),
        "stock_id",
        "price_date",
        "high_52w",
    )
    assert [high for _, _, high in actual] == [20, 20, 9] * 364


def test_weight_capping_redistributes_cascading_excess():
    market_caps = [1.01**n for n in range(1500)] + [5.0] * 20
    constituents_df = build.make_dataframe(
        "market_cap double", [{"market_cap": value} for value in market_caps]
    )
    market_caps, weights = np.array(rows(with_capped_weights(constituents_df))).T
    assert weights.sum() == pytest.approx(1, abs=1e-12)
    assert weights == pytest.approx(
        np.minimum(3 / len(market_caps), market_caps * weights[0]), rel=1e-12
    )


def test_distinguishes_splits_from_crashes_and_bad_ticks():
    def make_bars(stock_id, *price_levels, scale_volume=True):
        return [
            build.price(
                stock_id,
                20 * step + n,
                level * (1 + 0.002 * (n % 3)),
                int(1e6 / level) if scale_volume else 500,
            )
            for step, level in enumerate(price_levels)
            for n in range(20)
        ]

    def make_statements(stock_id, before, after):
        return [
            build.statement(stock_id, day(d), shares_outstanding=n)
            for d, n in ((-1, before), (89, after))
        ]

    spike_bars = [build.price(5, n, 300 if n == 20 else 100) for n in range(40)]
    prices_df = build.prices(
        *make_bars(1, 120, 60, 20),
        *make_bars(2, 2, 20),
        *make_bars(3, 90, 60, scale_volume=False),
        *make_bars(4, 100, 50),
        *spike_bars,
        *make_bars(6, 100, 50, scale_volume=False),
        *markets.EDGE_CASE_HISTORIES,
    )
    statements_df = build.statements(
        *make_statements(1, 100, 590),
        *make_statements(3, 100, 151),
        *make_statements(4, 100, 101),
    )
    splits_df = splits.detect_splits(prices_df, statements_df)
    assert rows(splits_df) == [
        (1, day(20), 2.0, "share_count"),
        (1, day(40), 3.0, "share_count"),
        (2, day(20), 0.1, "price_and_volume"),
        (3, day(20), 1.5, "share_count"),
    ]
    adjusted_df = splits.adjust_for_splits(prices_df, splits_df)
    assert adjusted_df.count() == prices_df.count()
    for close, volume in rows(
        adjusted_df.filter("stock_id IN (1, 2)"), "adjusted_close", "adjusted_volume"
    ):
        assert (close, volume) == pytest.approx((20, 50_000), rel=0.01)
