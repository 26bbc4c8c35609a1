"""Exact top-k search for each stock's most correlated peers.

Correlation over pairwise overlapping days doesn't satisfy a triangle inequality, so every pair must
be evaluated and the cost is quadratic in the number of stocks. The work is distributed over tiles of
bounded size, where a cheap estimate with a known error bound prunes all but a few pairs before exact
scoring. For universes where that is still too expensive, see `similarity`.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from quotelake.analytics.returns import build_return_series
from quotelake.analytics.tiles import Block, find_exact_candidates, rank_peers
from quotelake.watchlist.schedule import tracked

# The matrix formula loses precision when the ratio of centred to raw sum of squares is below this.
_CONDITIONING_THRESHOLD = 1e-4
# The equivalent threshold for the single-precision estimate, whose error bound depends on this value.
_ESTIMATION_THRESHOLD = 0.25


def find_correlated_peers(
    prices: DataFrame,
    stocks: DataFrame,
    num_peers: int = 5,
    min_days: int = 60,
    block_size: int = 1024,
) -> DataFrame:
    """Find each tracked stock's top tracked peers by return correlation over overlapping days."""
    tracked_prices = prices.join(
        tracked(stocks).selectExpr("id AS stock_id"), "stock_id", "left_semi"
    )
    series = build_return_series(tracked_prices).filter(
        f"size(days) >= {int(min_days)}"
    )
    scorer = partial(pairwise_correlation, min_days=min_days)
    estimator = partial(estimated_correlation, min_days=min_days)
    candidates = find_exact_candidates(series, scorer, estimator, num_peers, block_size)
    return rank_peers(candidates, num_peers).selectExpr(
        "stock_id", "peer_rank", "peer_id", "shared_days", "score AS correlation"
    )


def estimated_correlation(
    left: Block, right: Block, min_days: int
) -> tuple[np.ndarray, float]:
    """Return single-precision correlation estimates and an upper bound on their error.

    The rounding error of a sum over n days is at most n/2 ULPs of the sum of its absolute terms. If the
    centred sums of squares are at least a quarter of the raw ones, a correlation is within 12n ULPs.
    """
    left_days, right_days = left.common_days(right)
    x = left.centred[left_days]
    mask_x = left.calendars[left_days]
    y = right.centred[right_days]
    mask_y = right.calendars[right_days]
    overlap_counts = mask_x.T @ mask_y
    weights = 1 / np.sqrt(
        np.where(overlap_counts >= max(min_days, 1), overlap_counts, np.nan)
    )
    shift_x, scale_x = _compute_moments(
        x, mask_y, weights.T.take(left.calendar_of, axis=1)
    )
    shift_y, scale_y = _compute_moments(
        y, mask_x, weights.take(right.calendar_of, axis=1)
    )
    is_ill_conditioned = np.isinf(scale_x).any() or np.isinf(scale_y).any()

    shifts, scales = (
        moment.T.take(right.calendar_of, axis=1) for moment in (shift_x, scale_x)
    )
    shifts *= shift_y[left.calendar_of]
    scales *= scale_y[left.calendar_of]
    estimates = x.T @ y
    estimates -= shifts
    if is_ill_conditioned:
        estimates[np.isinf(scales)] = 1
    estimates *= scales
    return estimates, 16 * (len(left_days) + 8) * float(np.finfo(np.float32).eps)


def _compute_moments(
    centred: np.ndarray, calendars: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the weighted sum and the scale over overlapping days for each calendar and stock.

    The scale is the inverse square root of the centred sum of squares. It is NaN if the weight is
    missing or the centred values are all zero, and infinite if the calculation is ill-conditioned.
    """
    shifts = calendars.T @ centred * weights
    sum_sq = calendars.T @ centred**2
    centred_sum_sq = sum_sq - shifts**2
    centred_sum_sq[centred_sum_sq < _ESTIMATION_THRESHOLD * sum_sq] = 0
    centred_sum_sq[sum_sq == 0] = np.nan
    with np.errstate(divide="ignore"):
        return shifts, 1 / np.sqrt(centred_sum_sq)


def pairwise_correlation(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise Pearson correlations over overlapping days, and the overlap counts.

    The correlation is NaN if the overlap is shorter than `min_days` or either series is constant.
    """
    mask_x, mask_y = (1.0 * ~np.isnan(side) for side in (left, right))
    x, y = (np.nan_to_num(side - _value_nearest_mean(side)) for side in (left, right))
    overlap_counts = mask_x @ mask_y.T
    sum_x = x @ mask_y.T
    sum_y = mask_x @ y.T
    sum_sq_x = x**2 @ mask_y.T
    sum_sq_y = mask_x @ (y**2).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sxx = sum_sq_x - sum_x**2 / overlap_counts
        syy = sum_sq_y - sum_y**2 / overlap_counts
        correlation = (x @ y.T - sum_x * sum_y / overlap_counts) / np.sqrt(sxx * syy)

    valid_pairs = (overlap_counts >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    ill_conditioned = (sxx < _CONDITIONING_THRESHOLD * sum_sq_x) | (
        syy < _CONDITIONING_THRESHOLD * sum_sq_y
    )
    correlation[~valid_pairs] = np.nan
    ill_conditioned &= valid_pairs
    for row in np.flatnonzero(ill_conditioned.any(axis=1)):
        correlation[row, ill_conditioned[row]] = _two_pass_correlation(
            left[row], right[ill_conditioned[row]]
        )
    return correlation.clip(-1, 1), overlap_counts


def _value_nearest_mean(series: np.ndarray) -> np.ndarray:
    """Return the value in each row nearest its mean, so that a constant row centres to exactly zero."""
    nearest_idx = np.nanargmin(
        np.abs(series - np.nanmean(series, axis=1, keepdims=True)), axis=1
    )
    return np.take_along_axis(series, nearest_idx[:, None], axis=1)


def _two_pass_correlation(series: np.ndarray, peer_series: np.ndarray) -> np.ndarray:
    aligned = np.where(np.isnan(peer_series), np.nan, series), np.where(
        np.isnan(series), np.nan, peer_series
    )
    has_variance = [
        np.nanmax(side, axis=1) > np.nanmin(side, axis=1) for side in aligned
    ]
    x, y = (
        np.nan_to_num(side - np.nanmean(side, axis=1, keepdims=True))
        for side in aligned
    )
    sum_sq_product = np.where(
        has_variance[0] & has_variance[1],
        (x**2).sum(axis=1) * (y**2).sum(axis=1),
        np.nan,
    )
    return (x * y).sum(axis=1) / np.sqrt(sum_sq_product)
