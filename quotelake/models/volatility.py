"""A GARCH(1,1) model for each stock, with its long-run variance fixed at the mean squared return."""

import numpy as np
from pyspark.sql import DataFrame

from quotelake.analytics.returns import CLIPPED_RETURN, returns
from quotelake.operators.histories import History, discounted_sums, map_histories

MAX_PERSISTENCE = 0.999

_GRID_STEP = 0.05
_REFINEMENTS = 3
_FIT_SCHEMA = (
    "observations bigint, long_run_variance double, alpha double, beta double, "
    "log_likelihood double, next_volatility double"
)


def fit_garch(prices: DataFrame, min_returns: int = 100) -> DataFrame:
    """Fit GARCH(1,1) per stock and return the parameters, log likelihood and volatility forecast."""
    squared_returns = (
        returns(prices)
        .selectExpr("stock_id", "price_date", f"pow({CLIPPED_RETURN}, 2) AS square")
        .selectExpr(
            "*",
            f"""count(*) OVER (PARTITION BY stock_id) >= {int(min_returns)}
                AND max(square) OVER (PARTITION BY stock_id) > 0 AS usable""",
        )
    )
    return map_histories(
        squared_returns.filter("usable").drop("usable"),
        _fit_by_grid_search,
        _FIT_SCHEMA,
    )


def _fit_by_grid_search(history: History) -> History:
    """Fit alpha and beta by coarse-to-fine grid search, since the likelihood has local maxima."""
    squared_returns = history["square"]
    alphas = betas = np.arange(0, 1, _GRID_STEP)
    for refinement in range(1, _REFINEMENTS + 2):
        log_likelihoods, forecasts = _evaluate_parameters(
            squared_returns, alphas, betas
        )
        best_idx = np.unravel_index(log_likelihoods.argmax(), log_likelihoods.shape)
        alpha = alphas[best_idx[0]]
        beta = betas[best_idx[1]]
        offsets = np.arange(-3, 4) * _GRID_STEP / 3**refinement
        alphas = (alpha + offsets).clip(0, 1)
        betas = (beta + offsets).clip(0, 1)
    return {
        "observations": [len(squared_returns)],
        "long_run_variance": [squared_returns.mean()],
        "alpha": [alpha],
        "beta": [beta],
        "log_likelihood": [log_likelihoods[best_idx]],
        "next_volatility": [np.sqrt(forecasts[best_idx])],
    }


def _evaluate_parameters(
    squared_returns: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log likelihood and next-day variance for every (alpha, beta) pair.

    The conditional variance is the long-run variance plus alpha times the sum of past shocks,
    discounted by beta. Pairs whose sum exceeds `MAX_PERSISTENCE` get -inf.
    """
    long_run_variance = squared_returns.mean()
    discounted_shocks = discounted_sums(
        np.append(0.0, squared_returns - long_run_variance), betas[:, None]
    )
    alpha_idx, beta_idx = np.nonzero(alphas[:, None] + betas <= MAX_PERSISTENCE)
    variances = (
        long_run_variance + alphas[alpha_idx, None] * discounted_shocks[beta_idx]
    )
    log_likelihoods, forecasts = np.full((2, len(alphas), len(betas)), -np.inf)
    log_likelihoods[alpha_idx, beta_idx] = -0.5 * (
        np.log(variances[:, :-1]) + squared_returns / variances[:, :-1]
    ).sum(axis=1)
    forecasts[alpha_idx, beta_idx] = variances[:, -1]
    return log_likelihoods, forecasts
