"""Forecast next-day log volume with a single linear model pooled across all stocks."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame

from quotelake.functions.series import STOCK_WINDOW, preceding_window
from quotelake.schemas import ddl
from quotelake.sources.scratch import materialize
from quotelake.sources.store import Store
from quotelake.sources.tables import Table

FEATURES = ("previous", "mean_5", "mean_20")
_TERMS = ("intercept", *FEATURES)


def examples(prices: DataFrame) -> DataFrame:
    """Build the `actual` log volume target and lagged features for each row with at least 20 prior rows."""
    return (
        prices.filter("volume >= 0")
        .selectExpr("stock_id", "price_date", "log1p(volume) AS actual")
        .selectExpr(
            "*",
            f"lag(actual) OVER ({STOCK_WINDOW}) AS previous",
            f"avg(actual) OVER ({preceding_window(5)}) AS mean_5",
            f"avg(actual) OVER ({preceding_window(20)}) AS mean_20",
            f"row_number() OVER ({STOCK_WINDOW}) AS row_no",
        )
        .filter("row_no > 20")
        .drop("row_no")
    )


def model_table(store: Store) -> Table:
    """Return the single-row table of fitted coefficients, which is empty if there was no training data."""
    return store.table("models/volume", ddl(_TERMS, "double"))


def train(store: Store, training_df: DataFrame) -> None:
    """Fit by least squares from means and covariances computed in one pass, and store the coefficients."""
    columns = (*FEATURES, "actual")
    num_rows, means, covariances = training_df.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg({name})' for name in columns)})",
        f"array({', '.join(f'covar_pop({a}, {b})' for a in FEATURES for b in columns)})",
    ).first()
    model_df = store.spark.range(0, min(num_rows, 1), 1, 1)
    coefficients = (
        _solve_least_squares(means, covariances) if num_rows else np.zeros(len(_TERMS))
    )
    model_table(store).replace(
        model_df.selectExpr(
            *(
                f"{value!r}D AS {term}"
                for term, value in zip(_TERMS, coefficients.tolist())
            )
        )
    )


def _solve_least_squares(means: list[float], covariances: list[float]) -> np.ndarray:
    """Return the intercept and slopes, choosing the minimum-norm solution if the fit is not unique."""
    feature_means = np.array(means[:-1])
    target_mean = means[-1]
    cov_matrix = np.reshape(covariances, (len(FEATURES), -1))
    eigvals, eigvecs = np.linalg.eigh(cov_matrix[:, :-1])
    is_nonzero = eigvals > max(1e-13 * eigvals[-1], 1e-20)
    slopes = eigvecs[:, is_nonzero] @ (
        eigvecs[:, is_nonzero].T @ cov_matrix[:, -1] / eigvals[is_nonzero]
    )
    coefficients = np.append(target_mean - slopes @ feature_means, slopes)
    # Shifting the coefficients within the null space doesn't change predictions on the training data.
    null_space = np.vstack(
        [-feature_means @ eigvecs[:, ~is_nonzero], eigvecs[:, ~is_nonzero]]
    )
    return coefficients - null_space @ np.linalg.pinv(null_space) @ coefficients


def forecast(store: Store, examples_df: DataFrame) -> DataFrame:
    """Score examples with the stored model, publish them to `volume_forecasts` and return them.

    Also writes the RMSE of the model and of a naive previous-value baseline to `models/volume_report`.
    """
    prediction_expr = "CAST(NULL AS DOUBLE)"
    if model := model_table(store).read().first():
        prediction_expr = " + ".join(
            [
                f"{model.intercept!r}D",
                *(f"{model[name]!r}D * {name}" for name in FEATURES),
            ]
        )
    scored = store.publish(
        "volume_forecasts",
        examples_df.selectExpr(
            "stock_id",
            "price_date",
            "actual",
            f"{prediction_expr} AS predicted",
            "previous",
        ),
    )
    store.publish(
        "models/volume_report",
        scored.selectExpr(
            "count(*) AS scored_rows",
            "sqrt(avg(pow(predicted - actual, 2))) AS rmse",
            "sqrt(avg(pow(previous - actual, 2))) AS baseline_rmse",
        ),
    )
    return scored.drop("previous")


def backtest(store: Store, prices: DataFrame, cutoff: date) -> DataFrame:
    """Train on dates before `cutoff` and forecast dates on or after it."""
    examples_df = materialize(examples(prices))
    train(store, examples_df.filter(f"price_date < DATE '{cutoff}'"))
    return forecast(store, examples_df.filter(f"price_date >= DATE '{cutoff}'"))
