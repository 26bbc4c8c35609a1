"""Predict the probability that a stock's next close moves by 3 percent or more.

Volatility is persistent, so a logistic regression on the magnitude of the stock's past returns
over several horizons is sufficient.
"""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.analytics.returns import CLIPPED_RETURN, returns
from quotelake.functions.numbers import to_ticks
from quotelake.functions.series import ALL_PRECEDING_WINDOW, preceding_window
from quotelake.operators.sequences import OrderedGroups
from quotelake.schemas import ddl
from quotelake.sources.scratch import Scratch, materialize
from quotelake.sources.store import Store
from quotelake.sources.tables import Table

FEATURES = ("size_5", "size_20", "size_ever", "odds_ever")
_TERMS = ("training_rate", "intercept", *FEATURES)


def examples(prices: DataFrame, threshold_pct: int = 3) -> DataFrame:
    """Build the `large_move` label and lagged features for each return with at least 20 prior returns.

    `baseline` is the unclipped mean of the previous 20 absolute returns, used to benchmark the model.
    """
    close_ticks = to_ticks("close_price")
    prev_ticks = to_ticks("previous_close")
    horizons = {
        "size_5": preceding_window(5),
        "size_20": preceding_window(20),
        "size_ever": ALL_PRECEDING_WINDOW,
    }
    return (
        returns(prices)
        .selectExpr(
            "stock_id",
            "price_date",
            f"100 * abs({close_ticks} - {prev_ticks}) >= {int(threshold_pct)} * {prev_ticks} AS large_move",
            "abs(daily_return) AS move",
            f"abs({CLIPPED_RETURN}) AS size",
        )
        .selectExpr(
            "*",
            *(
                f"ln(0.001D + avg(size) OVER ({window})) AS {name}"
                for name, window in horizons.items()
            ),
            f"avg(move) OVER ({preceding_window(20)}) AS baseline",
            f"count(*) OVER ({ALL_PRECEDING_WINDOW}) AS earlier",
            f"count_if(large_move) OVER ({ALL_PRECEDING_WINDOW}) AS earlier_large",
        )
        .filter("earlier >= 20")
        .selectExpr(
            "*",
            "ln((earlier_large + 0.5D) / (earlier - earlier_large + 0.5D)) AS odds_ever",
        )
        .select("stock_id", "price_date", "large_move", "baseline", *FEATURES)
    )


def model_table(store: Store) -> Table:
    """Return the single-row table of fitted coefficients and the training set's large-move rate."""
    return store.table("models/large_moves", ddl(_TERMS, "double"))


def train(store: Store, training_df: DataFrame) -> None:
    """Fit and store the model, falling back to a smoothed constant if either class is missing."""
    num_rows, num_positives = training_df.selectExpr(
        "count(*)", "count_if(large_move)"
    ).first()
    intercept = math.log((num_positives + 1) / (num_rows - num_positives + 1))
    coefficients = [0.0] * len(FEATURES)
    if 0 < num_positives < num_rows:
        labelled = training_df.select(
            F.expr("CAST(large_move AS DOUBLE) AS label"),
            array_to_vector(F.array(*FEATURES)).alias("features"),
        )
        model = LogisticRegression(regParam=1e-4, tol=1e-4, maxIter=50).fit(labelled)
        intercept = model.intercept
        coefficients = model.coefficients.toArray().tolist()
    values = (num_positives / max(num_rows, 1), intercept, *coefficients)
    model_table(store).replace(
        store.spark.sql(
            f"SELECT {', '.join(f'{v!r}D AS {term}' for term, v in zip(_TERMS, values))}"
        )
    )


def score(store: Store, examples_df: DataFrame) -> DataFrame:
    """Score examples with the stored model, publish them to `large_move_chances` and return them.

    Also writes ROC AUC and mean squared error to `models/large_moves_report`. The AUC baseline ranks
    by recent absolute returns, and the error baseline always predicts the training rate.
    """
    model = model_table(store).read().first()
    log_odds = " + ".join(
        [f"{model.intercept!r}D", *(f"{model[name]!r}D * {name}" for name in FEATURES)]
    )
    scored = store.publish(
        "large_move_chances",
        examples_df.selectExpr(
            "stock_id",
            "price_date",
            "large_move",
            f"1 / (1 + exp(-({log_odds}))) AS probability",
            "baseline",
        ),
    )
    store.publish(
        "models/large_moves_report", compute_metrics(scored, model.training_rate)
    )
    return scored.drop("baseline")


def compute_metrics(scored: DataFrame, training_rate: float) -> DataFrame:
    """Compute ROC AUC (`roc_area`) and Brier score (`squared_error`) for the model and the baseline."""
    unpivot_expr = f"""stack(2, 'model', probability, probability, 'baseline', baseline, {training_rate!r}D)
        AS (predictor, score, chance)"""
    totals_by_score = materialize(
        scored.selectExpr("CAST(large_move AS INT) AS outcome", unpivot_expr)
        .groupBy("predictor", "score")
        .agg(
            F.expr("sum(outcome) AS large"),
            F.expr("sum(1 - outcome) AS calm"),
            F.expr("sum(pow(chance - outcome, 2)) AS errors"),
        )
    )
    return (
        OrderedGroups.of(totals_by_score, ["predictor"], ["score"])
        .annotate(running={"calm_so_far": "calm"})
        .rows()
        .selectExpr("*", "calm_so_far - calm / 2 AS calm_below")
        .groupBy("predictor")
        .agg(
            F.expr(
                "try_divide(sum(large * calm_below), 1D * sum(large) * sum(calm)) AS roc_area"
            ),
            F.expr("sum(errors) / sum(large + calm) AS squared_error"),
        )
    )


def backtest(store: Store, prices: DataFrame, cutoff: date) -> DataFrame:
    """Train on dates before `cutoff` and score dates on or after it."""
    with Scratch(store.spark, "examples") as scratch:
        examples_df = scratch.keep(examples(prices))
        train(store, examples_df.filter(f"price_date < DATE '{cutoff}'"))
        return score(store, examples_df.filter(f"price_date >= DATE '{cutoff}'"))
