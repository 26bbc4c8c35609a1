"""Queries that fit each model on an export and save its parameters to a scratch store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotelake.models import bad_ticks, clusters, large_moves, volatility, volume
from quotelake.operators.execution import spread
from quotelake.sources.exports import read_table
from quotelake.sources.store import Store

# Train/test split date: forecast models train on earlier dates and are evaluated on the rest.
DEFAULT_CUTOFF = date(2023, 11, 1)


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fact_daily_prices")


def _read_price_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read prices repartitioned by `stock_id`, for queries that start with a per-stock window."""
    return spread(_read_prices(spark, data_dir), "stock_id")


def stock_clusters(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Cluster stocks into five risk and liquidity profiles."""
    profiles = clusters.build_stock_profiles(_read_price_histories(spark, data_dir))
    return clusters.cluster(Store.create(spark), profiles, seed=seed)


def volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return predicted and actual log volume for each date on or after `cutoff`."""
    return volume.backtest(
        Store.create(spark), _read_price_histories(spark, data_dir), cutoff
    )


def large_move_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability of a move of 3 percent or more for each date on or after `cutoff`."""
    return large_moves.backtest(
        Store.create(spark), _read_price_histories(spark, data_dir), cutoff
    )


def volatility_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each stock's GARCH(1,1) parameters and next-day volatility forecast."""
    garch_params = volatility.fit_garch(_read_price_histories(spark, data_dir))
    return Store.create(spark).publish("models/volatility", garch_params)


def bad_tick_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each staged write, to catch bad prices that pass validation."""
    store = Store.create(spark)
    prices = _read_prices(spark, data_dir)
    bad_ticks.train(store, prices)
    return bad_ticks.score(store, read_table(spark, data_dir, "staged_prices"), prices)
