"""Risk and liquidity profiles: k-means over each stock's return, volatility and turnover."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.analytics.returns import CLIPPED_RETURN, with_returns
from quotelake.operators.execution import cached, run_concurrently
from quotelake.sources.scratch import materialize
from quotelake.sources.store import Store

FEATURES = ("mean_return", "volatility", "log_turnover")

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_SPREAD = 1e-12


def build_stock_profiles(prices: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute the clustering features for each stock with at least `min_returns` returns."""
    turnover = "CAST(close_price AS DOUBLE) * greatest(volume, 0)"
    return (
        with_returns(prices)
        .groupBy("stock_id")
        .agg(
            F.expr("count(daily_return) AS returns"),
            F.expr(f"avg({CLIPPED_RETURN}) AS mean_return"),
            F.expr(f"stddev_samp({CLIPPED_RETURN}) AS volatility"),
            F.expr(f"avg(log1p({turnover})) AS log_turnover"),
        )
        .filter(f"returns >= {int(min_returns)}")
        .drop("returns")
    )


def cluster(
    store: Store,
    profiles: DataFrame,
    num_clusters: int = 5,
    restarts: int = 8,
    seed: int = 0,
    num_partitions: int = 16,
) -> DataFrame:
    """Add `cluster_id`, the minimum `stock_id` in each cluster, using the best of several k-means runs.

    The runs execute concurrently, each over `num_partitions` hash partitions. Scaling statistics are
    written to `models/cluster_scaling` and the standardized centroids to `models/cluster_centres`.
    """
    profiles = materialize(profiles)
    scaling_df = store.publish(
        "models/cluster_scaling",
        profiles.unpivot([], list(FEATURES), "feature", "value")
        .groupBy("feature")
        .agg(
            F.expr("count(*) AS stocks"),
            # Cast to single precision so that summation order can't change the cluster assignments.
            F.expr("CAST(avg(value) AS FLOAT) AS mean"),
            F.expr("CAST(stddev_pop(value) AS FLOAT) AS spread"),
        ),
    )
    feature_stats = {row.feature: row for row in scaling_df.collect()}
    if not feature_stats:
        return profiles.withColumn("cluster_id", F.col("stock_id"))

    scaled_features = {
        name: F.expr(
            f"({name} - {stats.mean!r}D) / {stats.spread!r}D"
            if stats.spread > _MIN_SPREAD
            else "0D"
        )
        for name, stats in sorted(feature_stats.items())
    }
    feature_vector = array_to_vector(F.array(*scaled_features.values()))
    # K-means initialization samples each partition, so partitioning and order must not depend on the input's.
    partitioned = profiles.repartition(num_partitions, "stock_id").sortWithinPartitions(
        "stock_id"
    )
    seeds = range(seed * restarts, (seed + 1) * restarts)
    with cached(partitioned.select(feature_vector.alias("features"))) as training_df:
        best_model = _fit_best_model(training_df, num_clusters, seeds)

    assignments = best_model.transform(profiles.withColumn("features", feature_vector))
    centroids = store.publish(
        "models/cluster_centres",
        assignments.groupBy("prediction").agg(
            F.expr("min(stock_id) AS cluster_id"),
            F.expr("count(*) AS stocks"),
            *(F.avg(column).alias(name) for name, column in scaled_features.items()),
        ),
    )
    cluster_ids = F.broadcast(centroids.select("prediction", "cluster_id"))
    return assignments.join(cluster_ids, "prediction").select(
        *profiles.columns, "cluster_id"
    )


def _fit_best_model(
    training_df: DataFrame, num_clusters: int, seeds: range
) -> KMeansModel:
    """Fit one model per seed and return the one with the lowest training cost.

    Extreme outliers can leave initialization with too few centroids; if so, retry with more steps.
    """
    for init_steps in (2, 2 * num_clusters):
        params = {
            "k": num_clusters,
            "initSteps": init_steps,
            "maxIter": 50,
            "tol": 0.02,
        }
        fit_jobs = (
            partial(KMeans(seed=seed, **params).fit, training_df) for seed in seeds
        )
        best_model = min(
            run_concurrently(training_df.sparkSession, *fit_jobs),
            key=lambda m: m.summary.trainingCost,
        )
        if len(best_model.clusterCenters()) == num_clusters:
            break
    return best_model
