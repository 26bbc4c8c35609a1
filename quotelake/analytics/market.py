"""Cross-sectional market analytics: movers, breadth, betas and index weights."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.analytics.returns import returns
from quotelake.functions.numbers import exact_ratio
from quotelake.operators.ranking import top_per_key
from quotelake.serving.views import with_stock
from quotelake.sources.scratch import materialize
from quotelake.watchlist.schedule import tracked

# Differences between means below this threshold are floating-point noise from summation order.
_SUMMATION_EPSILON = 1e-15


def rank_daily_movers(
    prices: DataFrame, stocks: DataFrame, limit: int = 10
) -> DataFrame:
    """Rank each day's top gainers and losers among tracked stocks, breaking ties by ticker."""
    ratio_expr = exact_ratio("close_price", "previous_close")
    movers = with_stock(returns(prices), tracked(stocks)).filter(
        "close_price != previous_close"
    )
    labelled_movers = movers.selectExpr(
        "*",
        "if(close_price > previous_close, 'gainer', 'loser') AS side",
        f"if(close_price > previous_close, {ratio_expr}, NULL) AS rise",
        f"if(close_price < previous_close, {ratio_expr}, NULL) AS fall",
    )
    order_by = [F.desc("rise"), "fall", "ticker"]
    return top_per_key(
        labelled_movers, ["price_date", "side"], order_by, limit, "mover_rank"
    ).select(
        "price_date", "side", "mover_rank", "ticker", "close_price", "daily_return"
    )


def compute_breadth_and_index(prices: DataFrame) -> DataFrame:
    """Compute daily advancer and decliner counts and an equal-weighted index with a base of 100.

    The unpartitioned window for the cumulative product runs after aggregation, on one row per day.
    """
    return (
        returns(prices)
        .groupBy("price_date")
        .agg(
            F.expr("count(*) AS stocks"),
            F.expr("count_if(daily_return > 0) AS advancers"),
            F.expr("count_if(daily_return < 0) AS decliners"),
            F.expr("count_if(daily_return = 0) AS flat"),
            F.expr("avg(daily_return) AS mean_return"),
        )
        .selectExpr(
            "*",
            "100 * exp(sum(log1p(mean_return)) OVER (ORDER BY price_date)) AS index_level",
        )
    )


def compute_betas(prices: DataFrame, min_observations: int = 60) -> DataFrame:
    """Fit an OLS regression of each stock's returns on the equal-weighted market return."""
    daily_returns = materialize(
        returns(prices).select("stock_id", "price_date", "daily_return")
    )
    # One row per calendar day at most, so it can always be broadcast.
    market_returns = daily_returns.groupBy("price_date").agg(
        F.expr("avg(daily_return) AS market")
    )
    return (
        daily_returns.join(F.broadcast(market_returns), "price_date")
        .groupBy("stock_id")
        .agg(
            F.expr("count(*) AS observations"),
            F.expr("regr_intercept(daily_return, market) AS alpha"),
            F.expr("regr_slope(daily_return, market) AS beta"),
            F.expr(
                "try_divide(var_pop(market), var_pop(daily_return)) AS variance_ratio"
            ),
            F.expr("max(market) - min(market) AS market_range"),
        )
        .filter(
            f"observations >= {int(min_observations)} AND market_range > {_SUMMATION_EPSILON}"
        )
        .selectExpr(
            "stock_id",
            "observations",
            "alpha",
            "beta",
            "beta * beta * variance_ratio AS r_squared",
        )
    )


def compute_market_caps(
    prices: DataFrame, statements: DataFrame, stocks: DataFrame
) -> DataFrame:
    """Multiply each tracked stock's latest close by its latest quarterly share count, if both are positive."""
    latest_closes = prices.groupBy("stock_id").agg(
        F.expr("max_by(close_price, price_date) AS close")
    )
    latest_shares = (
        statements.filter("period_type = 'Quarterly'")
        .groupBy("stock_id")
        .agg(F.expr("max_by(shares_outstanding, fiscal_date_ending) AS shares"))
    )
    return (
        with_stock(latest_closes.join(latest_shares, "stock_id"), tracked(stocks))
        .filter("close > 0 AND shares > 0")
        .selectExpr("ticker", "CAST(close * shares AS DOUBLE) AS market_cap")
    )


def with_capped_weights(
    constituents: DataFrame, cap_multiple: float = 3.0
) -> DataFrame:
    """Add weights proportional to `market_cap`, capped at `cap_multiple` times the equal weight.

    Capping any set of the largest constituents and allocating the remaining weight pro rata gives a
    lower bound on the true scale. Each pass evaluates this bound at the bin edges of a log-scale
    histogram, whose size is independent of the number of constituents. One edge is the current
    threshold, so the scale is exact once a pass fails to improve it. This takes about three passes.
    """
    if cap_multiple <= 1:
        raise ValueError("The cap must be more than an equal share.")
    constituents = materialize(constituents)
    threshold, scale, max_weight = 1.0, 0.0, 1.0
    while histogram := _build_market_cap_histogram(constituents, threshold):
        max_weight = cap_multiple / sum(count for count, _ in histogram)
        num_capped = sum(count for count, _ in histogram)
        uncapped_total = 0.0
        best_scale = 0.0
        for count, total in histogram:
            num_capped = num_capped - count
            uncapped_total = uncapped_total + total
            best_scale = max(best_scale, (1 - num_capped * max_weight) / uncapped_total)
        if best_scale <= scale * (1 + 1e-13):
            break
        scale = best_scale
        threshold = max_weight / best_scale
    return constituents.withColumn(
        "weight", F.least(F.lit(max_weight), F.col("market_cap") * scale)
    )


def _build_market_cap_histogram(
    constituents: DataFrame, bin_edge: float
) -> list[tuple[int, float]]:
    """Return the count and sum of market caps per bin, in ascending order with 64 bins per doubling."""
    bin_index = F.floor(64 * F.log2(F.col("market_cap") / bin_edge))
    bins = (
        constituents.groupBy(bin_index).agg(F.count("*"), F.sum("market_cap")).collect()
    )
    return [(count, total) for _, count, total in sorted(bins)]
