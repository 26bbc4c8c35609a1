"""Detect bad ticks by scoring incoming price writes against typical OHLC bars.

A bar's features are its wicks, its body and its distance from the stored closes around its date.
All are normalised by the stock's typical daily range, so one model covers both low- and high-volatility
stocks. The model stores each feature's median and upper quantile, which are robust to bad ticks already
in the stored prices. A write's score is that of its most anomalous feature.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.analytics.returns import filter_positive_closes
from quotelake.functions.series import STOCK_WINDOW
from quotelake.operators.asof import asof_join
from quotelake.operators.skew import join_lookup
from quotelake.schemas import PRICE_KEY, PRICES
from quotelake.sources.scratch import materialize
from quotelake.sources.store import Store
from quotelake.sources.tables import Table

SUSPECT_SCORE = 10.0
NON_POSITIVE_SCORE = 1000.0

_LEVEL_SHIFT_TEMPLATE = "abs(ln(close_price / {0}.close)) / sqrt(greatest(abs(datediff(price_date, {0}.price_date)), 1))"
_FEATURES = {
    "high": "abs(ln(high_price / greatest(open_price, close_price)))",
    "low": "abs(ln(least(open_price, close_price) / low_price))",
    "body": "abs(ln(close_price / open_price))",
    # Being near either the previous or the next close is enough, e.g. on the day of a stock split.
    "level": f"least({_LEVEL_SHIFT_TEMPLATE.format('before')}, {_LEVEL_SHIFT_TEMPLATE.format('after')})",
}
_ALL_POSITIVE = f"least({', '.join(PRICES)}) > 0"
_UPPER_QUANTILE = 0.95
# Short histories are noisy, so shrink each stock's range towards the market's with a prior of this many days.
_PRIOR_DAYS = 5
_FALLBACK_RANGE = 0.02
_MIN_WIDTH = 0.25


def range_table(store: Store) -> Table:
    """Return the table of each stock's median daily log range and its sample size in days."""
    return store.table(
        "models/bar_ranges", "stock_id bigint, days bigint, own_range double"
    )


def shape_table(store: Store) -> Table:
    """Return the table of each feature's median and upper quantile, with the median range across stocks."""
    schema = "feature string, typical double, upper double, market_range double"
    return store.table("models/bar_shapes", schema)


def train(store: Store, prices: DataFrame) -> None:
    """Fit and persist the per-stock ranges and feature quantiles from stored prices."""
    bars = _cast_prices_to_double(prices).filter(_ALL_POSITIVE)
    ranges = range_table(store).replace(
        bars.filter("high_price > low_price")
        .groupBy("stock_id")
        .agg(
            F.expr("count(*) AS days"),
            F.expr("median(ln(high_price / low_price)) AS own_range"),
        )
    )
    market_range = (
        ranges.selectExpr("percentile_approx(own_range, 0.5)").first()[0]
        or _FALLBACK_RANGE
    )
    # Compare each stored bar with the previous close only, matching how a write for a new day is scored.
    previous_close = (
        f"lag(struct(price_date, close_price AS close)) OVER ({STOCK_WINDOW})"
    )
    with_context = bars.selectExpr("*", f"{previous_close} AS before").selectExpr(
        "*", "before AS after"
    )
    quantiles = F.percentile_approx("value", [0.5, _UPPER_QUANTILE], 1000).alias(
        "quantiles"
    )
    shape_table(store).replace(
        _with_features(with_context.join(ranges, "stock_id", "left"), market_range)
        .unpivot([], list(_FEATURES), "feature", "value")
        .filter("value IS NOT NULL")
        .groupBy("feature")
        .agg(quantiles)
        .selectExpr(
            "feature",
            "quantiles[0] AS typical",
            "quantiles[1] AS upper",
            f"{market_range!r}D AS market_range",
        )
    )


def score(store: Store, writes: DataFrame, prices: DataFrame) -> DataFrame:
    """Return deduplicated writes with an anomaly `score`, the top feature as `reason`, and `is_suspect`.

    The score is 0 for a typical bar and 1 at the upper quantile of normal bars, and has no upper
    bound. Features are undefined for a bar with a non-positive price, so it gets `NON_POSITIVE_SCORE`.
    """
    feature_stats = {row.feature: row for row in shape_table(store).read().collect()}
    market_range = next(
        (row.market_range for row in feature_stats.values()), _FALLBACK_RANGE
    )

    def build_score_expr(feature: str) -> str:
        median, upper = (
            feature_stats[feature][1:3] if feature in feature_stats else (0.0, 1.0)
        )
        scaled_deviation = (
            f"({feature} - {median!r}D) / {max(upper - median, _MIN_WIDTH)!r}D"
        )
        return (
            f"struct(greatest({scaled_deviation}, 0) AS score, '{feature}' AS reason)"
        )

    closes = filter_positive_closes(prices).selectExpr(
        *PRICE_KEY, "CAST(close_price AS DOUBLE) AS close"
    )
    # One lookup row per stock and date, even if several writes share that key.
    context = materialize(
        asof_join(
            writes.select(*PRICE_KEY).distinct(), closes, *PRICE_KEY, same_day="after"
        ).join(range_table(store).read(), "stock_id", "left")
    )
    with_context = _cast_prices_to_double(join_lookup(writes, context, PRICE_KEY))
    non_positive_expr = (
        f"struct({NON_POSITIVE_SCORE}D AS score, 'non_positive' AS reason)"
    )
    max_score_expr = f"if({_ALL_POSITIVE}, greatest({', '.join(map(build_score_expr, _FEATURES))}), {non_positive_expr})"
    return (
        _with_features(with_context, market_range)
        .selectExpr("write_id", *PRICE_KEY, f"inline(array({max_score_expr}))")
        .distinct()
        .selectExpr("*", f"score >= {SUSPECT_SCORE} AS is_suspect")
    )


def _cast_prices_to_double(bars: DataFrame) -> DataFrame:
    return bars.withColumns(
        {name: F.expr(f"CAST({name} AS DOUBLE)") for name in PRICES}
    )


def _with_features(bars: DataFrame, market_range: float) -> DataFrame:
    smoothed_range = f"""coalesce((days * own_range + {_PRIOR_DAYS * market_range!r}D) / (days + {_PRIOR_DAYS}),
                        {market_range!r}D)"""
    return bars.selectExpr(
        "*",
        *(
            f"if({_ALL_POSITIVE}, {expr} / {smoothed_range}, NULL) AS {name}"
            for name, expr in _FEATURES.items()
        ),
    )
