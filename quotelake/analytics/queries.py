"""Query entry points that run the analytics on an export's fact tables."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.analytics import (
    backtests,
    correlation,
    factor,
    fundamentals,
    market,
    resampling,
    returns,
    similarity,
    splits,
    trends,
)
from quotelake.operators.execution import spread
from quotelake.sources.exports import read_table


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fact_daily_prices")


def _read_price_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read prices partitioned by `stock_id`, for queries that start with a per-stock window."""
    return spread(_read_prices(spark, data_dir), "stock_id")


def _read_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fact_balance_sheets")


def _stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dim_stocks")


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's daily return and rolling annualised volatility."""
    return returns.with_volatility(_read_price_histories(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily returns across all stocks for each month."""
    return returns.compute_monthly_quantiles(_read_price_histories(spark, data_dir))


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-, 50- and 200-day moving averages of the close and flag 50/200 crossovers."""
    return trends.compute_moving_averages(_read_price_histories(spark, data_dir))


def year_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's rolling 52-week high and low and flag new highs."""
    return trends.compute_yearly_extremes(_read_prices(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's maximum drawdown and its recovery date."""
    return trends.compute_max_drawdowns(_read_price_histories(spark, data_dir))


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and RSI, which depend on a stock's full history."""
    return trends.compute_ema_and_rsi(_read_prices(spark, data_dir))


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily prices into weekly, monthly and yearly OHLCV bars."""
    return resampling.resample_bars(_read_prices(spark, data_dir))


def filled_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a close per stock and calendar day, forward-filled over weekends, holidays and gaps."""
    return resampling.forward_fill_closes(_read_price_histories(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's top ten gainers and losers among tracked stocks."""
    return market.rank_daily_movers(
        _read_price_histories(spark, data_dir), _stocks(spark, data_dir)
    )


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily market breadth and an equal-weighted index of all stocks."""
    return market.compute_breadth_and_index(_read_price_histories(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's market beta from daily returns."""
    return market.compute_betas(_read_price_histories(spark, data_dir))


def capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-cap weights for tracked stocks, capped at three times the equal weight."""
    tables = (
        _read_prices(spark, data_dir),
        _read_statements(spark, data_dir),
        _stocks(spark, data_dir),
    )
    return market.with_capped_weights(market.compute_market_caps(*tables))


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leading statistical factor of daily returns across all stocks."""
    return factor.compute_leading_factor(_read_price_histories(spark, data_dir))


def daily_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's daily market cap and price-to-book ratio."""
    return fundamentals.compute_valuations(
        _read_prices(spark, data_dir), _read_statements(spark, data_dir)
    )


def balance_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute liquidity, leverage and year-on-year asset growth for every statement."""
    return fundamentals.compute_financial_ratios(_read_statements(spark, data_dir))


def trailing_stop_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's trades from backtesting a breakout strategy with a trailing stop."""
    return backtests.backtest_breakout_trades(_read_prices(spark, data_dir))


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly returns by momentum quintile to test whether past winners outperform."""
    return backtests.compute_momentum_quintiles(_read_prices(spark, data_dir))


def top_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each tracked stock's top five tracked peers by return correlation."""
    return correlation.find_correlated_peers(
        _read_price_histories(spark, data_dir), _stocks(spark, data_dir)
    )


def approx_similar_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's five approximate nearest neighbours by cosine similarity of returns."""
    return similarity.find_similar_stocks(_read_price_histories(spark, data_dir))


def share_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the splits detected in the stored prices, with their ratio and evidence."""
    return splits.detect_splits(
        _read_price_histories(spark, data_dir), _read_statements(spark, data_dir)
    )


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust prices and volumes for later splits so that they are comparable over time."""
    return splits.adjust_for_splits(
        _read_prices(spark, data_dir), share_splits(spark, data_dir)
    )
