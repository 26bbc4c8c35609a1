"""Reference DuckDB SQL for this package's queries, used to compute expected results in tests."""

from quotelake.feeds.sql import render_each

_STOCK_WINDOW = "WINDOW w AS (PARTITION BY stock_id ORDER BY price_date)"

CLOSES = f"""
SELECT *, row_number() OVER w AS row_no, lag(price_date) OVER w AS previous_date,
       lag(close_price) OVER w AS previous_close,
       (close_price * 10000)::BIGINT / (previous_close * 10000)::BIGINT - 1 AS daily_return
FROM fact_daily_prices WHERE close_price > 0 {_STOCK_WINDOW}
"""

RETURNS = f"FROM ({CLOSES}) WHERE row_no > 1"

# Fixed-point ratio of two prices, scaled so that distinct ratios stay distinct after integer division.
_EXACT_RATIO = (
    "(({} * 10000)::HUGEINT * 10000000000000000000000000 // ({} * 10000)::HUGEINT)"
)

RETURNS_WITH_VOLATILITY = f"""
SELECT stock_id, price_date, previous_date, daily_return,
       CASE WHEN row_no > 20 THEN stddev_samp(daily_return) OVER (w ROWS 19 PRECEDING) * sqrt(252)
       END AS volatility_20
FROM ({CLOSES}) {_STOCK_WINDOW}
"""

_ROLLING_SUM = "CASE WHEN row_no >= {0} THEN sum(close_price) OVER (w ROWS {0} - 1 PRECEDING) END AS sum_{0}"

MOVING_AVERAGES = f"""
SELECT stock_id, price_date, {render_each("sum_{0}::DOUBLE / {0} AS sma_{0}", (20, 50, 200))},
       CASE WHEN 4 * sum_50 > sum_200 AND NOT lag(4 * sum_50 > sum_200) OVER w THEN 'UP'
            WHEN 4 * sum_50 < sum_200 AND NOT lag(4 * sum_50 < sum_200) OVER w THEN 'DOWN'
       END AS crossing
FROM (SELECT *, {render_each(_ROLLING_SUM, (20, 50, 200))} FROM ({CLOSES}) {_STOCK_WINDOW}) {_STOCK_WINDOW}
"""

YEARLY_EXTREMES = f"""
SELECT stock_id, price_date,
       max(high_price) OVER (w RANGE INTERVAL 363 DAYS PRECEDING) AS high_52w,
       min(low_price) FILTER (low_price > 0) OVER (w RANGE INTERVAL 363 DAYS PRECEDING) AS low_52w,
       coalesce(high_price > max(high_price) OVER (
           w RANGE BETWEEN INTERVAL 363 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING), false)
           AS new_high
FROM fact_daily_prices {_STOCK_WINDOW}
"""

WORST_DRAWDOWNS = f"""
WITH closes AS (SELECT *, max(close_price) OVER w AS peak FROM ({CLOSES}) {_STOCK_WINDOW}),
troughs AS (
    SELECT *, close_price < peak AS fell FROM closes
    QUALIFY row_number() OVER (
        PARTITION BY stock_id ORDER BY {_EXACT_RATIO.format("close_price", "peak")}, price_date) = 1)
SELECT stock_id, 1 - t.close_price::DOUBLE / t.peak::DOUBLE AS max_drawdown,
       min(c.price_date) FILTER (fell AND c.close_price = t.peak) AS peak_date,
       CASE WHEN fell THEN t.price_date END AS trough_date,
       min(c.price_date) FILTER (fell AND c.close_price >= t.peak AND c.price_date > t.price_date)
           AS recovery_date
FROM troughs t JOIN closes c USING (stock_id) GROUP BY ALL
"""

PERIOD_BARS = render_each(
    """
    SELECT stock_id, '{0}' AS grain, date_trunc('{0}', price_date)::DATE AS period_start,
           arg_min(open_price, price_date) AS open_price, max(high_price) AS high_price,
           min(low_price) AS low_price, arg_max(close_price, price_date) AS close_price,
           sum(volume)::DECIMAL(38,0) AS volume, count(*) AS trading_days
    FROM fact_daily_prices GROUP BY ALL
    """,
    ("week", "month", "year"),
    "UNION ALL",
)

CALENDAR_CLOSES = f"""
WITH closes AS ({CLOSES}),
days AS (
    SELECT stock_id,
           unnest(generate_series(min(price_date), max(price_date), INTERVAL 1 DAY))::DATE AS day
    FROM closes GROUP BY stock_id)
SELECT d.stock_id, day AS calendar_date, close_price, price_date AS source_date,
       price_date < day AS is_filled
FROM days d ASOF JOIN closes c ON c.stock_id = d.stock_id AND day >= price_date
"""

DAILY_MOVERS = f"""
SELECT price_date, if(daily_return > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY price_date, side ORDER BY
           sign(daily_return) * {_EXACT_RATIO.format("close_price", "previous_close")} DESC, ticker))::INT
           AS mover_rank,
       ticker, close_price, daily_return
FROM ({RETURNS}) JOIN dim_stocks ON id = stock_id WHERE should_fetch AND daily_return <> 0
QUALIFY mover_rank <= 10
"""

BREADTH_AND_INDEX = f"""
SELECT price_date, count(*) AS stocks, count(*) FILTER (daily_return > 0) AS advancers,
       count(*) FILTER (daily_return < 0) AS decliners, count(*) FILTER (daily_return = 0) AS flat,
       avg(daily_return) AS mean_return,
       100 * product(1 + mean_return) OVER (ORDER BY price_date) AS index_level
FROM ({RETURNS}) GROUP BY price_date
"""

MARKET_BETAS = f"""
SELECT stock_id, count(*) AS observations, regr_intercept(daily_return, market) AS alpha,
       regr_slope(daily_return, market) AS beta,
       CASE WHEN min(daily_return) < max(daily_return) THEN regr_r2(daily_return, market)
       END AS r_squared
FROM (SELECT *, avg(daily_return) OVER (PARTITION BY price_date) AS market FROM ({RETURNS}))
GROUP BY stock_id HAVING count(*) >= 60 AND min(market) < max(market)
"""

CAPPED_WEIGHTS = """
WITH members AS (
    SELECT ticker, close_price::DOUBLE * shares_outstanding AS market_cap, 3 / count(*) OVER () AS cap
    FROM (FROM fact_daily_prices QUALIFY price_date = max(price_date) OVER (PARTITION BY stock_id))
    JOIN (FROM fact_balance_sheets WHERE period_type = 'Quarterly'
          QUALIFY fiscal_date_ending = max(fiscal_date_ending) OVER (PARTITION BY stock_id))
        USING (stock_id)
    JOIN dim_stocks ON id = stock_id
    WHERE should_fetch AND close_price > 0 AND shares_outstanding > 0),
trials AS (
    SELECT *, row_number() OVER w - 1 AS capped,
           (1 - capped * cap)
               / sum(market_cap) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS k
    FROM members WINDOW w AS (ORDER BY market_cap DESC, ticker))
SELECT ticker, market_cap,
       least(cap, market_cap * (SELECT arg_min(k, capped) FROM trials WHERE k * market_cap <= cap))
           AS weight
FROM members
"""

VALUATIONS = """
SELECT p.stock_id, price_date, close_price, fiscal_date_ending,
       CASE WHEN shares_outstanding > 0 THEN close_price::DOUBLE * shares_outstanding
       END AS market_cap,
       CASE WHEN reported_currency = 'USD' AND total_shareholder_equity > 0
            THEN market_cap / total_shareholder_equity END AS price_to_book
FROM fact_daily_prices p
ASOF LEFT JOIN (FROM fact_balance_sheets WHERE period_type = 'Quarterly') b
    ON b.stock_id = p.stock_id AND price_date >= fiscal_date_ending
WHERE close_price > 0
"""

STATEMENT_RATIOS = """
SELECT stock_id, fiscal_date_ending, period_type,
       CASE WHEN total_current_liabilities > 0
            THEN total_current_assets / total_current_liabilities END AS current_ratio,
       CASE WHEN total_current_liabilities > 0
            THEN cash_and_short_term_investments / total_current_liabilities END AS cash_ratio,
       CASE WHEN total_shareholder_equity > 0
            THEN total_liabilities / total_shareholder_equity END AS liabilities_to_equity,
       (SELECT CASE WHEN e.reported_currency = b.reported_currency AND e.total_assets > 0
                    THEN b.total_assets / e.total_assets - 1 END
        FROM fact_balance_sheets e
        WHERE e.stock_id = b.stock_id AND e.period_type = b.period_type
          AND year(e.fiscal_date_ending) = year(b.fiscal_date_ending) - 1
          AND month(e.fiscal_date_ending) = month(b.fiscal_date_ending)
        ORDER BY e.fiscal_date_ending DESC LIMIT 1) AS asset_growth
FROM fact_balance_sheets b
"""

MOMENTUM_QUINTILES = f"""
WITH months AS (
    SELECT stock_id, date_trunc('month', price_date)::DATE AS month_start,
           arg_max(close_price, price_date) AS last_close
    FROM fact_daily_prices WHERE close_price > 0 GROUP BY ALL),
entrants AS (
    SELECT m.month_start, m.last_close::DOUBLE / b.last_close::DOUBLE - 1 AS result,
           row_number() OVER (PARTITION BY m.month_start
               ORDER BY {_EXACT_RATIO.format("b.last_close", "a.last_close")}, m.stock_id) - 1 AS place,
           count(*) OVER (PARTITION BY m.month_start) AS n
    FROM months m
    JOIN months b ON b.stock_id = m.stock_id AND b.month_start = m.month_start - INTERVAL 1 MONTH
    JOIN months a ON a.stock_id = m.stock_id AND a.month_start = m.month_start - INTERVAL 4 MONTH)
SELECT month_start, (1 + 5 * place // n)::INT AS quintile, count(*) AS stocks,
       avg(result) AS mean_return
FROM entrants GROUP BY ALL
"""

CORRELATED_PEERS = f"""
WITH watched AS (FROM ({RETURNS}) JOIN dim_stocks ON id = stock_id WHERE should_fetch),
pairs AS (
    SELECT a.stock_id, b.stock_id AS peer_id, count(*) AS shared_days,
           corr(a.daily_return, b.daily_return) AS correlation
    FROM watched a JOIN watched b ON a.price_date = b.price_date AND a.stock_id <> b.stock_id
    GROUP BY ALL
    HAVING count(*) >= 60 AND min(a.daily_return) < max(a.daily_return)
       AND min(b.daily_return) < max(b.daily_return))
SELECT stock_id,
       (row_number() OVER (PARTITION BY stock_id ORDER BY round(correlation, 9) DESC, peer_id))::INT
           AS peer_rank,
       peer_id, shared_days, correlation
FROM pairs QUALIFY peer_rank <= 5
"""
