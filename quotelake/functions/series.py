"""Window specifications over each stock's price history, as SQL fragments.

The price table has one row per stock and date, so a window partition is bounded by the number of
days. The table grows by adding stocks, so no stock can become a hot key.
"""

STOCK_WINDOW = "PARTITION BY stock_id ORDER BY price_date"
CUMULATIVE_WINDOW = f"{STOCK_WINDOW} ROWS UNBOUNDED PRECEDING"
ALL_PRECEDING_WINDOW = (
    f"{STOCK_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


def trailing_window(num_rows: int) -> str:
    """Return a window of `num_rows` rows ending at the current row."""
    return f"{STOCK_WINDOW} ROWS {num_rows - 1} PRECEDING"


def preceding_window(num_rows: int) -> str:
    """Return a window of the `num_rows` rows immediately before the current row."""
    return f"{STOCK_WINDOW} ROWS BETWEEN {num_rows} PRECEDING AND 1 PRECEDING"


def forward_window(num_rows: int) -> str:
    """Return a window of `num_rows` rows starting at the current row."""
    return f"{STOCK_WINDOW} ROWS BETWEEN CURRENT ROW AND {num_rows - 1} FOLLOWING"
