"""Check queries against hand-computed results on small synthetic datasets that cover edge cases."""

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date

import pytest

from quotelake.cli import discover_queries
from quotelake.schemas import PRICE_FEED, STATEMENT_FEED
from tests.awkward_export import write_export
from tests.builders import (
    day,
    entry,
    history,
    log_row,
    timestamp_at_minute,
    price,
    price_body,
    report,
    request,
    statement,
    statement_body,
    stock,
    write,
)
from tests.support import assert_same_rows, to_tuples


@dataclass(frozen=True)
class Example:
    """A query's input `tables` and its expected rows after filtering on `where` and selecting `columns`."""

    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]
    where: str = "true"
    in_order: bool = False


# `day(0)` is Sunday, 1 January 2023, and `timestamp_at_minute(0)` is the start of Tuesday, 30 January 2024.
YEAR_END = date(2023, 12, 31)
QUARTER_ENDS = [
    date(2022, 12, 31),
    date(2023, 3, 31),
    date(2023, 6, 30),
    date(2023, 9, 30),
    YEAR_END,
]
KNOWN_AT = -13 * 1440 + 60
GOOD = entry()
ZERO = entry("0")
GARBLED = entry("x")
STOCKS = [stock(1, "A"), stock(2, "B"), stock(3, "OFF", False), stock(4, "UNSET", None)]


def price_log_row(
    log_id: int, ticker: str, entries: dict[int, dict], at=0, **kwargs
) -> dict:
    return log_row(
        log_id,
        ticker,
        price_body({str(day(n)): bar for n, bar in entries.items()}),
        at,
        **kwargs,
    )


def statement_write(write_id: int, at: float | None, stock_id: int, **measures) -> dict:
    return statement(
        stock_id,
        YEAR_END,
        write_id=write_id,
        extracted_at=timestamp_at_minute(at),
        **measures,
    )


AUDITS = {
    "constraint_violations": Example(
        {
            "dim_stocks": [stock(1, "Å" * 10), stock(2, "B" * 11)],
            "staged_prices": [
                write(1, 0, 1, 0),
                write(2, 0, 1, 0, volume=None),
                *[write(3, 0, 9, 0)] * 2,
            ],
            "fact_balance_sheets": [
                statement(1, YEAR_END, "x" * 20),
                statement(1, YEAR_END, "x" * 21),
            ],
            "watchlist_requests": [
                request(1, "track", "a"),
                request(2, "track", "A", ""),
                request(3, "purge", "a"),
            ],
        },
        "table_name rule_name violations",
        [
            ("dim_stocks", "too_long", 1),
            ("staged_prices", "repeated_key", 2),
            ("staged_prices", "unknown_stock", 2),
            ("staged_prices", "missing_value", 1),
            ("fact_balance_sheets", "too_long", 1),
            ("watchlist_requests", "repeated_key", 1),
            ("watchlist_requests", "missing_value", 1),
        ],
        where="violations > 0",
    ),
    "unchanged_responses": Example(
        {
            "bronze_api_responses": [
                log_row(9, "A", '{"é":1}', at=None),
                log_row(1, "A", "{}", at=1, status="ERROR"),
                log_row(2, "A", '{"é":1}', at=2),
                log_row(3, "A", '{"é": 1}', at=2),
                log_row(4, "A", '{"é":1}', at=3),
                log_row(5, "a", '{"é":1}', at=4),
            ]
        },
        "ticker responses distinct_bodies unchanged unchanged_bytes",
        [("A", 4, 2, 1, 8), ("a", 1, 1, 0, 0)],
    ),
    "vendor_error_streaks": Example(
        {
            "bronze_api_responses": [
                log_row(n, "A", at=at, status=status)
                for n, at, status in [
                    (7, 1, "ERROR"),
                    (2, 900, "ERROR"),
                    (3, 900, "SUCCESS"),
                    (4, 900, "ERROR"),
                ]
            ]
            + [
                log_row(5, "A", at=None, status="ERROR"),
                log_row(6, "A", at=5, feed=STATEMENT_FEED),
            ]
        },
        "first_id errors started_at ended_at recovered_at",
        [
            (
                7,
                2,
                timestamp_at_minute(1),
                timestamp_at_minute(900),
                timestamp_at_minute(900),
            ),
            (4, 1, timestamp_at_minute(900), timestamp_at_minute(900), None),
        ],
    ),
    "payload_schema_drift": Example(
        {
            "bronze_api_responses": [
                log_row(
                    1,
                    "A",
                    '{"annualReports": [{"x": null}, {"x": 1, "{X": 2}, 5, "{\\"y\\": 1}"]}',
                    at=None,
                ),
                log_row(
                    2,
                    "A",
                    '{"annualReports": {"z": {}}, "quarterlyReports": [{"x": 1}]}',
                    at=3,
                ),
                log_row(3, "A", '{"Note": 1}', status="ERROR"),
            ]
        },
        "field_level field_name occurrences responses first_seen",
        [
            ("top", "annualReports", 2, 2, timestamp_at_minute(3)),
            ("top", "quarterlyReports", 1, 1, timestamp_at_minute(3)),
            ("record", "x", 3, 2, timestamp_at_minute(3)),
            ("record", "{X", 1, 1, None),
        ],
    ),
    "payload_symbol_mismatches": Example(
        {
            "bronze_api_responses": [
                *(
                    log_row(n, "A", statement_body(symbol=symbol))
                    for n, symbol in enumerate(["a", "a ", None, 700])
                ),
                log_row(4, "A", price_body({})),
                log_row(5, "A", price_body({}), status="ERROR"),
            ]
        },
        "id body_symbol",
        [(1, "a "), (3, "700"), (4, "ACME")],
    ),
    "reject_trend": Example(
        {
            "bronze_api_responses": [
                price_log_row(1, "A", {1: GOOD}, at=-1441),
                price_log_row(2, "A", {1: GOOD, 2: GOOD, 3: ZERO}, at=-1440),
                price_log_row(3, "a", {1: GOOD}),
                price_log_row(4, "B", {1: GOOD}, at=None),
                log_row(5, "B", statement_body([report(total_assets="99")])),
            ]
        },
        "week_start api_called verdict records tickers record_share",
        [
            (date(2024, 1, 22), PRICE_FEED, "valid", 1, 1, 1.0),
            (date(2024, 1, 29), PRICE_FEED, "valid", 3, 1, 0.75),
            (date(2024, 1, 29), PRICE_FEED, "non_positive_price", 1, 1, 0.25),
            (date(2024, 1, 29), STATEMENT_FEED, "unbalanced", 1, 1, 1.0),
        ],
    ),
    "reject_follow_up": Example(
        {
            "bronze_api_responses": [
                price_log_row(9, "a", {1: GARBLED, 2: GOOD}, at=None),
                price_log_row(1, "A", {1: ZERO, 2: GARBLED, 3: ZERO}),
                price_log_row(2, "A", {1: GOOD, 4: GOOD}),
                price_log_row(3, "A", {1: GOOD}),
            ]
        },
        "raw_date rejections last_id last_reason resolution fixed_by",
        [
            ("2023-01-02", 2, 1, "non_positive_price", "fixed", 2),
            ("2023-01-03", 1, 1, "invalid_type", "earlier_value", None),
            ("2023-01-04", 1, 1, "non_positive_price", "never_loaded", None),
        ],
    ),
    "price_revision_history": Example(
        {
            "staged_prices": [
                write(9, None, 1, 0, 5),
                *[write(1, 1, 1, 0, 5)] * 2,
                write(2, 2, 1, 0, 6),
                write(3, 2, 1, 0, 5),
            ]
        },
        "version_no close_price writes valid_from valid_to is_current",
        [
            (1, 5, 2, None, timestamp_at_minute(2), False),
            (2, 6, 1, timestamp_at_minute(2), timestamp_at_minute(2), False),
            (3, 5, 1, timestamp_at_minute(2), None, True),
        ],
    ),
    "prices_as_known_at": Example(
        {
            "staged_prices": [
                *(
                    write(n, KNOWN_AT + n - 1, 1, 0, close)
                    for n, close in enumerate([4, 5, 6, 5])
                ),
                *(write(4 + n, KNOWN_AT + n, 2, 0, 7, volume=n) for n in (0, 1)),
                *(write(6, None, 3, 0), write(7, KNOWN_AT + 0.001, 3, 0)),
            ]
        },
        "stock_id write_id close_price revised_later",
        [(1, 1, 5, False), (2, 4, 7, True)],
    ),
    "balance_restatements": Example(
        {
            "fact_balance_sheets": [statement(1, YEAR_END, goodwill=5)],
            "staged_balance_sheets": [
                statement_write(9, None, 1, goodwill=5, reported_currency="EUR"),
                *[statement_write(1, 0, 1, inventory=0)] * 2,
                statement_write(2, 0, 7, goodwill=1),
                statement_write(3, 0, 7, goodwill=2),
            ],
        },
        "write_id measure old_value new_value",
        [(1, "goodwill", 5, None), (1, "inventory", None, 0), (3, "goodwill", 1, 2)],
    ),
    "reconcile_bronze_silver": Example(
        {
            "dim_stocks": STOCKS,
            "bronze_api_responses": [
                price_log_row(1, "OFF", {1: GOOD, 3: GOOD, 4: GOOD}),
                price_log_row(2, "X", {1: GOOD}),
            ],
            "fact_daily_prices": [
                *(
                    price(
                        3,
                        n,
                        11,
                        5 + (n == 3),
                        open_price=10,
                        high_price=12,
                        low_price=9,
                    )
                    for n in (0, 1, 2, 3, 5)
                ),
                price(1, 2),
            ],
        },
        "ticker price_date finding logged_volume stored_volume",
        [
            ("OFF", day(2), "not_logged", None, 5),
            ("OFF", day(3), "different", 5, 6),
            ("OFF", day(4), "not_stored", 5, None),
            ("X", day(1), "unknown_stock", 5, None),
        ],
    ),
    "stale_stocks": Example(
        {
            "dim_stocks": [
                stock(1, "THREE", last_price_sync_at=timestamp_at_minute(0)),
                stock(2, "TWO"),
                stock(3, "OFF", False),
                stock(4, "NONE", last_price_sync_at=timestamp_at_minute(-0.001)),
            ],
            "fact_daily_prices": [
                price(1, 0),
                price(2, 10),
                price(3, 20),
                price(3, 30),
            ],
        },
        "ticker latest_date days_behind looks_synced",
        [("THREE", day(0), 3, True), ("NONE", None, None, False)],
    ),
    "price_gaps": Example(
        {
            "fact_daily_prices": [
                *(price(1, n) for n in (0, 1, 3, 5, 6, 9, 10)),
                price(2, 1),
                price(2, 6, 0),
                price(2, 9),
            ]
        },
        "stock_id first_missing last_missing missing_days",
        [(2, day(3), day(5), 2)],
    ),
    "suspect_prices": Example(
        {
            "fact_daily_prices": [
                *history(1, [10, 15, "10.0001", 0, 99]),
                price(2, 0, high_price=20),
                price(2, 1, high_price="20.0001", open_price=9),
            ]
        },
        "stock_id price_date flag",
        [
            (1, day(1), "jump"),
            (1, day(3), "zero_price"),
            (2, day(1), "wide_range"),
            (2, day(1), "outside_range"),
        ],
    ),
    "balance_consistency_breaks": Example(
        {
            "fact_balance_sheets": [
                statement(
                    1,
                    YEAR_END,
                    "Annual",
                    goodwill=0,
                    inventory=3,
                    total_assets=0,
                    total_current_assets=1,
                ),
                statement(1, YEAR_END, goodwill=1),
                statement(
                    2,
                    YEAR_END,
                    total_assets=0,
                    total_current_assets=2**62,
                    total_non_current_assets=2**62,
                ),
            ]
        },
        "stock_id check_name measure reported expected",
        [(1, "year_end", "goodwill", 0, 1), (2, "subtotal", "total_assets", 0, 2**63)],
    ),
    "balance_measure_coverage": Example(
        {
            "fact_balance_sheets": [
                *(
                    statement(1, quarter_end, goodwill=value)
                    for quarter_end, value in zip(QUARTER_ENDS, [None, 0, -1, 2, None])
                ),
                statement(2, YEAR_END),
            ]
        },
        "fiscal_year statements null_values zero_values negative_values stocks_reporting",
        [(2022, 1, 1, 0, 0, 0), (2023, 5, 2, 1, 1, 1)],
        where="measure = 'goodwill'",
    ),
}

ANALYTICS = {
    # Ten returns of 1 and ten of -0.5 each deviate from the mean by 0.75.
    "daily_returns": Example(
        {"fact_daily_prices": history(1, [1, 0, *[2, 1] * 10])},
        "price_date previous_date daily_return volatility_20",
        [
            (day(0), None, None, None),
            (day(2), day(0), 1.0, None),
            (day(20), day(19), 1.0, None),
            (day(21), day(20), -0.5, 0.75 * math.sqrt(20 / 19 * 252)),
        ],
        where="day(price_date) NOT BETWEEN 4 AND 20",
    ),
    "moving_averages": Example(
        {"fact_daily_prices": history(1, [*[10] * 200, 15, 0, 5, 5])},
        "price_date sma_20 sma_50 sma_200 crossing",
        [
            (day(198), 10.0, 10.0, None, None),
            (day(199), 10.0, 10.0, 10.0, None),
            (day(200), 10.25, 10.1, 10.025, "UP"),
            (day(202), 10.0, 10.0, 10.0, None),
            (day(203), 9.75, 9.9, 9.975, "DOWN"),
        ],
        where=f"price_date >= '{day(198)}'",
    ),
    "max_drawdown": Example(
        {
            "fact_daily_prices": [
                *history(1, [8, 8, 0, 4, 8, 20, 10]),
                *history(2, [1, 1, 2]),
                *history(3, [4, 3]),
            ]
        },
        "stock_id max_drawdown peak_date trough_date recovery_date",
        [
            (1, 0.5, day(0), day(3), day(4)),
            (2, 0.0, None, None, None),
            (3, 0.25, day(0), day(1), None),
        ],
    ),
    "price_bars": Example(
        {
            "fact_daily_prices": [
                price(1, -1, 5, 2**62),
                price(1, 0, 0, 2**62),
                price(1, 1, 7, 1),
            ]
        },
        "grain period_start open_price high_price low_price close_price volume trading_days",
        [
            ("week", day(-6), 5, 5, 0, 0, 2**63, 2),
            ("week", day(1), 7, 7, 7, 7, 1, 1),
            ("month", day(-31), 5, 5, 5, 5, 2**62, 1),
            ("month", day(0), 0, 7, 0, 7, 2**62 + 1, 2),
            ("year", day(-365), 5, 5, 5, 5, 2**62, 1),
            ("year", day(0), 0, 7, 0, 7, 2**62 + 1, 2),
        ],
    ),
    "filled_daily_closes": Example(
        {"fact_daily_prices": [*history(1, [0, 5, 0]), price(1, 4, 6), price(1, 5, 0)]},
        "calendar_date close_price source_date is_filled",
        [
            (day(1), 5, day(1), False),
            (day(2), 5, day(1), True),
            (day(3), 5, day(1), True),
            (day(4), 6, day(4), False),
        ],
    ),
    "market_index": Example(
        {
            "fact_daily_prices": [
                *history(1, [10, 20, 10]),
                *history(2, [10, 10]),
                *history(3, [4, 0, 5]),
            ]
        },
        "price_date stocks advancers decliners flat mean_return index_level",
        [(day(1), 2, 1, 0, 1, 0.5, 150.0), (day(2), 2, 1, 1, 0, -0.125, 131.25)],
    ),
    # Stock 2 is flat, so the market return is half that of stock 1. Stock 3 has only 59 returns.
    "market_beta": Example(
        {
            "fact_daily_prices": [
                *history(1, [*[1, 2] * 30, 1]),
                *history(2, [5] * 61),
                *history(3, [1, 2] * 30, 100),
            ]
        },
        "stock_id observations alpha beta r_squared",
        [(1, 60, 0.0, 2.0, 1.0), (2, 60, 0.0, 0.0, None)],
    ),
    "daily_valuation": Example(
        {
            "fact_daily_prices": history(1, [2, 2, 3, 2, 2, 0]),
            "fact_balance_sheets": [
                statement(1, day(0), "Annual", shares_outstanding=9),
                statement(
                    1, day(1), shares_outstanding=10, total_shareholder_equity=40
                ),
                statement(
                    1,
                    day(3),
                    shares_outstanding=10,
                    total_shareholder_equity=40,
                    reported_currency="usd",
                ),
                statement(1, day(4), total_shareholder_equity=40),
            ],
        },
        "price_date fiscal_date_ending market_cap price_to_book",
        [
            (day(0), None, None, None),
            (day(1), day(1), 20.0, 0.5),
            (day(2), day(1), 30.0, 0.75),
            (day(3), day(3), 20.0, None),
            (day(4), day(4), None, None),
        ],
    ),
    "balance_ratios": Example(
        {
            "fact_balance_sheets": [
                statement(
                    1,
                    date(2022, 12, 1),
                    total_assets=50,
                    total_current_assets=6,
                    total_current_liabilities=4,
                ),
                statement(
                    1,
                    date(2022, 12, 25),
                    total_assets=80,
                    total_liabilities=9,
                    total_shareholder_equity=-3,
                ),
                statement(
                    1,
                    YEAR_END,
                    total_assets=100,
                    total_liabilities=75,
                    total_shareholder_equity=25,
                ),
                statement(
                    1, date(2024, 12, 31), total_assets=200, reported_currency="EUR"
                ),
            ]
        },
        "fiscal_date_ending current_ratio liabilities_to_equity asset_growth",
        [
            (date(2022, 12, 1), 1.5, None, None),
            (date(2022, 12, 25), None, None, None),
            (YEAR_END, None, 3.0, 0.25),
            (date(2024, 12, 31), None, None, None),
        ],
    ),
    # Closing prices for January, April and May. The first two stocks tie; the last has no valid April close.
    "momentum_backtest": Example(
        {
            "fact_daily_prices": [
                price(n, day_offset, close)
                for n, closes in enumerate([(1, 2, 3), (2, 4, 2), (4, 4, 5), (1, 0, 9)])
                for day_offset, close in zip((0, 90, 120), closes)
            ]
        },
        "month_start quintile stocks mean_return",
        [(day(120), 1, 1, 0.25), (day(120), 2, 1, 0.5), (day(120), 4, 1, -0.5)],
    ),
}

READS = {
    "watchlist_history": Example(
        {
            "dim_stocks": STOCKS,
            "watchlist_requests": [
                request(9, "untrack", "a", at=None),
                *[request(1, "track", "a", "Again", at=5)] * 2,
                request(2, "untrack", "A", at=5),
                request(3, "track", "off"),
                request(4, "purge", "b"),
            ],
        },
        "ticker spell_no opened_by opened_at closed_by closed_at",
        [
            ("A", 1, None, None, 9, None),
            ("A", 2, 1, timestamp_at_minute(5), 2, timestamp_at_minute(5)),
            ("B", 1, None, None, None, None),
        ],
    ),
    "recent_prices": Example(
        {
            "dim_stocks": STOCKS,
            "fact_daily_prices": [
                *(price(2, 7 * n) for n in range(11)),
                *(price(n, 0) for n in (1, 3, 4)),
            ],
        },
        "ticker price_date",
        [("A", day(0)), *(("B", day(n)) for n in range(70, 0, -7))],
        in_order=True,
    ),
    "recent_balance_sheets": Example(
        {
            "dim_stocks": STOCKS,
            "fact_balance_sheets": [
                *(
                    statement(n, quarter_end)
                    for n in (1, 4)
                    for quarter_end in QUARTER_ENDS
                ),
                statement(1, date(2024, 1, 1), "Annual"),
            ],
        },
        "ticker fiscal_date_ending",
        [("A", quarter_end) for quarter_end in QUARTER_ENDS[:0:-1]],
        in_order=True,
    ),
    "bronze_tail": Example(
        {
            "bronze_api_responses": [
                log_row(1, "A", at=1),
                *(log_row(n, "A", at=0 if n < 20 else None) for n in range(2, 22)),
            ]
        },
        "id",
        [(1,), *((n,) for n in range(19, 1, -1)), (21,)],
        in_order=True,
    ),
    "silver_balances_tail": Example(
        {
            "dim_stocks": STOCKS,
            "fact_balance_sheets": [
                *(
                    statement(n, YEAR_END, period)
                    for n in (99, 3, 1)
                    for period in ("Quarterly", "Annual")
                ),
                *(statement(2, day(n)) for n in range(17)),
            ],
        },
        "ticker period_type fiscal_date_ending",
        [
            (ticker, period, YEAR_END)
            for ticker in ("A", "OFF")
            for period in ("Annual", "Quarterly")
        ]
        + [("B", "Quarterly", day(n)) for n in range(16, 0, -1)],
        in_order=True,
    ),
}

EXAMPLES = AUDITS | ANALYTICS | READS


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield a future per example. They run concurrently because each mostly waits on small Spark jobs."""

    def run_example(name: str, data_dir: str) -> list[tuple]:
        example = EXAMPLES[name]
        return to_tuples(
            discover_queries()[name](spark, data_dir)
            .filter(example.where)
            .select(example.columns.split())
            .toArrow()
        )

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                run_example,
                name,
                write_export(tmp_path_factory.mktemp(name), example.tables),
            )
            for name, example in EXAMPLES.items()
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(
        results[name].result(), EXAMPLES[name].expected, EXAMPLES[name].in_order
    )
