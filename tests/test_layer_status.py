"""Tests for which stored prices are scanned when refreshing the price snapshot and layer status view."""

import pytest

from quotelake.plans import gold
from quotelake.plans.upsert import merge_writes
from quotelake.schemas import PRICE_FEED
from quotelake.streaming import boards
from quotelake.streaming.ingest import load_batch
from tests import builders as build
from tests.builders import RUN_AT, day, entry, log_row, price_body, write
from tests.support import rows, count_rows_read


@pytest.fixture
def current(store):
    """Return a store with an up-to-date snapshot: six stocks with 390 daily prices, one with only day 40."""
    store.stocks.replace(
        build.stocks(
            *(build.stock(n, f"S{n}") for n in range(6)), build.stock(6, "IDLE")
        )
    )
    histories = (
        write(390 * stock_id + n, 0, stock_id, n)
        for stock_id in range(6)
        for n in range(390)
    )
    merge_writes(
        store, PRICE_FEED, build.writes(*histories, write(9000, 0, 6, 40)), True
    )
    gold.refresh_prices(store)
    return store


def call(log_id: int, ticker: str | None, days, at: int | None = 1) -> dict:
    return log_row(
        log_id, ticker, price_body({str(day(n)): entry("11") for n in days}), at
    )


def load(store, *calls: dict) -> None:
    load_batch(store, build.raw_log(*calls), [PRICE_FEED])


def snapshot(store) -> list[tuple]:
    return rows(
        gold.read_published_prices(store).filter("ticker <= 'S0'"),
        "ticker",
        "price_date",
        "close_price",
    )


def test_snapshot_refresh_does_not_rescan_corrected_historical_months(spark, current):
    calls = [call(n, f"S{n}", range(14, 390, 25)) for n in range(6)]
    assert 2340 < count_rows_read(spark, lambda: load(current, *calls)) < 3500
    assert snapshot(current) == [("IDLE", day(40), 10), ("S0", day(389), 11)]


def test_layer_status_refresh_scans_latest_month_once(spark, current):
    assert (
        0
        < count_rows_read(spark, lambda: boards.refresh_layer_status(current, RUN_AT))
        < 2 * 6 * 25
    )
    latest = boards.layer_status_table(current).read().filter("section = 'silver_data'")
    assert rows(latest, "row_rank", "ticker", "price_date") == [
        (n + 1, f"S{n}", day(389)) for n in range(6)
    ]


def test_stale_snapshot_picks_up_changes_in_historical_months(current):
    merge_writes(current, PRICE_FEED, build.writes(write(9001, 1, 6, 41, 12)))
    load(current, call(1, "S0", [390]))
    assert snapshot(current) == [("IDLE", day(41), 12), ("S0", day(390), 11)]


def test_snapshot_handles_empty_batches_and_historical_late_duplicate_or_null_ticker_calls(
    current,
):
    load(current)
    late = call(1, "S0", [389], at=None)
    duplicates = [call(2, "IDLE", [40])] * 2
    load(
        current,
        late,
        *duplicates,
        call(3, "NEW", [3]),
        call(4, None, [389]),
        call(5, "EMPTY", []),
    )
    assert snapshot(current) == [
        ("IDLE", day(40), 11),
        ("NEW", day(3), 11),
        ("S0", day(389), 10),
    ]
