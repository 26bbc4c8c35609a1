"""Test incremental dashboard updates from prices published since the last refresh."""

import pytest

from quotelake.plans.upsert import merge_writes
from quotelake.schemas import PRICE_FEED
from quotelake.streaming import boards
from tests import builders as build
from tests.builders import day, write
from tests.support import rows, count_rows_read, count_shuffled_rows


@pytest.fixture
def shown(store):
    """Return a store with a refreshed dashboard and 400 days of prices, with tied peaks on days 0 and 100."""
    store.stocks.replace(build.stocks(build.stock(1, "ACME")))
    history = (write(n, 0, 1, n, 50 if n in (0, 100) else 10) for n in range(400))
    merge_writes(store, PRICE_FEED, build.writes(*history), True)
    boards.refresh_dashboard(store)
    return store


def peaks(store) -> list[tuple]:
    return rows(
        boards.dashboard_table(store).read().filter("section = 'max_days'"),
        "price_date",
    )


def test_refresh_does_not_shuffle_changed_months(spark, shown):
    corrections_df = build.writes(
        *(write(400 + n, 1, 1, n, 11) for n in range(1, 400, 25))
    )
    merge_writes(shown, PRICE_FEED, corrections_df, True)
    assert 0 < count_shuffled_rows(spark, lambda: boards.refresh_dashboard(shown)) < 250
    assert peaks(shown) == [(day(0),)]


def test_lowered_peak_falls_back_to_earliest_tie_in_unchanged_month(shown):
    merge_writes(
        shown,
        PRICE_FEED,
        build.writes(write(400, 1, 1, 0, 10), write(401, 1, 1, 200, 50)),
        True,
    )
    boards.refresh_dashboard(shown)
    assert peaks(shown) == [(day(100),)]
    history_df = boards.dashboard_table(shown).read().filter("section = 'history'")
    assert rows(history_df, "row_rank", "price_date") == [
        (n, day(400 - n)) for n in range(1, 11)
    ]


def test_lowered_peak_does_not_rescan_changed_months(spark, shown):
    corrections_df = build.writes(
        *(write(400 + n, 1, 1, n, 11) for n in range(0, 400, 25))
    )
    merge_writes(shown, PRICE_FEED, corrections_df, True)
    assert (
        400 < count_rows_read(spark, lambda: boards.refresh_dashboard(shown)) < 3 * 400
    )
    assert peaks(shown) == [(day(0),)]
    history_df = boards.dashboard_table(shown).read().filter("section = 'history'")
    assert rows(history_df, "row_rank", "price_date") == [
        (n, day(400 - n)) for n in range(1, 11)
    ]


def test_new_recent_peak_is_not_duplicated_in_history_when_all_months_change(shown):
    corrections = (write(400 + n, 1, 1, n, 10) for n in range(0, 400, 25))
    merge_writes(
        shown, PRICE_FEED, build.writes(*corrections, write(900, 1, 1, 398, 20)), True
    )
    boards.refresh_dashboard(shown)
    assert peaks(shown) == [(day(398),)]
    history_df = boards.dashboard_table(shown).read().filter("section = 'history'")
    assert rows(history_df, "row_rank", "price_date") == [
        (n, day(400 - n)) for n in range(1, 11)
    ]
