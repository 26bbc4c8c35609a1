"""Tests for merging streamed writes: the stored results and the number of rows scanned and shuffled."""

from quotelake.plans.upsert import merge_writes
from quotelake.schemas import PRICE_FEED, PRICE_WRITES_SCHEMA
from quotelake.sources.store import Store
from tests import builders as build
from tests.awkward_export import write_export
from tests.builders import day, write
from tests.support import (
    hot_key_settings,
    rows,
    count_rows_read,
    settings,
    count_shuffled_rows,
)


def make_store_from_export(spark, base_dir, prices: list[dict]) -> Store:
    tables = {"dim_stocks": [build.stock(1, "ACME")], "fact_daily_prices": prices}
    return Store.from_export(
        spark, write_export(base_dir, tables), str(base_dir / "store")
    )


def merge(store: Store, *writes: dict) -> None:
    merge_writes(
        Store(store.spark, store.location), PRICE_FEED, build.writes(*writes), True
    )


def test_batch_spanning_all_months_shuffles_stored_rows_once(spark, store):
    store.stocks.replace(build.stocks(build.stock(1, "ACME")))
    merge_writes(
        store,
        PRICE_FEED,
        build.writes(*(write(n, 0, 1, n, 10) for n in range(300))),
        True,
    )
    corrections = build.writes(
        *(write(300 + n, 1, 1, n, 11) for n in range(0, 300, 25))
    )
    assert (
        300
        <= count_shuffled_rows(
            spark, lambda: merge_writes(store, PRICE_FEED, corrections, True)
        )
        < 600
    )
    assert rows(store.prices.read(), "count(*)", "count_if(close_price = 11)") == [
        (300, 12)
    ]


def test_stale_writes_in_mixed_batch_are_ignored_and_trigger_no_partition_rewrite(
    store,
):
    store.stocks.replace(build.stocks(build.stock(1, "ACME")))
    merge_writes(
        store,
        PRICE_FEED,
        build.writes(*(write(n, 5, 1, n, 10) for n in (0, 1, 40, 70, 100))),
        True,
    )
    write_time_by_day = {0: 9, 1: 1, 40: 1, 71: None, 100: 5}
    batch = build.writes(
        *(write(200 + n, at, 1, n, 11) for n, at in write_time_by_day.items())
    )
    results = merge_writes(store, PRICE_FEED, batch, True)
    assert rows(results, "price_date", "merge_result") == [
        (day(0), "updated"),
        (day(1), "untouched"),
        (day(40), "untouched"),
        (day(71), "inserted"),
        (day(100), "updated"),
    ]
    closes = [
        close for _, close in rows(store.prices.read(), "price_date", "close_price")
    ]
    assert closes == [11, 10, 10, 10, 11, 11]
    published = store.prices.folder.names(store.prices.version())
    assert {name[5:12] for name in published if name.startswith("part=")} == {
        "2023-01",
        "2023-03",
        "2023-04",
    }


def test_later_batch_scans_stored_rows_once_and_skips_superseded_export(
    spark, tmp_path
):
    store = make_store_from_export(spark, tmp_path, build.history(1, [10] * 400))
    merge(store, *(write(n, 0, 1, n, 11) for n in range(100, 400, 25)))
    second_batch = [write(400 + n, 1, 1, n, 12) for n in range(1, 400, 25)]
    assert 300 < count_rows_read(spark, lambda: merge(store, *second_batch)) < 500
    assert rows(store.prices.read().groupBy("close_price").count()) == [
        (10, 372),
        (11, 12),
        (12, 16),
    ]


def test_small_first_batch_copies_only_affected_partition_from_export(spark, tmp_path):
    store = make_store_from_export(spark, tmp_path, build.history(1, [10] * 90))
    merge(store, write(1, 0, 1, 40, 11))
    assert (
        spark.read.parquet(
            f"{store.prices.folder.path}/{store.prices.version()}"
        ).count()
        == 28
    )
    assert rows(store.prices.read(), "count(*)", "sum(close_price)") == [(90, 901)]


def test_merge_over_export_handles_null_keys_duplicates_and_empty_batches(
    spark, tmp_path
):
    edge_cases = [
        build.price(None, 40),
        build.price(1, 0) | {"price_date": None},
        *[build.price(1, 70)] * 2,
    ]
    store = make_store_from_export(
        spark, tmp_path, build.history(1, [10] * 9) + edge_cases
    )
    merge(store)
    assert not store.prices.publications()
    merge(store, *[write(1, None, 1, 0, 11)] * 2, write(2, 0, None, 1, 11))
    assert rows(store.prices.read(), "stock_id", "price_date", "close_price") == [
        (None, day(40), 10),
        (1, day(0), 11),
        *((1, day(n), 10) for n in (*range(1, 9), 70, 70)),
    ]


def test_stale_write_publishes_nothing_regardless_of_which_job_last_wrote_partition(
    spark, tmp_path
):
    store = make_store_from_export(spark, tmp_path, build.history(1, [10] * 3))
    merge(store, write(1, 5, 1, 0, 11))
    merge(store, write(2, 1, 1, 1, 12))
    merge(store, write(3, 3, 1, 0, 99))
    assert len(store.prices.publications()) == 2
    merge_writes(store, PRICE_FEED, build.writes(write(4, 9, 1, 2, 13)))
    merge(store, write(5, 7, 1, 2, 99))
    assert len(store.prices.publications()) == 3
    assert rows(store.prices.read(), "close_price") == [(11,), (12,), (13,)]


def test_batch_with_unknown_stock_is_scanned_at_most_three_times(
    spark, store, tmp_path
):
    store.stocks.replace(build.stocks(build.stock(1, "ACME")))
    merge(store, write(-1, 0, 99, 0))
    writes = build.writes(*(write(n, 1, 1 if n else 99, n % 5) for n in range(1000)))
    writes.coalesce(1).write.parquet(str(tmp_path / "batch"))
    batch = spark.read.parquet(str(tmp_path / "batch"))
    with settings(spark, hot_key_settings(999)):
        assert (
            1000
            < count_rows_read(
                spark, lambda: merge_writes(store, PRICE_FEED, batch, True)
            )
            < 3100
        )


def test_unknown_stock_writes_are_dead_lettered_once_with_duplicates_null_ids_and_hot_keys(
    spark, store
):
    store.stocks.replace(build.stocks(build.stock(1, "ACME")))
    writes = [
        write(n, None, stock_id, 20 * n)
        for n, stock_id in enumerate([98, 1, None, 99, 99, 99, 99])
    ] * 2
    with settings(spark, hot_key_settings(4)):
        for batch in (writes[:4], writes):
            merge(store, *batch)
    dead_letters = store.log(
        f"unknown_stock_writes/{PRICE_FEED}", PRICE_WRITES_SCHEMA, ["write_id"]
    ).read()
    assert rows(dead_letters, "write_id", "stock_id") == [
        (0, 98),
        (3, 99),
        (4, 99),
        (5, 99),
        (6, 99),
    ]
    assert rows(store.prices.read(), "source_id") == [(1,)]
