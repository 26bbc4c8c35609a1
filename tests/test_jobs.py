"""Tests for batch job output and recovery when a job is rerun after a crash."""

import itertools
import json
import threading
from datetime import date
from functools import cached_property
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from quotelake import schemas
from quotelake.operators.execution import run_concurrently
from quotelake.plans import gold, load, queries, raw_log, sql, sync, watchlist
from quotelake.plans.upsert import merge_writes, with_merge_results
from quotelake.schemas import FEEDS, PRICE_FEED, STATEMENT_FEED
from quotelake.serving.views import with_stock
from quotelake.sources.store import Store
from tests import builders as build
from tests.builders import RUN_AT, entry, price_body, report, response, statement_body
from tests.support import assert_matches_sql, rows

YEAR_END = date(2023, 12, 31)
MIXED_VALIDITY_BODY = price_body({"2024-01-02": entry("7"), "2024-01-03": entry("0")})
RESPONSES = [
    response(1, "ON", MIXED_VALIDITY_BODY),
    response(10, "on", MIXED_VALIDITY_BODY),
    response(10, "on", MIXED_VALIDITY_BODY),
    response(11, "off", MIXED_VALIDITY_BODY),
    response(12, "new", MIXED_VALIDITY_BODY),
    response(13, "limited", '{"Note": "Slow down."}'),
    response(14, "hollow", price_body({})),
    response(15, "down", MIXED_VALIDITY_BODY, http_status=503),
    response(
        16, "on", statement_body([report(treasuryStock="8"), report(currency="None")])
    ),
]
TABLES = {
    "dim_stocks": [
        build.stock(1, "ON"),
        build.stock(2, "OFF", False),
        *map(build.stock, (3, 4, 5, 6), ("LIMITED", "HOLLOW", "DOWN", "SILENT")),
    ],
    "fact_daily_prices": [build.price(1, 0), build.price(1, 366), build.price(2, -400)],
    "fact_balance_sheets": [build.statement(1, YEAR_END, "Annual", goodwill=5)],
    "bronze_api_responses": [
        build.log_row(1, "ON", MIXED_VALIDITY_BODY, at=-90_000),
        build.log_row(2, "OFF", MIXED_VALIDITY_BODY, at=None),
        build.log_row(3, "GONE", MIXED_VALIDITY_BODY),
        build.log_row(4, "ON", statement_body([report(treasuryStock="3")])),
    ],
}


def responses() -> DataFrame:
    return build.responses(*RESPONSES)


def read_closes(store: Store) -> list[tuple]:
    return rows(
        with_stock(store.prices.read(), store.stocks.read()),
        "ticker",
        "year(price_date)",
        "close_price",
    )


def read_unknown_stock_writes(store: Store) -> DataFrame:
    return store.log(
        f"unknown_stock_writes/{PRICE_FEED}", schemas.PRICE_WRITES_SCHEMA, ["write_id"]
    ).read()


def test_ingest_logs_responses_quarantines_rejects_creates_stocks_and_merges_prices(
    new_store,
):
    store = new_store(**TABLES)
    outcomes = load.ingest(store, responses(), [PRICE_FEED], run_at=RUN_AT)
    assert rows(outcomes, "response_id", "outcome", "loaded_rows", "skipped_rows") == [
        *((response_id, "LOADED", 1, 1) for response_id in (1, 10, 11, 12)),
        (13, "API_ERROR", 0, 0),
        (14, "NO_VALID_ROWS", 0, 0),
        (15, "CALL_FAILED", 0, 0),
    ]
    assert rows(store.raw_log.read().filter("id > 4"), "id", "status") == [
        *((log_id, "SUCCESS") for log_id in (10, 11, 12)),
        (13, "ERROR"),
        (14, "SUCCESS"),
    ]
    assert rows(store.quarantine(PRICE_FEED).read(), "response_id") == [
        (1,),
        (10,),
        (11,),
        (12,),
    ]
    assert rows(
        store.stocks.read().filter("id IN (2, 7)"),
        "company_name",
        "should_fetch",
        "created_at",
    ) == [
        ("NEW Inc", True, RUN_AT),
        ("OFF Holdings", True, None),
    ]
    assert read_closes(store) == [
        ("NEW", 2024, 7),
        ("OFF", 2021, 10),
        ("OFF", 2024, 7),
        ("ON", 2023, 10),
        ("ON", 2024, 7),
    ]
    assert store.stocks.read().filter("last_price_sync_at IS NOT NULL").isEmpty()
    assert not store.gold_prices.exists()
    assert {
        path.name[:12] for path in Path(store.prices.folder.path).glob("*/part=*")
    } == {"part=2024-01"}


def test_single_ticker_ingest_overwrites_values_with_nulls(new_store):
    store = new_store(**TABLES)
    load.ingest(store, responses(), ticker="On")
    assert rows(store.raw_log.read().filter("id > 4"), "id") == [(10,), (16,)]
    assert rows(store.statements.read(), "total_assets", "goodwill") == [(100, None)]


def test_replay_rebuilds_facts_and_preserves_fetch_flags(new_store):
    store = new_store(**TABLES)
    load.replay(store, [PRICE_FEED])
    assert read_closes(store) == [("GONE", 2024, 7), ("OFF", 2024, 7), ("ON", 2024, 7)]
    assert rows(
        store.stocks.read().filter("id IN (2, 7)"), "ticker", "should_fetch"
    ) == [
        ("GONE", True),
        ("OFF", False),
    ]
    assert rows(store.quarantine(PRICE_FEED).read(), "response_id") == [
        (1,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize(
    ("retry", "stamped"), [(False, ["LIMITED", "ON"]), (True, ["ON"])]
)
def test_nightly_sync_updates_timestamps_of_completed_stocks_last(
    new_store, retry, stamped
):
    store = new_store(**TABLES)
    steps = []
    outcomes = sync.sync_due(
        store,
        responses(),
        PRICE_FEED,
        RUN_AT,
        retry_api_errors=retry,
        on_step=steps.append,
    )
    assert dict(rows(outcomes)) == {
        "ON": "LOADED",
        "OFF": "NOT_DUE",
        "LIMITED": "API_ERROR",
        "HOLLOW": "NO_VALID_ROWS",
        "DOWN": "CALL_FAILED",
        "SILENT": "NO_RESPONSE",
    }
    assert steps == ["facts", "gold", "stamps"]
    synced = store.stocks.read().filter("last_price_sync_at IS NOT NULL")
    assert rows(synced, "ticker", "last_price_sync_at") == [
        (ticker, RUN_AT) for ticker in stamped
    ]
    assert rows(gold.read_published_prices(store), "ticker", "close_price") == [
        ("OFF", 10),
        ("ON", 7),
    ]


def test_gold_is_not_refreshed_by_weekly_sync_or_when_no_stock_completes(new_store):
    store = new_store(**TABLES)
    sync.sync_due(store, responses().filter("ticker = 'down'"), PRICE_FEED, RUN_AT)
    sync.sync_due(store, responses(), STATEMENT_FEED, RUN_AT)
    assert rows(
        store.stocks.read().filter("last_balance_sheet_sync_at IS NOT NULL"), "ticker"
    ) == [("ON",)]
    assert not store.gold_prices.exists() and not store.gold_statements.exists()


def test_sync_writes_nothing_when_no_stock_is_due(new_store):
    store = new_store(**TABLES)
    store.stocks.replace(
        build.stocks(
            build.stock(1, "ON", last_price_sync_at=build.timestamp_at_minute(1440))
        )
    )
    paths_before = sorted(Path(store.location).rglob("*"))
    assert rows(sync.sync_due(store, responses(), PRICE_FEED, RUN_AT)) == [
        ("ON", "NOT_DUE")
    ]
    assert sorted(Path(store.location).rglob("*")) == paths_before


def test_snapshot_is_unchanged_until_next_refresh(new_store):
    store = new_store(**TABLES)
    gold.refresh(store)
    load.ingest(store, responses(), [STATEMENT_FEED])
    assert rows(gold.read_published_statements(store, "aNNUAL"), "total_assets") == [
        (None,)
    ]
    gold.refresh(store)
    assert rows(gold.read_published_statements(store), "total_assets") == [(100,)]
    assert gold.read_published_statements(store, " annual").isEmpty()


def test_incremental_refresh_matches_full_refresh(new_store):
    store = new_store(**TABLES)
    gold.refresh_prices(store)
    writes = build.writes(
        build.write(1, 0, 1, -400, 3),
        build.write(2, 0, 2, -400, 4),
        build.write(3, 0, 3, 0),
    )
    merge_writes(store, PRICE_FEED, writes)
    for _ in range(2):
        gold.refresh_prices(Store(store.spark, store.location))
        published = rows(gold.read_published_prices(store), "ticker", "close_price")
        assert published == [("LIMITED", 10), ("OFF", 4), ("ON", 10)]
    watchlist.purge(store, build.requests(build.request(1, "purge", "off")))
    gold.refresh_prices(store)
    assert rows(gold.read_published_prices(store), "ticker") == [("LIMITED",), ("ON",)]
    load.replay(store, [PRICE_FEED])
    gold.refresh_prices(store)
    assert rows(gold.read_published_prices(store), "ticker", "close_price") == [
        ("GONE", 7),
        ("OFF", 7),
        ("ON", 7),
    ]


def test_merge_rewrites_only_changed_month_and_bucket(new_store):
    stock_ids = range(1, 21)
    store = new_store(
        dim_stocks=[build.stock(n, f"S{n}") for n in stock_ids],
        fact_daily_prices=[
            bar for n in stock_ids for bar in build.history(n, [10] * 90)
        ],
    )

    def count_rows_written(write: dict, newer_only: bool = False) -> int:
        files_before = set(Path(store.prices.folder.path).rglob("*.parquet"))
        merge_writes(store, PRICE_FEED, build.writes(write), newer_only)
        new_files = (
            set(Path(store.prices.folder.path).rglob("*.parquet")) - files_before
        )
        return sum(pq.read_metadata(file).num_rows for file in new_files)

    buckets = dict(rows(store.prices.read(), "stock_id", store.prices.bucket))
    february_bucket_rows = 28 * list(buckets.values()).count(buckets[1])
    assert february_bucket_rows < 28 * len(stock_ids)
    assert count_rows_written(build.write(1, 0, 99, 40, 11)) == 0
    assert count_rows_written(build.write(2, 0, 1, 40, 10)) == 0
    assert count_rows_written(build.write(3, 5, 1, 40, 11)) == february_bucket_rows
    assert (
        count_rows_written(build.write(4, 9, 1, 40, 11), newer_only=True)
        == february_bucket_rows
    )
    assert count_rows_written(build.write(5, 7, 1, 40, 12), newer_only=True) == 0
    assert rows(store.prices.read(), "count(*)", "sum(close_price)") == [(1800, 18_001)]


def test_purged_stock_id_is_never_reused(new_store):
    store = new_store(**TABLES)
    watchlist.purge(store, build.requests(build.request(1, "purge", "silent")))
    watchlist.track(store, "next", "Next")
    watchlist.purge(store, build.requests(build.request(2, "purge", "next")))
    load.ingest(store, responses(), [PRICE_FEED], "new")
    assert rows(store.stocks.read().filter("id > 5"), "id", "ticker") == [(8, "NEW")]
    assert merge_writes(
        store,
        PRICE_FEED,
        build.writes(build.write(1, 0, 6, 0), build.write(2, 0, 7, 0)),
    ).isEmpty()
    assert rows(read_unknown_stock_writes(store), "stock_id") == [(6,), (7,)]


def test_snapshot_update_writes_only_changed_rows(new_store):
    store = new_store(**TABLES)
    gold.refresh_prices(store)
    store.prices.replace(store.prices.read().limit(0))
    writes = [
        build.write(1, 0, 1, 366, 11),
        build.write(2, 0, 2, -500),
        build.write(3, 0, 3, 5),
        build.write(4, 0, 99, 5),
    ]
    changes = gold.update_price_snapshot(store, build.writes(*writes))
    assert rows(changes, "ticker", "change_kind") == [
        ("LIMITED", "added"),
        ("ON", "corrected"),
    ]
    assert rows(gold.read_published_prices(store), "ticker", "close_price") == [
        ("LIMITED", 10),
        ("OFF", 10),
        ("ON", 11),
    ]


def test_unknown_stock_writes_are_dead_lettered_once(new_store):
    store = new_store(**TABLES)
    writes = build.writes(build.write(1, 0, 1, 0, 11), *[build.write(2, 0, 99, 0)] * 2)
    merges = (
        with_merge_results(store.prices, merge_writes(store, PRICE_FEED, writes))
        for _ in range(2)
    )
    results = [rows(merged, "merge_result") for merged in merges]
    assert results == [
        [("untouched",)] * 2 + [("updated",)],
        [("same",)] + [("untouched",)] * 2,
    ]
    assert rows(read_unknown_stock_writes(store), "write_id") == [(2,)]


def test_retracking_preserves_stock_id_and_facts(new_store):
    store = new_store(**TABLES)
    watchlist.untrack(store, "on")
    watchlist.untrack(store, "unheard")
    watchlist.track(store, "on", "Renamed")
    watchlist.apply_requests(
        store, build.requests(*[build.request(1, "track", "nameless")] * 2)
    )
    assert rows(
        store.stocks.read().filter("ticker = 'ON'"),
        "id",
        "company_name",
        "should_fetch",
    ) == [(1, "Renamed", True)]
    assert (store.stocks.read().count(), store.prices.read().count()) == (6, 3)
    assert rows(watchlist.refused_requests(store).read(), "ticker") == [("nameless",)]


def test_allocates_unique_ids_when_max_long_id_is_in_use(new_store):
    store = new_store(**TABLES)
    store.stocks.replace(
        build.stocks(build.stock(2**63 - 1, "LAST"), build.stock(0, "FIRST"))
    )
    watchlist.track(store, "a", "A")
    watchlist.track(store, "b", "B")
    assert len(set(rows(store.stocks.read(), "id"))) == 4


def test_archive_preserves_all_rows_and_is_verified_before_removing_live_rows(
    new_store,
):
    store = new_store(**TABLES)
    all_rows = rows(store.raw_log.read())
    raw_log.archive(store, build.timestamp_at_minute(-1))
    log = store.raw_log
    assert (rows(log.archived()), rows(log.live())) == (all_rows[:1], all_rows[1:])
    assert all(".zstd." in path for path in log.archived().inputFiles())

    log.archive_files.append(
        build.raw_log(build.log_row(3, "GONE", '{"damaged": true}'))
    )
    with pytest.raises(RuntimeError, match="aren't in the archive"):
        raw_log.archive(store, RUN_AT)
    assert (rows(log.live()), rows(log.read())) == (all_rows[1:], all_rows)


def test_archiving_does_not_affect_replays_new_measures_or_appends(new_store):
    def run_scenario(with_archive: bool) -> list[list[tuple]]:
        store = new_store(**TABLES)
        load.log_responses(store, responses().filter("response_id < 13"))
        if with_archive:
            live_files = set(
                Path(store.raw_log.live_files.folder.path).rglob("*.parquet")
            )
            raw_log.archive(store, RUN_AT)
            assert rows(store.raw_log.live(), "id") == [(2,)]
            assert {str(file.parent) for file in live_files} == set(
                store.raw_log.unused_folders()
            )
        load.log_responses(store, responses())
        raw_log.add_measure(store, "treasury_stock", "treasuryStock")
        backfilled = rows(store.statements.read(), "treasury_stock")
        load.replay(store, [PRICE_FEED], RUN_AT)
        return [
            backfilled,
            rows(store.raw_log.read()),
            read_closes(store),
            rows(store.quarantine(PRICE_FEED).read()),
        ]

    archived, baseline = run_concurrently(
        SparkSession.active(), lambda: run_scenario(True), lambda: run_scenario(False)
    )
    assert archived == baseline and baseline[0] == [(8,)] and len(baseline[2]) == 4


def test_added_measure_is_backfilled_from_log_and_populated_by_later_loads(new_store):
    store = new_store(**TABLES)
    raw_log.add_measure(store, "treasury_stock", "treasuryStock")
    assert rows(store.statements.read(), "goodwill", "treasury_stock") == [(5, 3)]
    load.ingest(store, responses(), [STATEMENT_FEED])
    assert rows(store.statements.read(), "goodwill", "treasury_stock") == [(None, 8)]
    statement_write = build.statement(1, YEAR_END, "Annual", write_id=1, goodwill=6)
    merge_writes(
        store,
        STATEMENT_FEED,
        build.make_dataframe(schemas.STATEMENT_WRITES_SCHEMA, [statement_write]),
    )
    assert rows(store.statements.read(), "goodwill", "treasury_stock") == [(6, 8)]
    with pytest.raises(ValueError):
        raw_log.add_measure(store, "goodwill", "treasuryStock")


def test_quarantine_contains_every_reject_with_its_raw_record(spark, export):
    quarantine = queries.quarantine_rows(spark, export)
    assert_matches_sql(
        quarantine.drop("raw_record").toArrow(), sql.QUARANTINED_RECORDS, export
    )
    assert quarantine.filter("raw_record IS NULL").isEmpty()
    for raw_date, record in rows(
        quarantine.filter("reject_reason = 'unbalanced'"), "raw_date", "raw_record"
    ):
        assert json.loads(record)["fiscalDateEnding"] == raw_date


class SimulatedCrash(Exception):
    pass


class FailingStore(Store):
    """A store that allows a given number of writes, then raises SimulatedCrash on every later write."""

    def __init__(self, store: Store, writes: int):
        super().__init__(store.spark, store.location)
        self.allowance = threading.Semaphore(writes)

    def table(self, *args, **kwargs):
        return self._failing(super().table(*args, **kwargs), "_write")

    def fact_table(self, *args):
        return self._failing(super().fact_table(*args), "_write")

    def log(self, *args, **kwargs):
        return self._failing(super().log(*args, **kwargs), "append")

    @cached_property
    def raw_log(self):
        return self._failing(Store.raw_log.func(self), "hand_over")

    def _failing(self, target, method_name: str):
        original_write = getattr(target, method_name)

        def write_if_allowed(*args):
            if not self.allowance.acquire(blocking=False):
                raise SimulatedCrash
            return original_write(*args)

        setattr(target, method_name, write_if_allowed)
        return target


def content(store: Store) -> list[list[tuple]]:
    tables = [table for table in store.core_tables() if table.exists()]
    logs = [
        store.raw_log.live(),
        store.raw_log.archived(),
        store.quarantine(PRICE_FEED).read(),
    ]
    return [
        rows(df)
        for df in (*logs, store.purged_ids.read(), *(table.read() for table in tables))
    ]


JOBS = {
    "ingest": lambda store: load.ingest(
        store, responses(), [PRICE_FEED], run_at=RUN_AT
    ),
    "replay": lambda store: load.replay(store, [PRICE_FEED], RUN_AT),
    "nightly": lambda store: sync.sync_due(store, responses(), PRICE_FEED, RUN_AT),
    "purge": lambda store: watchlist.purge(
        store, build.requests(build.request(1, "purge", "on"))
    ),
    "archive": lambda store: raw_log.archive(store, build.timestamp_at_minute(-1)),
}


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_rerun_after_crash_at_any_write_matches_clean_run(new_store, job):
    store = new_store(**TABLES)
    job(store)
    expected = content(store)

    def crash_and_rerun(writes: int) -> bool:
        attempt_store = new_store(**TABLES)
        crashed = False
        try:
            job(FailingStore(attempt_store, writes))
        except SimulatedCrash:
            crashed = True
        for feed in FEEDS:
            fact_stock_ids = set(rows(attempt_store.facts(feed).read(), "stock_id"))
            assert fact_stock_ids <= set(rows(attempt_store.stocks.read(), "id"))
        job(Store(store.spark, attempt_store.location))
        assert content(attempt_store) == expected
        return crashed

    for start in itertools.count(0, 4):
        tasks = (
            lambda writes=writes: crash_and_rerun(writes)
            for writes in range(start, start + 4)
        )
        crashed = run_concurrently(store.spark, *tasks)
        assert start or crashed[0]
        if not all(crashed):
            break
