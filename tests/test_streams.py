"""Micro-batch tests for the streaming jobs. Every batch is replayed to simulate crash recovery."""

import json
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq

from quotelake import schemas
from quotelake.plans import gold, watchlist
from quotelake.sources import scratch
from quotelake.streaming import boards, calls, ingest, prices, waits
from quotelake.streaming.runner import StreamJob, backfill
from tests import builders as build
from tests.builders import (
    RUN_AT,
    day,
    entry,
    log_row,
    timestamp_at_minute,
    price_body,
    write,
)
from tests.support import hot_key_settings, rows, settings


class MicroBatchDriver:
    """Feeds a streaming job one micro-batch at a time, restarting the job for each batch."""

    def __init__(self, store, job, *input_schemas: str):
        self.store = store
        self.job = job
        self.schemas = input_schemas
        self.inboxes = [
            Path(store.location).with_name(f"inbox{n}")
            for n in range(len(input_schemas))
        ]
        self.batches = 0

    def send(self, *records_per_input: list[dict]) -> None:
        streams = []
        for input_dir, schema, records in zip(
            self.inboxes, self.schemas, records_per_input
        ):
            input_dir.mkdir(exist_ok=True)
            pq.write_table(
                build.make_arrow_table(schema, records),
                input_dir / f"{self.batches}.parquet",
            )
            streams.append(
                self.store.spark.readStream.schema(schema).parquet(str(input_dir))
            )
        self.job(self.store, *streams).catch_up()
        # Delete the checkpoint's commit file to simulate a crash just after the batch was written.
        [commits_dir] = Path(self.store.location).glob("_progress/*/commits")
        for name in (str(self.batches), f".{self.batches}.crc"):
            (commits_dir / name).unlink()
        self.job(self.store, *streams).catch_up()
        assert (commits_dir / str(self.batches)).exists()
        self.batches += 1


def test_backfill_delivers_every_row_once_in_id_order(spark, store):
    batches = []

    def job(reopened_store, stream):
        assert reopened_store is not store
        return StreamJob(
            reopened_store,
            "test",
            stream,
            lambda batch_df, _: batches.append(rows(batch_df)),
        )

    backfill(job, store, spark.range(2**60, 2**60 + 90_000, 1000).repartition(4))
    assert len(batches) == 3 and all(batches)
    assert sum(batches, []) == [
        (value,) for value in range(2**60, 2**60 + 90_000, 1000)
    ]


def test_late_older_response_fills_gaps_without_overwriting_newer_prices(new_store):
    store = new_store(
        dim_stocks=[build.stock(1, "ACME", False)],
        fact_daily_prices=[build.price(1, 368, 99)],
    )
    driver = MicroBatchDriver(store, ingest.ingest_stream, schemas.RAW_LOG_SCHEMA)
    driver.send(
        [
            log_row(
                1,
                "acme",
                price_body({"2024-01-02": entry("5"), "2024-01-03": None}),
                at=9,
            )
        ]
    )
    assert rows(gold.read_published_prices(store), "close_price") == [(99,)]
    late_entries = {f"2024-01-0{n}": entry("4") for n in (2, 3, 4)}
    driver.send([log_row(2, "ACME", price_body(late_entries), at=None)])
    assert rows(store.prices.read(), "day(price_date)", "close_price") == [
        (2, 5),
        (3, 4),
        (4, 4),
    ]
    assert rows(gold.read_published_prices(store), "close_price") == [(4,)]
    assert rows(store.quarantine(schemas.PRICE_FEED).read(), "entry_key") == [
        ("2024-01-03",)
    ]
    assert rows(store.stocks.read(), "id", "should_fetch") == [(1, True)]


def test_dashboard_reflects_price_corrections_and_applies_untrack_without_new_writes(
    new_store,
):
    store = new_store()

    def get_peak_dates():
        peaks_df = boards.dashboard_table(store).read().filter("section = 'max_days'")
        return [
            json.loads(row_json)["price_date"]
            for (row_json,) in rows(peaks_df, "row_json")
        ]

    store.stocks.replace(build.stocks(build.stock(1, "ACME")))
    driver = MicroBatchDriver(
        store, boards.dashboard_stream, schemas.PRICE_WRITES_SCHEMA
    )
    driver.send([write(1, 0, 1, 0, 20), write(2, 0, 1, 400, 50)])
    assert get_peak_dates() == [str(day(400))]
    driver.send([write(3, 1, 1, 400, 20), write(4, -1, 1, 0, 1)])
    assert get_peak_dates() == [str(day(0))]
    watchlist.untrack(store, "acme")
    boards.refresh_dashboard(store)
    assert boards.dashboard_table(store).read().isEmpty()


def test_single_stock_batch_prunes_history_of_other_buckets_after_restart(new_store):
    stock_ids = range(1, 21)
    store = new_store(dim_stocks=[build.stock(n, f"S{n:02}") for n in stock_ids])
    price_rows = [
        bar for n in stock_ids for bar in build.history(n, [20, 30, *[10] * 68])
    ]
    store.prices.replace(
        build.prices(*price_rows).selectExpr(
            "*", "now() - INTERVAL 99 YEARS AS extracted_at", "0L AS source_id"
        )
    )
    gold.refresh(store)
    boards.refresh_dashboard(store)
    [bucket] = store.prices.buckets_of(
        store.prices.partitions_of(build.prices(build.price(1, 0)))
    )
    # Corrupt these files so any read of them fails. Skip March, which holds the latest prices overall.
    corrupted_files = list(
        Path(store.prices.folder.path).glob(
            f"*/part=2023-0[12]-01_[!{bucket}]/*.parquet"
        )
    )
    for file in corrupted_files:
        file.write_bytes(b"spoiled for the test")
    assert len(corrupted_files) == 2

    def run_batch(job, batch_df) -> None:
        backfill(job, store, batch_df, deliveries=1)

    run_batch(boards.dashboard_stream, build.writes(write(1, 0, 1, 1, 5)))
    peaks_df = (
        boards.dashboard_table(store)
        .read()
        .filter("section = 'max_days' AND ticker <= 'S02'")
    )
    assert rows(peaks_df, "ticker", "high_price") == [("S01", 20), ("S02", 30)]
    for log_id, job in enumerate((ingest.ingest_stream, boards.layer_status_stream), 1):
        run_batch(
            job,
            build.raw_log(
                log_row(log_id, "S01", price_body({"2023-03-20": entry(str(log_id))}))
            ),
        )
        assert (
            rows(gold.read_published_prices(store), "close_price")
            == [(log_id,)] + [(10,)] * 19
        )
    latest_silver_df = (
        boards.layer_status_table(store).read().filter("section = 'silver_data'")
    )
    assert rows(latest_silver_df, "row_rank", "ticker") == list(
        enumerate(["S01", "S01", "S02", "S03", "S04", "S05"], 1)
    )


def test_batch_cleans_up_scratch_directories(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "shared_root", lambda spark: str(tmp_path / "shared"))
    store.stocks.replace(build.stocks(build.stock(1, "ACME")))
    with settings(spark, hot_key_settings(2)):
        backfill(
            boards.dashboard_stream,
            store,
            build.writes(*(write(n, 0, 1, n) for n in range(9))),
            deliveries=2,
        )
    assert store.prices.read().count() == 9
    assert not list((tmp_path / "shared").iterdir())


def test_stocks_are_pending_sync_again_after_date_rollover(new_store):
    store = new_store()

    def get_sections():
        return [
            section
            for (section,) in rows(boards.layer_status_table(store).read(), "section")
        ]

    store.stocks.replace(
        build.stocks(build.stock(1, "ACME", last_price_sync_at=RUN_AT))
    )
    driver = MicroBatchDriver(
        store,
        partial(boards.layer_status_stream, run_at=RUN_AT),
        schemas.RAW_LOG_SCHEMA,
    )
    driver.send([log_row(1, "ACME", price_body({"2024-01-02": entry()}))])
    assert get_sections() == ["bronze_data", "gold_data", "silver_data"]
    driver.send([log_row(n, "ACME", feed=schemas.STATEMENT_FEED) for n in (2, 3, 4)])
    boards.refresh_layer_status(store, timestamp_at_minute(2 * 1440))
    assert get_sections() == ["gold_data", "pending_syncs", "silver_data"]


def test_only_changed_latest_prices_are_emitted(new_store):
    store = new_store()
    driver = MicroBatchDriver(
        store, prices.latest_price_stream, schemas.PRICE_WRITES_SCHEMA
    )
    driver.send([write(n, 5, n, 10) for n in (1, 2, 3, 4)])
    driver.send(
        [
            write(1, 5, 1, 10),
            write(6, 9, 2, 9),
            write(7, None, 3, 10),
            write(8, 5, 4, 10),
        ]
    )
    changes_df = prices.latest_price_changes(store).read()
    assert rows(changes_df, "batch_id", "write_id") == [
        (0, 1),
        (0, 2),
        (0, 3),
        (0, 4),
        (1, 8),
    ]
    assert rows(prices.current_latest_prices(store), "write_id") == [
        (1,),
        (2,),
        (3,),
        (8,),
    ]


def test_alerts_are_raised_changed_and_withdrawn(new_store):
    store = new_store(dim_stocks=[build.stock(1, "ACME"), build.stock(2, "OFF", None)])
    driver = MicroBatchDriver(store, prices.alert_stream, schemas.PRICE_WRITES_SCHEMA)
    driver.send(
        [
            write(1, 0, 1, 0, 100),
            write(2, 0, 1, 2, 105),
            write(3, 0, 2, 0, 1),
            write(4, 0, 2, 1, 9),
        ]
    )
    driver.send([write(5, 0, 1, 1, 90)])
    driver.send([write(6, 1, 1, 1, 102), write(7, None, 1, 2, 500)])
    assert rows(
        prices.alert_changes(store).read(),
        "batch_id",
        "price_date",
        "action",
        "direction",
    ) == [
        (0, day(2), "raised", "UP"),
        (1, day(1), "raised", "DOWN"),
        (1, day(2), "changed", "UP"),
        (2, day(1), "withdrawn", "DOWN"),
        (2, day(2), "withdrawn", "UP"),
    ]


def test_alerts_scan_old_partitions_only_for_stocks_without_a_recent_close(new_store):
    store = new_store(dim_stocks=[build.stock(1, "ACME"), build.stock(2, "IDLE")])
    driver = MicroBatchDriver(store, prices.alert_stream, schemas.PRICE_WRITES_SCHEMA)
    active_writes = [write(n + 1, 0, 1, n, 100) for n in (0, 40, 70, 100)]
    idle_writes = [write(n + 2, 0, 2, n, 0 if n else 100) for n in (0, 40, 70, 100)]
    driver.send(active_writes + idle_writes)
    driver.send([write(200, 0, 2, 101, 50)])
    # Corrupt the January and February partitions so any later read of them fails.
    corrupted_files = list(
        Path(store.location).glob("alert_closes/*/part=2023-0[12]-01_*/*.parquet")
    )
    for file in corrupted_files:
        file.write_bytes(b"spoiled for the test")
    driver.send([write(201, 0, 1, 101, 200), write(202, 0, 2, 102, 50)])
    assert corrupted_files
    assert rows(
        prices.alert_changes(store).read(),
        "batch_id",
        "ticker",
        "previous_date",
        "direction",
    ) == [
        (1, "IDLE", day(0), "DOWN"),
        (2, "ACME", day(100), "UP"),
    ]


def test_late_error_is_counted_in_its_event_time_windows(new_store):
    store = new_store()
    driver = MicroBatchDriver(store, calls.error_rate_stream, schemas.RAW_LOG_SCHEMA)
    driver.send(
        [
            log_row(1, "A", status="ERROR"),
            log_row(2, "A", status="ERROR"),
            log_row(3, "A", at=99_000),
        ]
    )
    driver.send(
        [
            log_row(4, "A", at=45, status="ERROR"),
            log_row(5, "A", at=None, status="ERROR"),
        ]
    )
    windows_df = calls.error_rate_table(store).read()
    assert rows(windows_df.filter("alert"), "window_start", "calls") == [
        (timestamp_at_minute(0), 3)
    ]
    assert rows(windows_df, "sum(calls)") == [(16,)]


def test_late_call_merges_two_sessions_across_a_month_boundary(new_store):
    store = new_store()
    february_start = 2 * 1440
    driver = MicroBatchDriver(store, calls.session_stream, schemas.RAW_LOG_SCHEMA)
    driver.send(
        [
            log_row(1, "A", at=february_start - 31),
            log_row(2, "A", at=february_start + 29, status="ERROR"),
        ]
    )
    assert calls.session_table(store).read().count() == 2
    driver.send(
        [
            log_row(3, "A", at=february_start - 1),
            log_row(4, "A", at=february_start + 59.001),
        ]
    )
    assert rows(
        calls.session_table(store).read(), "started_at", "calls", "last_status"
    ) == [
        (timestamp_at_minute(february_start - 31), 3, "ERROR"),
        (timestamp_at_minute(february_start + 59.001), 1, "SUCCESS"),
    ]


def test_request_matches_earliest_response_regardless_of_arrival_order(new_store):
    store = new_store()

    def get_wait_times():
        return rows(
            waits.wait_table(store).read(), "request_id", "response_id", "wait_seconds"
        )

    driver = MicroBatchDriver(
        store, waits.wait_stream, schemas.REQUESTS_SCHEMA, schemas.RESPONSES_SCHEMA
    )
    driver.send(
        [build.request(1, "track", "a", "A")], [build.response(1, "B", "{}", at=1440)]
    )
    assert get_wait_times() == [(1, None, None)]
    driver.send(
        [build.request(2, "track", "b", "B")], [build.response(2, "A", "{}", at=1440)]
    )
    assert get_wait_times() == [(1, 2, 86_400), (2, 1, 86_400)]
    driver.send(
        [],
        [
            build.response(3, "A", "{}", at=0.51),
            build.response(4, "B", '{"Note": 1}', at=1),
        ],
    )
    assert get_wait_times() == [(1, 3, 30), (2, 1, 86_400)]
