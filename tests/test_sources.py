import io
import os
import time
import urllib.error
import urllib.request
from pathlib import Path

import pytest

from quotelake.plans import raw_log, sync
from quotelake.schemas import PRICE_FEED, STATEMENT_FEED
from quotelake.sources.landing import write_landing
from quotelake.sources.scratch import Scratch, shared_root
from quotelake.sources.store import Store
from quotelake.sources.tables import Table
from quotelake.sources.vendor import (
    HttpConnection,
    call_vendor,
    seconds_until_next_slot,
)
from tests import builders as build
from tests.awkward_export import write_export
from tests.support import rows

SCHEMA = "id bigint, value string"


@pytest.fixture
def values(spark):
    def make_df(**values_by_id):
        return build.make_dataframe(
            SCHEMA,
            [
                {"id": int(key[1:]), "value": value}
                for key, value in values_by_id.items()
            ],
        )

    return make_df


@pytest.fixture
def table(spark, tmp_path, values):
    """Return a table partitioned into ranges of ten ids and seeded from a three-row export."""
    values(_1="a", _11="b", _21="c").write.parquet(str(tmp_path / "origin"))
    export_path = str(tmp_path / "origin")
    return Table(
        spark,
        str(tmp_path / "table"),
        SCHEMA,
        ["id"],
        partition="id DIV 10",
        export=export_path,
    )


def test_table_without_writes_is_empty(store):
    assert not store.prices.exists()
    assert store.prices.read().count() == 0
    assert store.prices.read().columns == store.prices.columns


def test_replace_partitions_overwrites_only_specified_partitions(table, values):
    table.replace_partitions(values(_12="d"), ["1", "2"])
    table.replace_partitions(values(_13="e", _31="f"), ["1", "3"])
    assert rows(table.read()) == [(1, "a"), (13, "e"), (31, "f")]
    assert rows(table.read(only=["0", "3"])) == [(1, "a"), (31, "f")]
    assert rows(table.read(only=[])) == table.unused_folders() == []


def test_reader_keeps_its_snapshot_when_table_is_replaced(table, values):
    table.replace_partitions(values(_1="a", _2="d"), ["0"])
    snapshot_df = table.read()
    table.replace(table.read().filter("id > 20"))
    assert rows(snapshot_df, "id") == [(1,), (2,), (11,), (21,)]
    assert rows(table.read()) == [(21, "c")]
    assert [Path(path).name for path in table.unused_folders()] == ["000001-partitions"]


def test_tracks_partitions_changed_since_derived_table_was_built(store, table, values):
    derived = store.table("derived", SCHEMA)
    assert table.changed_since(derived) is None
    for partition in ("1", "2"):
        derived.replace(values(), built_from=table.version())
        assert table.changed_since(derived) == set()
        table.replace_partitions(values(), [partition])
        assert table.changed_since(derived) == {partition}
    table.replace(values())
    assert table.changed_since(derived) is None


def test_retrying_interrupted_append_is_idempotent(spark, store):
    log = store.log("log", SCHEMA, ["id"])
    with pytest.raises(Exception, match="stopped"):
        log.append_new(
            spark.range(0, 40, 1, 40).selectExpr(
                "id", "if(id = 39, raise_error('stopped'), 'a') AS value"
            )
        )
    for _ in range(2):
        log.append_new(spark.range(40).selectExpr("id", "'a' AS value"))
    assert rows(log.read(), "id") == [(n,) for n in range(40)]


def test_recent_responses_are_read_only_from_latest_days(store):
    minutes = [None, -9 * 1440, -1, 0, 1439]
    store.raw_log.append_new(
        build.raw_log(
            *(build.log_row(n, "A", at=minute) for n, minute in enumerate(minutes))
        )
    )
    assert [rows(store.raw_log.recent(count), "min(id)") for count in (2, 3, 5)] == [
        [(3,)],
        [(2,)],
        [(0,)],
    ]


def test_failed_write_leaves_table_unchanged(table, values):
    failing_df = values(_1="x", _11="y").selectExpr(
        "id", "if(id = 11, raise_error('stopped'), value) AS value"
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace_partitions(failing_df.repartition(2), ["0", "1"])
    assert rows(table.read(), "value") == [("a",), ("b",), ("c",)]
    table.replace_partitions(values(_1="x"), ["0"])
    assert rows(table.read(), "value") == [("b",), ("c",), ("x",)]


def test_store_persists_its_export_location(spark, tmp_path):
    export = write_export(tmp_path, {"dim_stocks": [build.stock(1, "ACME")]})
    location = str(tmp_path / "my store")
    Store.from_export(spark, export, location)
    assert rows(Store(spark, location).stocks.read(), "ticker") == [("ACME",)]
    with pytest.raises(FileExistsError):
        Store.from_export(spark, export, location)


def test_scratch_uses_shared_root_and_cleans_up_only_its_own_directory(spark):
    other_scratch = Scratch(spark, "other")
    with Scratch(spark, "test") as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert scratch.path.startswith(shared_root(spark))
    assert other_scratch.has("") and not scratch.has("")


def test_landing_files_preserve_response_bodies_exactly(store, tmp_path):
    tickers = [
        "0700",
        "a/b",
        " pad ",
        "åb",
        "a+b%20,c=",
        "",
        "_x",
        "..",
        "[*]",
        "é" * 150,
    ]
    responses = [
        build.response(i - 2, t, f'{{\r\n "n": "{t}😀"\n}}')
        for i, t in enumerate(tickers)
    ]
    skipped = [
        build.response(90, "A", ""),
        build.response(91, "A", None),
        build.response(92, "A", "{}", 0, 503),
    ]
    landing_dir = tmp_path / "landing +1"
    assert write_landing(
        build.responses(*responses, responses[0], *skipped), str(landing_dir)
    ) == len(responses)
    assert sorted(
        path.read_bytes().decode() for path in landing_dir.rglob("*") if path.is_file()
    ) == sorted(row["response_body"] for row in responses)
    raw_log.land_files(store, str(landing_dir), files_per_batch=6)
    assert rows(
        store.raw_log.read(), "id", "api_called", "ticker", "response_json"
    ) == [
        (row["response_id"], PRICE_FEED, row["ticker"].upper(), row["response_body"])
        for row in responses
    ]


def test_unreadable_files_are_flagged_and_skipped(store, tmp_path):
    landing_dir = tmp_path / "landing"
    bodies = ["{}", '{"Note": null}', "<html>"]
    write_landing(
        build.responses(*(build.response(i, "a", b) for i, b in enumerate(bodies))),
        str(landing_dir),
    )
    (landing_dir / "stray.json").write_text("{}")
    for _ in range(2):
        file_statuses = raw_log.land_files(store, str(landing_dir))
    assert rows(file_statuses, "response_id", "status") == [
        (None, "UNREADABLE"),
        (0, "SUCCESS"),
        (1, "ERROR"),
        (2, "UNREADABLE"),
    ]
    assert rows(store.raw_log.read(), "id", "response_json") == list(
        enumerate(bodies[:2])
    )


def test_incremental_landing_reads_only_new_files_regardless_of_mtime(store, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    first_file, second_file = (landing_dir / f"{n},{PRICE_FEED},A.json" for n in (1, 2))
    first_file.write_text("cut off {")
    raw_log.land_files(store, str(landing_dir))
    for file in (first_file, second_file):
        file.write_text("{}")
    os.utime(second_file, (86_400, 86_400))
    file_statuses = raw_log.land_files(store, str(landing_dir))
    assert rows(file_statuses, "response_id", "status") == [
        (1, "UNREADABLE"),
        (2, "SUCCESS"),
    ]


def test_interrupted_fetch_resumes_only_pending_requests(store, tmp_path):
    call_log = tmp_path / "calls.txt"
    outage_marker = tmp_path / "outage"

    def fake_connection(feed, symbol):
        if symbol == "D" and outage_marker.exists():
            raise KeyboardInterrupt
        with call_log.open("a") as file:
            file.write(symbol)
        return 200, "{}"

    def fetch():
        stocks = build.stocks(*map(build.stock, range(4), "ABCD"))
        return rows(
            sync.fetch(
                store, fake_connection, stocks, [PRICE_FEED], 0, 1, calls_per_chunk=3
            ),
            "ticker",
        )

    outage_marker.touch()
    with pytest.raises(Exception, match="KeyboardInterrupt"):
        fetch()
    outage_marker.unlink()
    for run_count in (1, 2):
        assert fetch() == list(zip("ABCD"))
        assert sorted(call_log.read_text()) == sorted("ABCD" * run_count)


def test_fetch_isolates_failures_and_materializes_responses(store, tmp_path):
    call_log = tmp_path / "calls.txt"

    def fake_connection(feed, symbol):
        with call_log.open("a") as file:
            file.write(f"{symbol}\n")
        if symbol == "BOOM":
            raise TimeoutError("too slow")
        return {"OK": (200, "{}"), "DOWN": (503, "<html>")}.get(symbol)

    tickers = ["ok", "DOWN", "BOOM", "MUTE"]
    store.stocks.replace(
        build.stocks(*map(build.stock, range(4), tickers), build.stock(9, "OFF", None))
    )
    responses = sync.fetch(store, fake_connection, pause_seconds=0)
    for feed in (PRICE_FEED, STATEMENT_FEED):
        feed_responses = responses.filter(f"api_called = '{feed}'")
        assert rows(
            feed_responses,
            "ticker",
            "http_status",
            "failed",
            "response_body",
            "error_text IS NULL",
        ) == [
            ("BOOM", None, True, None, False),
            ("DOWN", 503, True, None, False),
            ("MUTE", None, True, None, False),
            ("ok", 200, False, "{}", True),
        ]
    assert len(set(rows(sync.as_responses(responses), "response_id"))) == 8
    assert len(call_log.read_text().split()) == 8


def test_vendor_calls_are_rate_limited_across_tasks(spark):
    requests = spark.range(8).selectExpr(
        "CAST(id AS STRING) AS ticker", "'FEED' AS api_called"
    )
    responses = call_vendor(
        requests, lambda feed, symbol: (200, repr(time.time())), 0.25, lanes=3
    )
    start_times = [
        timestamp for (timestamp,) in rows(responses, "CAST(response_body AS DOUBLE)")
    ]
    assert len({timestamp // 0.25 for timestamp in start_times}) == 8


def test_rate_limit_slots_are_assigned_round_robin():
    assert [
        100 + seconds_until_next_slot(100, worker_id, 3, 15) for worker_id in range(3)
    ] == [135, 105, 120]
    assert seconds_until_next_slot(105, 1, 3, 15) == 45
    assert seconds_until_next_slot(100, 1, 3, 0) == 0


@pytest.mark.parametrize("url", ["no-scheme", "https://vendor.invalid/a b"])
def test_invalid_url_error_does_not_leak_api_key(url):
    # The API key is a dummy value.
    with pytest.raises(ValueError) as exc_info:
        HttpConnection(url, "made-up-key")(PRICE_FEED, "ACME")
    assert "made-up-key" not in str(exc_info.value)


def test_http_connection_sends_feed_and_symbol_as_query_params(monkeypatch):
    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(url, timeout):
        if "DOWN" in url:
            raise urllib.error.HTTPError(url, 503, "unavailable", None, None)
        return FakeResponse(url.encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # The URL and API key are dummy values.
    connection = HttpConnection("https://vendor.invalid/query", "made-up-key")
    expected_url = "https://vendor.invalid/query?function=BALANCE_SHEET&symbol=A%26B&apikey=made-up-key"
    assert connection(STATEMENT_FEED, "A&B") == (200, expected_url)
    assert connection(STATEMENT_FEED, "DOWN") == (503, None)
    assert "made-up-key" not in repr(connection)
