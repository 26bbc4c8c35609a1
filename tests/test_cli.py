import shutil
from datetime import date
from pathlib import Path

import pytest

from quotelake import cli
from quotelake.sources.landing import write_landing
from quotelake.sources.store import Store
from quotelake.streaming import boards, calls, prices
from tests import builders as build
from tests.awkward_export import write_export
from tests.builders import entry, price_body, report, response, statement_body
from tests.support import rows

BODY = price_body({"2024-01-02": entry("2.675", volume="1234567")})


@pytest.fixture
def run(store, capsys):
    def run(command: str, *arguments: str) -> str:
        cli.main([command, store.location, *arguments])
        return capsys.readouterr().out.replace(" ", "")

    return run


def test_state_persists_between_commands(run, tmp_path):
    responses = [
        response(1, "acme", BODY),
        response(2, "gone", BODY),
        response(3, "acme", statement_body([report()])),
    ]
    responses_path = f"{write_export(tmp_path, {'vendor_responses': responses})}/vendor_responses.parquet"
    run("add", "acme", "Acme")
    run("add", "gone", "Gone")
    run("untrack", "Gone")
    run("sync", "--responses", responses_path)
    gold_output = run("latest-gold")
    assert (
        "|ACME|Acme|2024-01-02|$2.67|1,234,567|" in gold_output
        and "GONE" not in gold_output
    )
    assert "|ACME|Acme|2023-12-31|Annual|USD|100|" in run(
        "latest-gold", "--period", "annual"
    )
    assert (
        "|ACME|Acme|" in (tracked_output := run("tracked"))
        and "GONE" not in tracked_output
    )
    assert "|ACME|1|2024-01-02|" in run("recent", "--limit", "1")
    assert "|ACME|Annual|2023-12-31|" in run("recent", "--period", "annual")
    assert "|ACME|2024-01-02|12.0000|" in run("peaks", "--ticker", "acme")
    assert "|LOADED|1|" in run(
        "sync-due",
        "statements",
        "--responses",
        responses_path,
        "--at",
        "2024-01-31T01:00",
    )
    assert "|NOT_DUE|2|" in run(
        "sync-due",
        "statements",
        "--responses",
        responses_path,
        "--at",
        "2024-01-31T23:59",
    )


def test_maintenance_commands_work_on_store_initialized_from_export(
    run, store, tmp_path
):
    tables = {
        "dim_stocks": [build.stock(1, "ACME"), build.stock(2, "GONE")],
        "bronze_api_responses": [
            build.log_row(1, "ACME", statement_body([report(treasuryStock="8")]))
        ],
        "staged_prices": [build.write(1, 0, 1, 0), build.write(2, 0, 2, 0)],
        "watchlist_requests": [
            build.request(1, "purge", "gone"),
            build.request(2, "track", "acme", "Acme"),
        ],
    }
    export = write_export(tmp_path, tables)
    run("init", export)
    assert "|inserted|2|" in run("merge", "prices", f"{export}/staged_prices.parquet")
    run("apply-requests", f"{export}/watchlist_requests.parquet")
    run("purge", f"{export}/watchlist_requests.parquet")
    run("replay", "--feed", "statements")
    run("add-measure", "treasury_stock", "treasuryStock")
    assert "|archive|BALANCE_SHEET|2024-01|1|" in run("archive", "2024-02-01")
    assert "fact_daily_prices/000001-partitions" in run("compact")
    run("refresh")
    assert rows(store.gold_prices.read(), "company_name") == [("Acme",)]
    assert rows(store.statements.read(), "treasury_stock") == [(8,)]
    assert boards.dashboard_table(store).read().count() == 3


def test_stream_reads_writes_from_source_directory(run, store, tmp_path):
    with pytest.raises(SystemExit, match="1 folder"):
        run("stream", "latest-prices")
    build.writes(build.write(1, 0, 7, 0)).write.parquet(str(tmp_path / "writes"))
    run("stream", "latest-prices", str(tmp_path / "writes"))
    assert rows(prices.current_latest_prices(store), "stock_id") == [(7,)]


def test_landing_files_stream_into_fact_tables(run, tmp_path):
    write_landing(build.responses(response(1, "acme", BODY)), str(tmp_path / "landing"))
    run("stream", "ingest")
    assert "|SUCCESS|1|" in run("land", str(tmp_path / "landing"))
    run("stream", "ingest")
    assert "|ACME|2024-01-02|10.0000|" in run("tail", "prices")


def test_raw_log_streams_read_every_response_across_archival_and_compaction(
    spark, run, store, tmp_path
):
    bodies = [
        price_body({f"2024-01-0{n}": entry(), "2024-01-09": entry(str(n))})
        for n in (1, 2, 3)
    ]
    log_rows = [
        build.log_row(n, "ACME", body, at=-n * 1440) for n, body in enumerate(bodies)
    ]
    export = write_export(tmp_path, {"bronze_api_responses": log_rows})
    run("init", export, "--buckets", "3")
    for job in ("ingest", "call-sessions", "error-rates"):
        run("stream", job)
    expected = rows(
        cli.discover_queries()["stream_ingest"](spark, export),
        "row_date",
        "close_price",
    )
    assert (
        rows(store.prices.read(), "price_date", "close_price") == expected
        and len(expected) == 4
    )

    reopened_store = Store(spark, store.location)
    reopened_store.raw_log.append_new(
        build.raw_log(
            build.log_row(7, "ACME", price_body({"2024-01-04": entry()}), -9999)
        )
    )
    run("archive", "2024-01-30")
    for directory in run("compact").split():
        assert Path(directory).is_relative_to(tmp_path)
        shutil.rmtree(directory)
    for job in ("ingest", "call-sessions", "error-rates"):
        run("stream", job)
    assert rows(store.prices.read(), "price_date", "close_price") == sorted(
        [*expected, (date(2024, 1, 4), 11)]
    )
    assert rows(calls.session_table(store).read(), "sum(calls)") == [(4,)]
    assert rows(calls.error_rate_table(store).read(), "sum(calls)") == [(4 * 4,)]


@pytest.mark.parametrize(
    ("body", "outcome"),
    [("<html>", "CALL_FAILED"), ('{"Note": 1}', "API_ERROR"), ("{}", "NO_VALID_ROWS")],
)
def test_single_ticker_ingest_fails_when_latest_response_is_invalid(
    run, tmp_path, body, outcome
):
    build.responses(response(1, "acme", BODY), response(2, "acme", body)).write.parquet(
        str(tmp_path / "sent")
    )
    with pytest.raises(SystemExit, match=outcome):
        run(
            "ingest",
            "--feed",
            "prices",
            "--ticker",
            "acme",
            "--responses",
            str(tmp_path / "sent"),
        )


def test_single_ticker_ingest_fetches_from_vendor_and_loads(run, store, monkeypatch):
    body = BODY
    monkeypatch.setattr(
        cli, "HttpConnection", lambda url, key: lambda feed, symbol: (200, body)
    )
    arguments = (
        "ingest",
        "--feed",
        "prices",
        "--ticker",
        "acme",
        "--vendor-url",
        "unused",
        "--pause",
        "0",
    )
    monkeypatch.delenv(cli.API_KEY_ENV_VAR, raising=False)
    with pytest.raises(SystemExit, match=cli.API_KEY_ENV_VAR):
        run(*arguments)
    # Dummy API key for testing.
    monkeypatch.setenv(cli.API_KEY_ENV_VAR, "made-up-key")
    assert "|LOADED|1|0|" in run(*arguments)
    assert rows(store.stocks.read(), "company_name") == [("ACME Inc",)]
    assert store.prices.read().count() == 1


def test_query_command_writes_full_result(spark, export, tmp_path):
    cli.main(["query", "tracked_stocks", export, "--output", str(tmp_path / "result")])
    expected_df = cli.discover_queries()["tracked_stocks"](spark, export)
    assert rows(spark.read.parquet(str(tmp_path / "result"))) == rows(expected_df)
