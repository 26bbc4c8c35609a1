"""The command line: one command per job, each working on a store given by its location."""

import argparse
import importlib
import inspect
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.operators.ranking import last_per_key
from quotelake.plans import gold, load, raw_log, sync, watchlist
from quotelake.plans.upsert import merge_writes
from quotelake.schemas import FEEDS
from quotelake.serving import reports, views
from quotelake.session import get_session
from quotelake.sources.files import NO_FILE_AGE_LIMIT_OPTIONS
from quotelake.sources.store import DEFAULT_BUCKETS, Store
from quotelake.sources.vendor import DEFAULT_PAUSE_SECONDS, HttpConnection
from quotelake.streaming import boards, calls, ingest, prices, waits
from quotelake.watchlist import schedule

API_KEY_ENV_VAR = "QUOTELAKE_API_KEY"

_FEED_NAMES = {"prices": schemas.PRICE_FEED, "statements": schemas.STATEMENT_FEED}
_QUERY_PACKAGES = (
    "feeds watchlist serving plans audits analytics models streaming".split()
)
# Each streaming job, with the schemas of its inputs.
_STREAMS = {
    "ingest": (ingest.ingest_stream, [schemas.RAW_LOG_SCHEMA]),
    "layer-status": (boards.layer_status_stream, [schemas.RAW_LOG_SCHEMA]),
    "error-rates": (calls.error_rate_stream, [schemas.RAW_LOG_SCHEMA]),
    "call-sessions": (calls.session_stream, [schemas.RAW_LOG_SCHEMA]),
    "dashboard": (boards.dashboard_stream, [schemas.PRICE_WRITES_SCHEMA]),
    "latest-prices": (prices.latest_price_stream, [schemas.PRICE_WRITES_SCHEMA]),
    "alerts": (prices.alert_stream, [schemas.PRICE_WRITES_SCHEMA]),
    "first-load-waits": (
        waits.wait_stream,
        [schemas.REQUESTS_SCHEMA, schemas.RESPONSES_SCHEMA],
    ),
}
# These would count a response again when it is archived. To the others a repeat makes no difference.
_COUNTING_STREAMS = ("error-rates", "call-sessions")

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session()
    result = arguments.run(
        Store(spark, arguments.store) if "store" in arguments else spark, arguments
    )
    if result is not None:
        _output_result(result, arguments)


def _output_result(result: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=60)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every query that runs on a folder of exported tables, by name."""
    modules = (
        importlib.import_module(f"quotelake.{name}.queries") for name in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _init(store: Store, arguments: Arguments) -> None:
    """Start a store, empty or from a folder of exported tables."""
    if arguments.export:
        Store.from_export(
            store.spark, arguments.export, store.location, arguments.buckets
        )
    else:
        Store.create(store.spark, store.location, arguments.buckets)


def _add(store: Store, arguments: Arguments) -> None:
    """Track a stock."""
    watchlist.track(store, arguments.ticker, arguments.name)


def _untrack(store: Store, arguments: Arguments) -> None:
    """Stop tracking a stock, keeping its facts."""
    watchlist.untrack(store, arguments.ticker)


def _apply_requests(store: Store, arguments: Arguments) -> None:
    """Apply a table of track and untrack requests."""
    watchlist.apply_requests(
        store, _read(store, arguments.requests, schemas.REQUESTS_SCHEMA)
    )


def _purge(store: Store, arguments: Arguments) -> None:
    """Delete the stocks named in a table's purge requests, with all their facts."""
    watchlist.purge(store, _read(store, arguments.requests, schemas.REQUESTS_SCHEMA))


def _ingest(store: Store, arguments: Arguments) -> None:
    """Load responses for any ticker, or for one, and show how each ended. Gold and sync times stay."""
    feeds = _get_selected_feeds(arguments)
    asked = schedule.tracked(store.stocks.read())
    if arguments.ticker:
        asked = store.spark.sql("SELECT ? AS ticker", [arguments.ticker])
    outcomes = load.ingest(
        store, _load_responses(store, arguments, asked, feeds), feeds, arguments.ticker
    )
    _output_result(outcomes, arguments)
    if arguments.ticker:
        last = last_per_key(outcomes, ["api_called"], ["extracted_at", "response_id"])
        endings = {row.outcome for row in last.collect()} or {"NO_RESPONSE"}
        if failures := endings - {"LOADED"}:
            raise SystemExit(f"{arguments.ticker}: {', '.join(sorted(failures))}")


def _sync(store: Store, arguments: Arguments) -> None:
    """Load both feeds of every tracked stock, then refresh gold."""
    tracked = schedule.tracked(store.stocks.read())
    sync.sync_tracked(store, _load_responses(store, arguments, tracked, FEEDS))


def _sync_due(store: Store, arguments: Arguments) -> DataFrame:
    """Load one feed for the stocks not yet synced today, and stamp those that finish."""
    feed = _FEED_NAMES[arguments.feed]
    due = schedule.get_due_stocks(store.stocks.read(), feed, arguments.at)
    responses = _load_responses(store, arguments, due, [feed])
    outcomes = sync.sync_due(
        store,
        responses,
        feed,
        arguments.at,
        retry_api_errors=arguments.retry_api_errors,
    )
    return outcomes.groupBy("outcome").count().orderBy("outcome")


def _merge(store: Store, arguments: Arguments) -> DataFrame:
    """Merge a table of typed writes into the facts."""
    schema = (
        schemas.PRICE_WRITES_SCHEMA
        if arguments.feed == "prices"
        else schemas.STATEMENT_WRITES_SCHEMA
    )
    merged = merge_writes(
        store, _FEED_NAMES[arguments.feed], _read(store, arguments.writes, schema)
    )
    return merged.groupBy("merge_result").count().orderBy("merge_result")


def _land(store: Store, arguments: Arguments) -> DataFrame:
    """Append a landing folder of JSON files to the raw log."""
    return (
        raw_log.land_files(store, arguments.folder)
        .groupBy("status")
        .count()
        .orderBy("status")
    )


def _replay(store: Store, arguments: Arguments) -> None:
    """Rebuild facts and quarantine from the raw log and its archive alone."""
    load.replay(store, _get_selected_feeds(arguments))


def _archive(store: Store, arguments: Arguments) -> DataFrame:
    """Move old raw responses to the archive."""
    raw_log.archive(store, arguments.before)
    return raw_log.build_manifest(store).orderBy("tier", "api_called", "log_month")


def _add_measure(store: Store, arguments: Arguments) -> None:
    """Add a measure to the statement table, filled from the raw log."""
    raw_log.add_measure(store, arguments.column, arguments.vendor_key)


def _refresh(store: Store, arguments: Arguments) -> None:
    """Republish both gold snapshots and both live views."""
    gold.refresh(store)
    boards.refresh_dashboard(store)
    boards.refresh_layer_status(store, arguments.at)


def _compact(store: Store, arguments: Arguments) -> None:
    """Publish the fact tables whole again, and list the folders that may then be deleted."""
    for facts in (store.prices, store.statements):
        if facts.version().endswith("partitions"):
            facts.replace(facts.read())
    for table in (store.raw_log, *store.core_tables()):
        for path in table.unused_folders():
            print(path)


def _stream(store: Store, arguments: Arguments) -> None:
    """Run a streaming job on folders of Parquet files, or on the store's whole raw log."""
    make_job, inputs = _STREAMS[arguments.job]
    options = {
        "maxBytesPerTrigger": str(arguments.batch_megabytes << 20),
        **NO_FILE_AGE_LIMIT_OPTIONS,
    }
    if len(arguments.folders) == len(inputs):
        reader = store.spark.readStream.options(**options)
        streams = [
            reader.schema(schema).parquet(folder)
            for schema, folder in zip(inputs, arguments.folders)
        ]
    elif inputs == [schemas.RAW_LOG_SCHEMA] and not arguments.folders:
        streams = [store.raw_log.read_stream(**options)]
        if arguments.job in _COUNTING_STREAMS:
            streams = [streams[0].drop("response_json").dropDuplicates(["id"])]
    else:
        raise SystemExit(f"{arguments.job} reads {len(inputs)} folder(s).")
    job = make_job(store, *streams)
    job = replace(
        job, state_partitions=arguments.state_partitions or job.state_partitions
    )
    job.start(arguments.every).awaitTermination()


def _tracked(store: Store, arguments: Arguments) -> DataFrame:
    """Show the stocks that syncs fetch."""
    return (
        schedule.tracked(store.stocks.read())
        .select("ticker", "company_name")
        .orderBy("ticker")
    )


def _recent(store: Store, arguments: Arguments) -> DataFrame:
    """Show the newest prices of each tracked stock or, with a period, its newest statements."""
    stocks = store.stocks.read()
    limit = arguments.limit
    if arguments.period:
        newest = views.recent_statements(
            store.statements.read(), stocks, arguments.period.capitalize(), limit
        )
        return newest.orderBy("ticker", F.desc("fiscal_date_ending"))
    return views.recent_prices(store.prices.read(), stocks, limit).orderBy(
        "ticker", "row_rank"
    )


def _peaks(store: Store, arguments: Arguments) -> DataFrame:
    """Show the day of the highest price of each tracked stock, or of one."""
    peaks = views.peak_days(store.prices.read(), store.stocks.read(), arguments.ticker)
    return peaks.orderBy(F.desc("high_price"), "ticker")


def _latest_gold(store: Store, arguments: Arguments) -> DataFrame:
    """Show the published latest prices or, with a period, the latest statements."""
    if arguments.period:
        return gold.read_published_statements(store, arguments.period).orderBy("ticker")
    return reports.format_closes(gold.read_published_prices(store)).orderBy("ticker")


def _tail(store: Store, arguments: Arguments) -> DataFrame:
    """Show the newest rows of the raw log or of a fact table."""
    if arguments.table == "log":
        return views.log_tail(store.raw_log.recent(arguments.rows), arguments.rows)
    if arguments.table == "prices":
        return views.prices_tail(
            store.prices.read(), store.stocks.read(), arguments.rows
        )
    return views.statements_tail(
        store.statements.read(), store.stocks.read(), arguments.rows
    )


def _query(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a named query on a folder of exported tables."""
    return discover_queries()[arguments.name](spark, arguments.export)


def _read(store: Store, path: str, schema: str) -> DataFrame:
    return store.spark.read.schema(schema).parquet(path)


def _get_selected_feeds(arguments: Arguments) -> Sequence[str]:
    return [_FEED_NAMES[arguments.feed]] if arguments.feed else FEEDS


def _load_responses(
    store: Store, arguments: Arguments, stocks: DataFrame, feeds: Sequence[str]
) -> DataFrame:
    """The responses in the given table, or fresh ones from the vendor for these stocks."""
    if arguments.responses:
        return _read(store, arguments.responses, schemas.RESPONSES_SCHEMA)
    if API_KEY_ENV_VAR not in os.environ:
        raise SystemExit(f"Set {API_KEY_ENV_VAR} to call the vendor.")
    connection = HttpConnection(arguments.vendor_url, os.environ[API_KEY_ENV_VAR])
    job = "-".join(
        [
            (
                "one"
                if vars(arguments).get("ticker")
                else arguments.run.__name__.strip("_")
            ),
            *feeds,
        ]
    )
    return sync.as_responses(
        sync.fetch(store, connection, stocks, feeds, arguments.pause, job=job)
    )


def _build_parser() -> argparse.ArgumentParser:
    on_store, shows, timed, loads = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    on_store.add_argument("store", help="location of the store")
    shows.add_argument("--rows", type=int, default=20, help="how many rows to show")
    shows.add_argument(
        "--output", help="write the whole result to this new Parquet folder instead"
    )
    timed.add_argument(
        "--at",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="run time (UTC)",
    )
    source = loads.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--responses", help="Parquet table of responses that wait to be loaded"
    )
    source.add_argument(
        "--vendor-url", help=f"call this endpoint, with ${API_KEY_ENV_VAR}"
    )
    loads.add_argument(
        "--pause",
        type=float,
        default=DEFAULT_PAUSE_SECONDS,
        help="seconds between vendor calls",
    )

    parser = argparse.ArgumentParser(prog="quotelake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *parents: argparse.ArgumentParser, positional: str = ""):
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        sub.set_defaults(run=run)
        for argument in positional.split():
            sub.add_argument(argument)
        return sub

    sub = command(_init, on_store)
    sub.add_argument("export", nargs="?")
    sub.add_argument(
        "--buckets",
        type=int,
        default=DEFAULT_BUCKETS,
        help="hash buckets of the facts, for good",
    )
    command(_add, on_store, positional="ticker name")
    command(_untrack, on_store, positional="ticker")
    command(_apply_requests, on_store, positional="requests")
    command(_purge, on_store, positional="requests")
    sub = command(_ingest, on_store, loads, shows)
    sub.add_argument("--feed", choices=_FEED_NAMES)
    sub.add_argument("--ticker")
    command(_sync, on_store, loads)
    sub = command(_sync_due, on_store, loads, timed, shows)
    sub.add_argument("feed", choices=_FEED_NAMES)
    sub.add_argument(
        "--retry-api-errors", action="store_true", help="leave those stocks due"
    )
    sub = command(_merge, on_store, shows)
    sub.add_argument("feed", choices=_FEED_NAMES)
    sub.add_argument("writes")
    command(_land, on_store, shows, positional="folder")
    command(_replay, on_store).add_argument("--feed", choices=_FEED_NAMES)
    command(_archive, on_store, shows).add_argument(
        "before", type=datetime.fromisoformat
    )
    command(_add_measure, on_store, positional="column vendor_key")
    command(_refresh, on_store, timed)
    command(_compact, on_store)
    sub = command(_stream, on_store)
    sub.add_argument("job", choices=_STREAMS)
    sub.add_argument(
        "folders", nargs="*", help="log rows, price writes, or requests and responses"
    )
    sub.add_argument(
        "--every", help='keep running, with a batch this often, as in "5 seconds"'
    )
    sub.add_argument(
        "--batch-megabytes",
        type=int,
        default=4096,
        help="split a backlog into such batches",
    )
    sub.add_argument(
        "--state-partitions",
        type=int,
        help="partitions of a job's state, fixed at its first start",
    )
    command(_tracked, on_store, shows)
    sub = command(_recent, on_store, shows)
    sub.add_argument("--limit", type=int, default=10, help="rows per stock")
    sub.add_argument("--period", help="annual or quarterly")
    command(_peaks, on_store, shows).add_argument("--ticker")
    command(_latest_gold, on_store, shows).add_argument(
        "--period", help="annual or quarterly"
    )
    command(_tail, on_store, shows).add_argument("table", choices=["log", *_FEED_NAMES])
    sub = command(_query, shows)
    sub.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    sub.add_argument("export")
    return parser
