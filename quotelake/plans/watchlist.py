"""Apply changes to the stored watchlist."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from quotelake import schemas
from quotelake.functions.times import as_utc
from quotelake.operators.execution import run_concurrently
from quotelake.sources.logs import Log
from quotelake.sources.store import Store
from quotelake.sources.tables import Table
from quotelake.watchlist import edits


def refused_requests(store: Store) -> Log:
    """Return the log of requests rejected for a missing company name."""
    return store.log("refused_requests", schemas.REQUESTS_SCHEMA, ["request_id"])


def apply_requests(store: Store, requests: DataFrame) -> None:
    """Apply track and untrack requests. No facts are deleted; purging is a separate job."""
    run_concurrently(
        store.spark,
        lambda: refused_requests(store).append_new(
            edits.get_rejected_requests(requests)
        ),
        lambda: _apply_edits(store, requests),
    )


def track(
    store: Store, ticker: str, company_name: str, requested_at: datetime | None = None
) -> None:
    """Add a stock to the watchlist, or resume tracking it under the given company name."""
    if company_name is None:
        raise ValueError("A tracked stock needs a company name.")
    _apply_single_edit(store, "track", ticker, company_name, requested_at)


def untrack(store: Store, ticker: str) -> None:
    """Stop fetching a stock but keep its facts. An unknown ticker is a no-op."""
    _apply_single_edit(store, "untrack", ticker, None, None)


def purge(store: Store, requests: DataFrame) -> None:
    """Delete the stocks named in purge requests and all their facts. The raw log is retained.

    Facts are deleted first, and only the affected partitions are rewritten. Purged ids are never
    reused. A purged stock remains in published snapshots until the next refresh.
    """
    stocks = store.stocks.read()
    ids_to_purge = edits.get_stock_ids_to_purge(stocks, requests)

    def delete_facts(table: Table) -> None:
        partitions = table.partitions_of(
            table.read().join(ids_to_purge, "stock_id", "left_semi")
        )
        if partitions:
            table.replace_partitions(
                table.read(partitions).join(ids_to_purge, "stock_id", "left_anti"),
                partitions,
            )

    if not ids_to_purge.isEmpty():
        run_concurrently(
            store.spark,
            lambda: delete_facts(store.prices),
            lambda: delete_facts(store.statements),
            lambda: store.purged_ids.append_new(ids_to_purge.toDF("id")),
        )
        store.stocks.replace(stocks.join(ids_to_purge.toDF("id"), "id", "left_anti"))


def _apply_edits(store: Store, requests: DataFrame) -> None:
    store.stocks.replace(
        edits.apply_requests(store.stocks.read(), requests, store.purged_ids.read())
    )


def _apply_single_edit(
    store: Store,
    request_type: str,
    ticker: str,
    name: str | None,
    requested_at: datetime | None,
) -> None:
    request = (1, request_type, ticker, name, as_utc(requested_at or datetime.now(UTC)))
    requests = store.spark.createDataFrame([request], schemas.REQUESTS_SCHEMA)
    _apply_edits(store, requests)
