"""Raw log jobs: ingest landed files, archive old responses, and backfill new measures."""

import hashlib
import re
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake import schemas
from quotelake.feeds.records import get_latest_valid_records
from quotelake.feeds.responses import get_logged_payloads, with_status
from quotelake.feeds.statements import build_statement_records
from quotelake.functions.times import as_utc, utc_month
from quotelake.operators.execution import cached, run_concurrently
from quotelake.sources.files import Folder
from quotelake.sources.landing import read_landing
from quotelake.sources.logs import is_before
from quotelake.sources.store import Store
from quotelake.streaming.runner import StreamJob, append_batch

_LANDED_FILE_SCHEMA = "batch_id bigint, path string"
_RECEIPT_SCHEMA = (
    "id bigint, api_called string, ticker string, status string, json_length bigint"
)
_LOG_MONTH = f"coalesce({utc_month('extracted_at')}, 'unknown')"


def land_files(store: Store, folder: str, files_per_batch: int = 100_000) -> DataFrame:
    """Append new documents from a landing folder to the raw log, unchanged.

    Progress is checkpointed after each micro-batch, and each file is read by only one run. A file that
    isn't a single JSON object, or whose name doesn't match the layout, is marked UNREADABLE and copied to
    `unreadable_files`. Returns a receipt for every file ingested from this folder so far.
    """
    folder_hash = hashlib.sha256(Folder(store.spark, folder).uri.encode()).hexdigest()[
        :16
    ]
    is_unreadable = (
        "status = 'FAILED' OR id IS NULL OR api_called IS NULL OR ticker IS NULL"
    )
    documents = with_status(
        read_landing(store.spark, folder, files_per_batch)
    ).withColumns(
        {
            "status": F.expr(f"if({is_unreadable}, 'UNREADABLE', status)"),
            "json_length": F.length("response_json").cast("long"),
        }
    )
    receipts = store.log(
        f"landed_files/{folder_hash}",
        f"{_LANDED_FILE_SCHEMA}, {_RECEIPT_SCHEMA}",
        ["batch_id", "path"],
    )
    unreadable = store.log(
        f"unreadable_files/{folder_hash}",
        f"{_LANDED_FILE_SCHEMA}, response_json string",
        receipts.key,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Coalesce because Spark estimates file open cost in megabytes, giving each task only a few dozen files.
        with cached(
            batch.coalesce(store.spark.sparkContext.defaultParallelism)
        ) as files:
            store.raw_log.append_new(
                files.filter("status != 'UNREADABLE'").dropDuplicates(["id"])
            )
            run_concurrently(
                store.spark,
                lambda: append_batch(receipts, files, batch_id),
                lambda: append_batch(
                    unreadable, files.filter("status = 'UNREADABLE'"), batch_id
                ),
            )

    StreamJob(store, f"landing-{folder_hash}", documents, process_batch).catch_up()
    return receipts.read().selectExpr(
        "id AS response_id", "api_called", "ticker", "status", "json_length"
    )


def archive(store: Store, before: datetime) -> None:
    """Move responses older than the UTC date of `before` to the highly compressed archive.

    Responses with no timestamp stay live, and live response bodies are never rewritten. Days are removed
    from the live log only after all of their rows are verified against the archive by checksum.
    """
    log = store.raw_log
    cutoff_date = as_utc(before).date()
    to_archive = log.live().filter(is_before(cutoff_date))
    day_filter = f"day >= '{log.archived_before()}' AND day < '{cutoff_date}'"
    to_copy = to_archive.join(log.archive_files.read(day_filter), "id", "left_anti")
    log.archive_files.append(
        to_copy.repartitionByRange("api_called", "extracted_at", "id")
    )

    checksum_exprs = ("id", "xxhash64(*) AS checksum")
    archived = log.archive_files.read(day_filter).selectExpr(*checksum_exprs)
    if (
        missing_count := to_archive.selectExpr(*checksum_exprs)
        .join(archived, ["id", "checksum"], "left_anti")
        .count()
    ):
        raise RuntimeError(
            f"{missing_count} responses aren't in the archive; the live log is unchanged."
        )
    log.hand_over(cutoff_date)


def build_manifest(store: Store) -> DataFrame:
    """Summarize the archive and the live log by feed and UTC month."""
    archived = store.raw_log.archived().selectExpr("'archive' AS tier", "*")
    live = store.raw_log.live().selectExpr("'live' AS tier", "*")
    return (
        archived.unionByName(live)
        .groupBy("tier", "api_called", F.expr(f"{_LOG_MONTH} AS log_month"))
        .agg(
            F.expr("count(*) AS responses"),
            F.expr("count_if(status = 'ERROR') AS errors"),
            F.expr("sum(octet_length(response_json)) AS json_bytes"),
            F.expr("min(id) AS first_id"),
            F.expr("max(id) AS last_id"),
        )
    )


def add_measure(store: Store, column: str, vendor_key: str) -> DataFrame:
    """Add a new measure column to the statement table and backfill it from the raw log.

    Each statement gets the value from its latest valid logged report. Other columns are unchanged, and
    later loads also populate the new one. Returns the stored rows, with the source report's call id in
    `filled_from`.
    """
    table = store.statements
    new_measure = {column: vendor_key}
    if not re.fullmatch(r"[a-z][a-z0-9_]*", column) or column in table.columns:
        raise ValueError(f"{column!r} is not a free, plain lower-case column name.")
    payloads = get_logged_payloads(store.raw_log.read([schemas.STATEMENT_FEED]))
    measure_values = (
        get_latest_valid_records(
            build_statement_records(payloads, added=new_measure),
            schemas.STATEMENT_FEED,
            new_measure,
        )
        .join(store.stocks.read().selectExpr("ticker", "id AS stock_id"), "ticker")
        .selectExpr(*table.key, column, "source_id AS filled_from")
    )
    backfilled = table.read().join(measure_values, table.key, "left")
    stored = table.with_schema(backfilled.schema).replace(backfilled)
    store.record_added_measure(column, vendor_key)
    return stored
