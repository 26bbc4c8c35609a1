"""Upsert rows into a fact table, rewriting only the changed partitions."""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.execution import run_concurrently
from quotelake.operators.merge import compare
from quotelake.operators.ranking import last_per_key
from quotelake.operators.skew import join_lookup
from quotelake.schemas import LINEAGE
from quotelake.sources.scratch import materialize, materialize_and_measure, short_lived
from quotelake.sources.store import Store
from quotelake.sources.tables import SOURCE_TIME, FactTable, Table


def upsert(
    table: Table,
    changes: DataFrame,
    partitions: Collection[str],
    newer_only: bool = False,
) -> DataFrame:
    """Upsert changes, which must be unique per key, and return each one's `merge_result`.

    By default a change overwrites the existing row. With `newer_only`, a row from a newer source is
    kept, so batches may arrive out of order. All existing rows for these keys must be in `partitions`.
    Only changed partitions are rewritten, unless the first batch rewrites most of an export. In that
    case the whole table is published, so that later batches don't have to scan the export.
    """
    value_columns = [
        name for name in changes.columns if name not in (*table.key, *LINEAGE)
    ]
    version_columns = LINEAGE if newer_only else ()
    existing = table.read(partitions)
    if newer_only and set(table.columns) <= set(changes.columns):
        # Conflicts between full rows are resolved by lineage alone, so the write needn't wait for the comparison.
        changes = materialize(changes)
        diff = compare(existing, changes, table.key, value_columns, version_columns)
        changed_partitions, unchanged_partitions, latest_times = _classify_partitions(
            table, changes, value_columns
        )
        if changed_partitions:
            rows_to_write = changes.filter(
                f"{table.lies_in(unchanged_partitions)} IS NOT TRUE"
            )
            table.overwrite(
                rows_to_write,
                changed_partitions,
                version_columns,
                latest_times,
                may_retire_export=True,
            )
    else:
        diff = compare(existing, changes, table.key, value_columns, version_columns)
        diff, changed_partitions = table.locate(diff, "must_be_written")
        if changed_partitions:
            table.overwrite(
                diff.filter("must_be_written"), changed_partitions, version_columns
            )
    return diff.select(*table.key, "merge_result")


def _classify_partitions(
    table: Table, changes: DataFrame, value_columns: Sequence[str]
) -> tuple[set[str], set[str], dict[str, int]]:
    """Return the batch's changed partitions, its unchanged ones, and their latest source times after the merge.

    A change newer than every row in its partition must be written regardless of its key, so rows are
    compared by key only in partitions that receive nothing but late-arriving or duplicate changes.
    """
    incoming_times = table.greatest(changes, SOURCE_TIME)
    existing_times = table.latest_times(incoming_times)
    newer_times = {
        name: ts
        for name, ts in incoming_times.items()
        if ts is not None and ts > existing_times.get(name, -math.inf)
    }
    unchanged_partitions = incoming_times.keys() - newer_times.keys()
    if unchanged_partitions:
        late_changes = changes.filter(table.lies_in(unchanged_partitions))
        diff = compare(
            table.read(unchanged_partitions),
            late_changes,
            table.key,
            value_columns,
            LINEAGE,
        )
        unchanged_partitions -= set(table.partitions_of(diff.filter("must_be_written")))
    return (
        incoming_times.keys() - unchanged_partitions,
        unchanged_partitions,
        existing_times | newer_times,
    )


def latest_writes(writes: DataFrame, key: Collection[str]) -> DataFrame:
    """Deduplicate typed writes, keeping the latest per key by timestamp, then id."""
    return last_per_key(
        writes.withColumnRenamed("write_id", "source_id"), list(key), LINEAGE
    )


def merge_writes(
    store: Store, feed: str, writes: DataFrame, newer_only: bool = False
) -> DataFrame:
    """Merge typed writes into a feed's fact table and return each written key's `merge_result`.

    Writes for stocks that aren't on the watchlist are quarantined in `unknown_stock_writes/<feed>`.
    """
    table = store.facts(feed)
    known_ids = store.stocks.read().selectExpr("id AS stock_id")
    write_stats, total_writes = _compute_write_stats(table, writes)

    def merge_known() -> DataFrame:
        changes = latest_writes(writes, table.key).join(
            known_ids, "stock_id", "left_semi"
        )
        return upsert(table, changes, table.partitions_of(write_stats), newer_only)

    def quarantine_unknown() -> None:
        quarantine_log = store.log(
            f"unknown_stock_writes/{feed}", writes.schema, ["write_id"]
        )
        stock_stats = write_stats.groupBy("stock_id").agg(
            F.sum("count").alias("count"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
        )
        # Materialize the ids so their size is known: a small set is joined without shuffling the writes.
        with short_lived(store.spark):
            unknown_stocks, metrics = materialize_and_measure(
                stock_stats.join(known_ids, "stock_id", "left_anti").drop("count"),
                stocks="count(*)",
                least="min(least)",
                greatest="max(greatest)",
            )
            if metrics["stocks"]:
                unknown_ids = unknown_stocks.select("stock_id")
                counts = stock_stats.select("stock_id", "count")
                unknown_writes = join_lookup(
                    writes, unknown_ids, ["stock_id"], total=total_writes, counts=counts
                )
                quarantine_log.append_new(
                    unknown_writes.distinct(), [metrics["least"], metrics["greatest"]]
                )

    return run_concurrently(store.spark, merge_known, quarantine_unknown)[0]


def _compute_write_stats(table: FactTable, writes: DataFrame) -> tuple[DataFrame, int]:
    """Return the write `count` and id range (`least`, `greatest`) per stock and period, plus the total count."""
    grouped = writes.groupBy("stock_id", F.expr(table.period).alias(table.dated_by))
    write_stats = grouped.agg(
        F.count("*").alias("count"),
        F.min("write_id").alias("least"),
        F.max("write_id").alias("greatest"),
    )
    write_stats, metrics = materialize_and_measure(write_stats, total="sum(count)")
    return write_stats, metrics["total"] or 0


def with_merge_results(table: Table, results: DataFrame) -> DataFrame:
    """Return all rows of a table after a merge, each with its `merge_result`."""
    return (
        table.read()
        .join(results, table.key, "left")
        .fillna("untouched", ["merge_result"])
    )
