"""Helpers for controlling Spark recomputation, caching and parallelism."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def with_columns_no_pushdown(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Add expensive aliased columns so that downstream filters don't recompute them.

    Predicate pushdown copies projected expressions into each filter, but doesn't copy generators.
    """
    expressions = [
        F.expr(column) if isinstance(column, str) else column for column in columns
    ]
    return rows.select("*", F.inline(F.array(F.struct(*expressions))))


def spread(rows: DataFrame, partition_col: str) -> DataFrame:
    """Repartition by a column ahead of CPU-heavy work, with at least one partition per core.

    The explicit partition count stops adaptive query execution from coalescing partitions by size,
    since a few compressed megabytes can take many seconds of parsing or window computation.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), partition_col
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a `with` block, preserving lineage for recovery from executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, wait for all of them, and raise the first failure."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
