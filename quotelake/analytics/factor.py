"""Leading statistical factor of daily returns across all stocks.

The factor is the leading eigenvector of A'A, where A is the stocks-by-days matrix of clipped returns.
Each task multiplies its partition by a block of trial vectors and Spark sums the partial products, so
the driver only collects matrices with one row per day. The Krylov subspace grows until convergence.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.analytics.returns import build_return_series
from quotelake.operators.matrices import to_dense_matrix, flatten_lists, split_batches
from quotelake.sources.scratch import Scratch

_RESULT_SCHEMA = "price_date date, stocks bigint, factor double, explained_share double"
_RESIDUAL_TOLERANCE = 1e-9
_ROWS_PER_CHUNK = 16


def compute_leading_factor(prices: DataFrame, block_size: int = 32) -> DataFrame:
    """Compute the factor for each date with a return, and its share of the total sum of squares.

    Each pass over the stocks adds `block_size` trial vectors.
    """
    spark = prices.sparkSession
    with Scratch(spark, "factor") as scratch:
        series = scratch.keep(build_return_series(prices, clipped=True))
        daily_stats = (
            series.selectExpr("inline(arrays_zip(days, returns)) AS (day, value)")
            .groupBy("day")
            .agg(F.expr("count(*) AS stocks"), F.expr("sum(value * value) AS energy"))
            .toArrow()
            .sort_by("day")
        )
        days = daily_stats["day"].to_numpy()
        total_sum_sq = daily_stats["energy"].to_numpy().sum()
        if total_sum_sq == 0:
            return spark.createDataFrame([], _RESULT_SCHEMA)
        eigenvalue, factor = _compute_leading_eigenpair(series, days, block_size)
    result = {
        "price_date": pa.array(days, pa.date32()),
        "stocks": daily_stats["stocks"],
        "factor": factor if factor.sum() >= 0 else -factor,
        "explained_share": np.full(len(days), eigenvalue / total_sum_sq),
    }
    return spark.createDataFrame(pa.table(result), _RESULT_SCHEMA)


def _compute_leading_eigenpair(
    series: DataFrame, days: np.ndarray, block_size: int
) -> tuple[float, np.ndarray]:
    """Find the leading eigenpair by block Krylov iteration with a Rayleigh-Ritz step after each pass."""
    basis = gram_products = np.empty((len(days), 0))
    trial_vectors = np.random.default_rng(0).normal(size=(len(days), block_size))
    while True:
        block = np.linalg.qr(np.hstack([basis, trial_vectors])).Q[:, basis.shape[1] :]
        trial_vectors = _multiply_gram_matrix(series, days, block)
        basis = np.hstack([basis, block])
        gram_products = np.hstack([gram_products, trial_vectors])
        eigvals, eigvecs = np.linalg.eigh(basis.T @ gram_products)
        eigval = eigvals[-1]
        eigvec = basis @ eigvecs[:, -1]
        converged = (
            np.linalg.norm(gram_products @ eigvecs[:, -1] - eigval * eigvec)
            <= _RESIDUAL_TOLERANCE * eigval
        )
        if converged or basis.shape[1] == len(days):
            return eigval, eigvec


def _multiply_gram_matrix(
    series: DataFrame, days: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Multiply the Gram matrix A'A by `block`, summing the partial products in row chunks."""

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros(block.shape)
        for batch in split_batches(batches):
            return_matrix = to_dense_matrix(batch["days"], days, batch["returns"])
            product += return_matrix.T @ (return_matrix @ block)
        for start in range(0, len(days), _ROWS_PER_CHUNK):
            yield _chunk_to_record_batch(
                start, product[start : start + _ROWS_PER_CHUNK]
            )

    def sum_partials(partials: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in partials:
            total = total + flatten_lists(batch["cells"]).reshape(len(batch), -1).sum(
                axis=0
            )
        yield _chunk_to_record_batch(batch["start"][0].as_py(), total)

    schema = "start bigint, cells array<double>"
    coalesced = series.coalesce(series.sparkSession.sparkContext.defaultParallelism)
    chunks = (
        coalesced.mapInArrow(multiply_partition, schema)
        .groupBy("start")
        .applyInArrow(sum_partials, schema)
    )
    return flatten_lists(chunks.toArrow().sort_by("start")["cells"]).reshape(
        len(days), -1
    )


def _chunk_to_record_batch(start: int, chunk: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"start": [start], "cells": [chunk.ravel()]})
