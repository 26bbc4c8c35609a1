"""Approximate nearest-neighbour search over stock returns, avoiding an all-pairs comparison.

Stocks are sorted by their nearest randomly sampled *pivot* stocks, partitioned into cells of equal
size, and compared only within their cell. An exact search for a fixed number of *probe* stocks
provides a baseline for measuring the similarity gap. More orderings, with larger cells, are added
until that gap is within the tolerance.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.analytics.returns import build_return_series
from quotelake.analytics.tiles import (
    CANDIDATE_SCHEMA,
    find_top_peers_in_tile,
    rank_peers,
)
from quotelake.operators.matrices import to_dense_matrix, flatten_lists, split_batches
from quotelake.operators.sequences import with_position
from quotelake.sources.scratch import Scratch, materialize

# Both samples have a fixed size, and a series has at most one return per day, so they are small
# enough to send to every task.
NUM_PIVOTS = 256
NUM_PROBES = 256

_PIVOTS_PER_ORDERING = 64
_INITIAL_ORDERINGS = 2
_MAX_CELL_SIZE = 2048


def find_similar_stocks(
    prices: DataFrame,
    num_peers: int = 5,
    tolerance: float = 0.05,
    cell_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Find each stock's approximate top peers by cosine similarity of clipped daily returns.

    The reported similarities are exact. Their mean is within `tolerance` of the mean for the true
    top peers, with a margin of four standard errors.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be positive.")
    with Scratch(prices.sparkSession, "similarity") as scratch:
        series = scratch.keep(
            build_return_series(prices, clipped=True).filter(
                "exists(returns, r -> r != 0)"
            )
        )
        num_stocks = series.count()
        baseline = scratch.keep(_compute_probe_baseline(series, num_peers, seed))
        orderings, stocks_per_cell, top_peers = (
            range(_INITIAL_ORDERINGS),
            max(cell_size, 2 * (num_peers + 1)),
            None,
        )
        while (
            top_peers is None
            or _estimate_similarity_gap(top_peers, baseline) > tolerance
        ):
            num_cells = math.ceil(num_stocks / stocks_per_cell)
            candidates = _find_cell_candidates(
                series, num_stocks, num_cells, orderings, num_peers, seed, scratch
            )
            if top_peers is not None:
                candidates = candidates.unionByName(top_peers.drop("peer_rank"))
            top_peers = scratch.keep(
                rank_peers(
                    candidates.dropDuplicates(["stock_id", "peer_id"]), num_peers
                )
            )
            orderings = range(orderings.stop, 2 * orderings.stop)
            stocks_per_cell = max(
                stocks_per_cell, min(2 * stocks_per_cell, _MAX_CELL_SIZE)
            )
        return materialize(
            top_peers.selectExpr(
                "stock_id", "peer_rank", "peer_id", "sort_score AS similarity"
            )
        )


def cosine(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise cosine similarities and day counts over all days, treating missing returns as zero."""
    x, y = np.nan_to_num(left), np.nan_to_num(right)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    return x @ y.T, np.broadcast_to(x.shape[1], (len(x), len(y)))


def _sample_series(series: DataFrame, sample_size: int, *seeds: int) -> pa.Table:
    return (
        series.orderBy(F.xxhash64("stock_id", *map(F.lit, seeds)))
        .limit(sample_size)
        .toArrow()
    )


def _find_cell_candidates(
    series: DataFrame,
    num_stocks: int,
    num_cells: int,
    orderings: range,
    num_peers: int,
    seed: int,
    scratch: Scratch,
) -> DataFrame:
    """Find each stock's top peers within its cell for each ordering."""
    pivots = _sample_series(series, NUM_PIVOTS, seed, orderings.start)

    def compute_sort_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            days = np.union1d(
                flatten_lists(batch["days"]), flatten_lists(pivots["days"])
            )
            similarities, _ = cosine(
                *(
                    to_dense_matrix(s["days"], days, s["returns"])
                    for s in (batch, pivots)
                )
            )
            for ordering in orderings:
                shuffled_indices = np.random.default_rng(ordering).permutation(
                    len(pivots)
                )
                nearest_pivots = np.argsort(
                    -similarities[:, shuffled_indices[:_PIVOTS_PER_ORDERING]], axis=1
                )[:, :8]
                yield pa.record_batch(
                    {
                        "ordering": np.full(len(batch), ordering),
                        "address": nearest_pivots
                        @ _PIVOTS_PER_ORDERING
                        ** np.arange(nearest_pivots.shape[1])[::-1],
                        "stock_id": batch["stock_id"],
                    }
                )

    def search_cell(cell: pa.Table) -> pa.Table:
        return find_top_peers_in_tile(cell, cell, cosine, num_peers)

    sort_keys = scratch.keep(
        series.mapInArrow(
            compute_sort_keys, "ordering bigint, address bigint, stock_id bigint"
        )
    )
    return (
        with_position(
            sort_keys,
            ["address", "stock_id"],
            ["ordering"],
            num_stocks * len(orderings),
        )
        .selectExpr(
            "stock_id",
            "ordering",
            f"(position - 1) * {num_cells} DIV {num_stocks} AS cell",
        )
        .join(series, "stock_id")
        .groupBy("ordering", "cell")
        .applyInArrow(search_cell, CANDIDATE_SCHEMA)
    )


def _compute_probe_baseline(series: DataFrame, num_peers: int, seed: int) -> DataFrame:
    """Compute each probe stock's mean similarity to its true top peers in a single scan."""
    probes = _sample_series(series, NUM_PROBES, seed)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield from find_top_peers_in_tile(
                probes, pa.table(batch), cosine, num_peers
            ).to_batches()

    exact_peers = rank_peers(
        series.mapInArrow(search_partition, CANDIDATE_SCHEMA), num_peers
    )
    return exact_peers.groupBy("stock_id").agg(F.expr("avg(score) AS best_possible"))


def _estimate_similarity_gap(top_peers: DataFrame, baseline: DataFrame) -> float:
    """Return an upper confidence bound on how far the mean similarity falls below the exact baseline."""
    probe_gaps = (
        top_peers.join(F.broadcast(baseline), "stock_id")
        .groupBy("stock_id")
        .agg(F.expr("avg(best_possible - score) AS gap"))
    )
    return (
        probe_gaps.selectExpr(
            "avg(gap) + 4 * stddev_pop(gap) / sqrt(count(*))"
        ).first()[0]
        or 0.0
    )
