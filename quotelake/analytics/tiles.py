"""Top-k peer search using blockwise scoring of return series.

A *tile* is a pair of size-bounded blocks of stocks. Each tile is scored with matrix products in a
single task and returns only the top k peers per stock, so the full set of pairs is never materialized.
"""

import math
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.matrices import to_dense_matrix, flatten_lists, split_batches
from quotelake.operators.ranking import top_per_key
from quotelake.sources.files import task_file_system
from quotelake.sources.scratch import Scratch, materialize

# Takes two (stocks x days) matrices with NaN for missing returns. Returns the pairwise scores
# (NaN where undefined) and the number of days used to compute each score.
Scorer = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

# Takes two blocks. Returns cheap estimates of the pairwise scores and an absolute error bound.
# An estimate is NaN if the score is undefined, and infinite if the pair requires exact scoring.
Estimator = Callable[["Block", "Block"], tuple[np.ndarray, float]]

CANDIDATE_SCHEMA = "stock_id bigint, peer_id bigint, shared_days bigint, score double, sort_score double"

# Scores are rounded to this many decimal places for ranking. Ties go to the lowest peer id.
_TIE_DECIMAL_PLACES = 9

# Each task processes this many blocks at once, split into strips so that a tile fits in the CPU cache.
_BLOCKS_PER_TASK = 4
_STRIPS_PER_BLOCK = 4

# Number of stocks whose remaining candidates are scored in one scorer call.
_SCORING_BATCH_SIZE = 32


class Block:
    """Return series sorted by stock id, stored as `returns` for scoring and as float32 for estimation.

    `centred` is a (days x stocks) matrix of median-centred returns, with 0 for missing values.
    `calendars` has one 0/1 mask column per distinct set of days; `calendar_of` maps stocks to columns.
    """

    def __init__(self, series: pa.Table | pa.RecordBatch):
        series = series.sort_by("stock_id")
        self.ids = series["stock_id"].to_numpy()
        self.days = np.sort(pa.array(flatten_lists(series["days"])).unique())
        self.returns = to_dense_matrix(
            series["days"], self.days, series["returns"], np.nan
        )
        present = ~np.isnan(self.returns)
        medians = np.take_along_axis(
            np.sort(self.returns), present.sum(axis=1, keepdims=True) // 2, axis=1
        )
        self.centred = np.ascontiguousarray(
            np.where(present, self.returns - medians, 0).T, np.float32
        )
        bitmasks = np.packbits(present, axis=1)
        _, first_indices, self.calendar_of = np.unique(
            bitmasks.view(f"V{bitmasks.shape[1]}").ravel(),
            return_index=True,
            return_inverse=True,
        )
        self.calendars = np.ascontiguousarray(present[first_indices].T, np.float32)

    def common_days(self, other: "Block") -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the common days in this block and in `other`."""
        return np.intersect1d(
            self.days, other.days, assume_unique=True, return_indices=True
        )[1:]


def find_top_peers_in_tile(
    left: pa.Table, right: pa.Table, scorer: Scorer, k: int
) -> pa.Table:
    """Return the top `k` peers in `right` for each stock in `left`."""
    right = right.sort_by("stock_id")
    days = np.union1d(flatten_lists(left["days"]), flatten_lists(right["days"]))
    scores, shared_days = scorer(
        *(to_dense_matrix(s["days"], days, s["returns"], np.nan) for s in (left, right))
    )
    return _top_k_per_row(
        scores,
        shared_days,
        left["stock_id"].to_numpy(),
        right["stock_id"].to_numpy(),
        k,
    )


def _top_k_per_row(
    scores: np.ndarray,
    shared_days: np.ndarray,
    stock_ids: np.ndarray,
    peer_ids: np.ndarray,
    k: int,
) -> pa.Table:
    excluded = np.isnan(scores) | (stock_ids[:, None] == peer_ids)
    remaining_scores = np.ascontiguousarray(
        np.where(excluded, -np.inf, scores.round(_TIE_DECIMAL_PLACES))
    )
    rows, results = np.arange(len(stock_ids)), []
    for _ in range(k):
        best_idx = remaining_scores.argmax(axis=1)
        candidates = {
            "stock_id": stock_ids,
            "peer_id": peer_ids[best_idx],
            "shared_days": shared_days[rows, best_idx].astype(np.int64),
            "score": scores[rows, best_idx],
            "sort_score": remaining_scores[rows, best_idx],
        }
        results.append(
            pa.table(candidates).filter(np.isfinite(candidates["sort_score"]))
        )
        remaining_scores[rows, best_idx] = -np.inf
    return pa.concat_tables(results)


def find_exact_candidates(
    series: DataFrame, scorer: Scorer, estimator: Estimator, k: int, block_size: int
) -> DataFrame:
    """Find the exact top `k` peers for each stock across all series.

    The series are written to shared storage sorted by date range, which keeps each block's matrix
    dense. Each task then scans all series while maintaining a running top k for its own stocks, so
    shuffle and output sizes grow linearly with the number of stocks.
    """
    spark = series.sparkSession
    with Scratch(spark, "series") as series_scratch, Scratch(
        spark, "blocks"
    ) as blocks_scratch:
        stored_series = series_scratch.keep(series)
        uri = blocks_scratch.uri
        num_cores = spark.sparkContext.defaultParallelism
        num_tasks = num_cores * max(
            math.ceil(
                stored_series.count() / (num_cores * _BLOCKS_PER_TASK * block_size)
            ),
            1,
        )
        sort_keys = [
            F.array_min("days"),
            F.array_max("days"),
            F.xxhash64("days"),
            "stock_id",
        ]
        sorted_series = stored_series.repartitionByRange(
            num_tasks, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        blocks_scratch.keep(sorted_series)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            strips = split_batches(batches, math.ceil(block_size / _STRIPS_PER_BLOCK))
            for strip_group in batched(strips, _BLOCKS_PER_TASK * _STRIPS_PER_BLOCK):
                searches = [
                    _TopKSearch(Block(strip), scorer, estimator, k)
                    for strip in strip_group
                ]
                for peer_block in map(Block, _read_blocks(uri, block_size)):
                    for active_search in searches:
                        active_search.visit(peer_block)
                for completed_search in searches:
                    yield from completed_search.best

        return materialize(sorted_series.mapInArrow(search_partition, CANDIDATE_SCHEMA))


class _TopKSearch:
    """Tracks each stock's running top-k peers (`best`) and the score new ones must reach (`floors`)."""

    def __init__(self, block: Block, scorer: Scorer, estimator: Estimator, k: int):
        self.block = block
        self.scorer = scorer
        self.estimator = estimator
        self.peers = k
        self.best: list[pa.RecordBatch] = []
        self.floors = np.full(len(block.ids), -np.inf)

    def visit(self, peer_block: Block) -> None:
        new_batches = [
            batch for tile in self._scored(peer_block) for batch in tile.to_batches()
        ]
        if new_batches:
            top_k = _top_k_candidates(
                pa.Table.from_batches(self.best + new_batches), self.peers
            )
            self.best = top_k.combine_chunks().to_batches()
            ids = top_k["stock_id"].to_numpy()
            is_kth = _positions_within_group(ids) == self.peers - 1
            self.floors[np.searchsorted(self.block.ids, ids[is_kth])] = top_k[
                "sort_score"
            ].to_numpy()[is_kth]

    def _scored(self, peer_block: Block) -> Iterator[pa.Table]:
        active_rows, candidate_mask = self._contenders(peer_block)
        day_idx, peer_day_idx = self.block.common_days(peer_block)
        for start in range(0, len(active_rows), _SCORING_BATCH_SIZE):
            batch_slice = slice(start, start + _SCORING_BATCH_SIZE)
            rows = active_rows[batch_slice]
            columns = np.flatnonzero(candidate_mask[batch_slice].any(axis=0))
            matrices = (
                self.block.returns[rows][:, day_idx],
                peer_block.returns[columns][:, peer_day_idx],
            )
            yield _top_k_per_row(
                *self.scorer(*matrices),
                self.block.ids[rows],
                peer_block.ids[columns],
                self.peers,
            )

    def _contenders(self, peer_block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of rows whose top k could improve, and a mask of their candidate peers."""
        estimates, error_bound = self.estimator(self.block, peer_block)
        error_bound += 10.0**-_TIE_DECIMAL_PLACES
        rows = np.flatnonzero(
            np.fmax.reduce(estimates, axis=1) >= self.floors - error_bound
        )
        estimates = estimates[rows]
        thresholds = self.floors[rows]
        if len(peer_block.ids) > self.peers:
            # Use the (k + 1)th highest estimate, since the peer block may contain the stock itself.
            sorted_estimates = np.sort(
                np.where(np.isfinite(estimates), estimates, -np.inf)
            )
            thresholds = np.maximum(
                thresholds,
                sorted_estimates[:, -self.peers - 1].astype(float) - error_bound,
            )
        return rows, estimates >= (thresholds - error_bound)[:, None]


def _read_blocks(uri: str, block_size: int) -> Iterator[pa.Table]:
    file_system, root = task_file_system(uri)
    for file in file_system.get_file_info(fs.FileSelector(root, recursive=True)):
        if file.extension == "parquet":
            with pq.ParquetFile(file.path, filesystem=file_system) as parquet_file:
                yield from map(pa.table, parquet_file.iter_batches(block_size))


def _top_k_candidates(candidates: pa.Table, k: int) -> pa.Table:
    sort_keys = [
        ("stock_id", "ascending"),
        ("sort_score", "descending"),
        ("peer_id", "ascending"),
    ]
    ranked = candidates.sort_by(sort_keys)
    return ranked.filter(_positions_within_group(ranked["stock_id"].to_numpy()) < k)


def _positions_within_group(sorted_ids: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_ids)) - np.searchsorted(sorted_ids, sorted_ids)


def rank_peers(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top `k` candidates per stock with a 1-based `peer_rank`."""
    return top_per_key(
        candidates, ["stock_id"], [F.desc("sort_score"), "peer_id"], k, "peer_rank"
    )
