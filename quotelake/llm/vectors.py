"""Shared vector search utilities: build size-bounded index shards and search them with query blocks.

Each shard or block is one row of serialized arrays, each downcast to the smallest lossless type. A task
processes a *tile* of several shards and several blocks, and keeps only the top k results per query.
"""

import io
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.arrays import downcast
from quotelake.llm.frames import Workspace, group_round_robin
from quotelake.operators.ranking import top_per_key

SHARD_ROWS = 8192
QUERY_BLOCK_ROWS = 8192

# Size limits for each side of a tile. They bound a task's memory and the work lost if it fails.
TILE_SIDE_BYTES = 64 << 20
TILE_SIDE_ROWS = 16

SHARD_SCHEMA = "shard int, n_bytes long, arrays binary"

_RESULT_BYTES = 24

Arrays = dict[str, np.ndarray]


class TopKAccumulator:
    """Track the `k` highest-scoring vectors for each query in a block, excluding self-matches.

    A vector that scores below a query's entry in `floors` can no longer enter its top `k`.
    """

    def __init__(self, query_ids: np.ndarray, k: int):
        self.query_ids = query_ids.astype(np.int64)
        self.k = k
        self.floors = np.full(len(query_ids), -np.inf)
        self._ids = [np.empty(0, np.int64)] * len(query_ids)
        self._scores = [np.empty(0, np.int64)] * len(query_ids)

    def offer(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        non_self_mask = ids != self.query_ids[query]
        ids = np.concatenate([self._ids[query], ids[non_self_mask]])
        scores = np.concatenate([self._scores[query], scores[non_self_mask]])
        top_indices = np.lexsort((ids, -scores))[: self.k]
        self._ids[query], self._scores[query] = ids[top_indices], scores[top_indices]
        if len(top_indices) == self.k:
            self.floors[query] = scores[top_indices[-1]]

    def table(self) -> pa.Table:
        return pa.table(
            {
                "query_id": np.repeat(self.query_ids, [len(ids) for ids in self._ids]),
                "vec_id": np.concatenate(self._ids),
                "score": np.concatenate(self._scores),
            }
        )


def filter_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id` and `vector`, dropping rows with a null ID or any null or non-finite component."""
    [(_, dtype)] = embeddings.select("embedding").dtypes
    dtype = dtype if dtype == "array<float>" else "array<double>"
    vectors = embeddings.selectExpr(
        "CAST(vec_id AS long) AS vec_id", f"CAST(embedding AS {dtype}) AS vector"
    )
    return vectors.filter(
        F.isnotnull("vec_id") & F.forall("vector", lambda x: F.abs(x) < math.inf)
    )


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Keep the lexicographically smallest vector for each `vec_id`."""
    return top_per_key(vectors, ["vec_id"], ["vector"], 1).drop("rank")


def as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Return a float64 matrix with one row per vector, zero-padded to the longest vector."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def pad_or_truncate(matrix: np.ndarray, width: int) -> np.ndarray:
    """Truncate or zero-pad each row to `width` columns."""
    return np.pad(matrix[:, :width], [(0, 0), (0, max(width - matrix.shape[1], 0))])


def build_shards(
    vectors: DataFrame, encode: Callable[[np.ndarray], Arrays], shard_rows: int
) -> DataFrame:
    """Hash-partition vectors by ID, storing each shard's `ids` with the output of `encode` on its matrix."""

    def serialize_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        packed = _serialize_arrays(
            {"ids": rows["vec_id"].to_numpy(), **encode(as_matrix(rows["vector"]))}
        )
        return pa.table(
            {"shard": rows["shard"][:1], "n_bytes": [len(packed)], "arrays": [packed]}
        )

    num_shards = max(math.ceil(vectors.count() / shard_rows), 1)
    sharded = deduplicate_by_id(vectors).withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(num_shards)).cast("int")
    )
    shards = group_round_robin(sharded, "shard", num_shards).applyInArrow(
        serialize_shard, SHARD_SCHEMA
    )
    return Workspace(vectors.sparkSession, "index").keep(shards)


def search_shards(
    shards: DataFrame,
    queries: DataFrame,
    encode: Callable[[np.ndarray], Arrays],
    search: Callable[[Arrays, Arrays, TopKAccumulator], None],
    k: int,
    score_type: str,
) -> DataFrame:
    """Run `search` on every (shard, query block) pair and return the ranked top `k` results per query.

    Each block stores the output of `encode` on its queries. Neither side is broadcast.
    """
    if k < 1:
        raise ValueError("k must be positive.")

    def search_tile(tile_shards: pa.Table, tile_blocks: pa.Table) -> pa.Table:
        if not (len(tile_shards) and len(tile_blocks)):
            return pa.table({})
        searches = [
            (block, TopKAccumulator(block["ids"], k))
            for block in map(_deserialize_arrays, tile_blocks["arrays"])
        ]
        for shard in map(_deserialize_arrays, tile_shards["arrays"]):
            for block, top_k in searches:
                search(shard, block, top_k)
        return pa.concat_tables(top_k.table() for _, top_k in searches)

    blocks = build_shards(queries, encode, QUERY_BLOCK_ROWS)
    parallelism = shards.sparkSession.sparkContext.defaultParallelism
    grid_rows = _count_tiles(shards, parallelism)
    grid_cols = _count_tiles(
        blocks, math.ceil(parallelism / grid_rows), QUERY_BLOCK_ROWS * k * _RESULT_BYTES
    )
    num_tiles = grid_rows * grid_cols
    row_tiles = f"sequence(shard % {grid_rows} * {grid_cols}, (shard % {grid_rows} + 1) * {grid_cols} - 1)"
    column_tiles = f"sequence(shard % {grid_cols}, {num_tiles - 1}, {grid_cols})"
    shards_by_tile = group_round_robin(
        shards.selectExpr("arrays", f"explode({row_tiles}) AS tile"), "tile", num_tiles
    )
    blocks_by_tile = group_round_robin(
        blocks.selectExpr("arrays", f"explode({column_tiles}) AS tile"),
        "tile",
        num_tiles,
    )
    candidates = shards_by_tile.cogroup(blocks_by_tile).applyInArrow(
        search_tile, f"query_id long, vec_id long, score {score_type}"
    )
    ranked = top_per_key(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _count_tiles(df: DataFrame, target_splits: int, result_bytes: int = 0) -> int:
    """Return the number of splits for the shards or blocks, aiming for `target_splits` within the tile limits."""
    count, max_bytes = df.selectExpr("count(*)", "coalesce(max(n_bytes), 1)").first()
    rows_per_tile = max(
        min(TILE_SIDE_BYTES // (max_bytes + result_bytes), TILE_SIDE_ROWS), 1
    )
    return max(math.ceil(count / rows_per_tile), min(count, target_splits), 1)


def _serialize_arrays(arrays: Arrays) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **{name: downcast(values) for name, values in arrays.items()})
    return buffer.getvalue()


def _deserialize_arrays(packed: pa.BinaryScalar) -> Arrays:
    with np.load(io.BytesIO(packed.as_py())) as arrays:
        return dict(arrays)
