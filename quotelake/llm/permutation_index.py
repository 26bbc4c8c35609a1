"""Approximate maximum inner product search using a permutation index.

Each vector is encoded as a ranked list of its nearest pivots and stored, with the rank, in each pivot's
posting list. A query reads the posting lists of its own nearest pivots, ranks vectors by Spearman's
footrule distance between the two permutations, and reranks the top candidates by exact inner product.
See Amato and Savino, "Approximate similarity search in metric spaces using inverted files" (2008).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm import vectors
from quotelake.llm.arrays import lengths_to_offsets
from quotelake.llm.frames import is_bottom_k_candidate

_SAMPLE_PER_PIVOT = 8
_VECTOR_BATCH_SIZE = 1024


@dataclass(frozen=True)
class PermutationIndex:
    """A sharded inverted index, its unit-norm pivots, and the number of pivots stored per vector."""

    shards: DataFrame
    pivots: np.ndarray
    depth: int


def build_permutation_index(
    embeddings: DataFrame,
    pivots: int = 1024,
    depth: int = 96,
    shard_rows: int = vectors.SHARD_ROWS,
) -> PermutationIndex:
    """Index each `embedding` by `vec_id` under its `depth` nearest pivots, out of `pivots` in total.

    Pivots are selected by farthest-point sampling from a bounded sample: eight rows per pivot, chosen by
    id hash. Vectors that are null, zero, or contain a null or non-finite component are excluded, as are
    rows with a null id. Duplicate ids are resolved by keeping the smallest vector. Shorter vectors are
    zero-padded.
    """
    valid = _filter_valid_vectors(embeddings)
    id_hash = F.xxhash64("vec_id")
    sample_size = _SAMPLE_PER_PIVOT * pivots
    n_vectors = valid.agg(F.approx_count_distinct("vec_id")).first()[0]
    sample = vectors.deduplicate_by_id(
        valid.filter(is_bottom_k_candidate(id_hash, sample_size, n_vectors))
    )
    sample = sample.orderBy(id_hash).limit(sample_size).toArrow().sort_by("vec_id")
    pivot_vectors = _select_farthest_pivots(vectors.as_matrix(sample["vector"]), pivots)
    depth = min(depth, len(pivot_vectors))
    build = partial(_build_shard, pivots=pivot_vectors, depth=depth)
    return PermutationIndex(
        vectors.build_shards(valid, build, shard_rows), pivot_vectors, depth
    )


def search_permutation_index(
    index: PermutationIndex, queries: DataFrame, k: int = 20, rerank: int = 25
) -> DataFrame:
    """Return up to `k` approximate nearest neighbours per query: `query_id`, `rank`, `vec_id`, `score`.

    Each shard scores its top `rerank * k` candidates by footrule distance, including any ties at the
    cutoff. The score is the exact inner product in double precision, with ties broken by the smaller
    id. Queries are preprocessed like the indexed vectors, and never match their own id.
    """
    encode = partial(_encode_permutations, pivots=index.pivots, depth=index.depth)
    search = partial(_search_shard, reranked=max(rerank, 1) * k)
    return vectors.search_shards(
        index.shards, _filter_valid_vectors(queries), encode, search, k, "double"
    )


def recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth (`query_id`, `vec_id`) pairs retrieved, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    joined = ground_truth.select(join_keys).join(
        results.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    return joined.agg(F.expr("coalesce(avg(coalesce(hit, 0)), 1D)")).first()[0]


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    return vectors.filter_finite_vectors(
        embeddings.filter("exists(embedding, x -> x != 0)")
    )


def _select_farthest_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-point sampling on directions, so that duplicate vectors yield one pivot."""
    sample = sample / np.abs(sample).max(axis=1, keepdims=True)
    directions = (sample / np.linalg.norm(sample, axis=1, keepdims=True)).astype(
        np.float32
    )
    selected = []
    max_similarity = np.full(len(sample), -np.inf)
    for _ in range(min(n_pivots, len(sample))):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, np.einsum("ij,j", directions, directions[selected[-1]])
        )
    return directions[selected]


def _nearest_pivots(matrix: np.ndarray, pivots: np.ndarray, depth: int) -> np.ndarray:
    permutations = []
    for start in range(0, len(matrix), _VECTOR_BATCH_SIZE):
        distances = (
            -vectors.pad_or_truncate(
                matrix[start : start + _VECTOR_BATCH_SIZE], pivots.shape[1]
            )
            @ pivots.T
        )
        nearest = np.argpartition(distances, depth - 1, axis=1)[:, :depth]
        sort_order = np.take_along_axis(distances, nearest, 1).argsort(axis=1)
        permutations.append(np.take_along_axis(nearest, sort_order, 1))
    return np.concatenate(permutations)


def _encode_permutations(
    matrix: np.ndarray, pivots: np.ndarray, depth: int
) -> vectors.Arrays:
    return {"forward": matrix, "orders": _nearest_pivots(matrix, pivots, depth)}


def _build_shard(matrix: np.ndarray, pivots: np.ndarray, depth: int) -> vectors.Arrays:
    """Build posting lists. `closeness` counts down from `depth` for the nearest pivot; unlisted pivots have 0."""
    pivot_ids = _nearest_pivots(matrix, pivots, depth).ravel()
    postings, ranks = np.divmod(np.argsort(pivot_ids, kind="stable"), depth)
    return {
        "forward": matrix,
        "offsets": lengths_to_offsets(np.bincount(pivot_ids, minlength=len(pivots))),
        "postings": postings,
        "closeness": depth - ranks,
    }


def _search_shard(
    shard: vectors.Arrays,
    block: vectors.Arrays,
    best: vectors.TopKAccumulator,
    reranked: int,
) -> None:
    ids = shard["ids"]
    forward = shard["forward"].astype(np.float64)
    postings, closeness = (
        np.split(shard[name], shard["offsets"][1:-1])
        for name in ("postings", "closeness")
    )
    sizes = np.diff(shard["offsets"])
    norms = np.linalg.norm(forward, axis=1)
    depth = block["orders"].shape[1]
    query_closeness = np.arange(depth, 0, -1, dtype=np.int16)
    max_footrule = depth * (depth + 1)
    expected_footrule = max_footrule - 2 * np.minimum.outer(
        query_closeness, query_closeness
    ).sum() / len(sizes)
    cutoff_index = max(len(ids) - reranked - 1, 0)

    queries = vectors.pad_or_truncate(block["forward"], forward.shape[1]).astype(
        np.float64
    )
    for query_index, pivot_ids in enumerate(block["orders"].tolist()):
        rows = np.concatenate([postings[pivot] for pivot in pivot_ids])
        row_closeness = np.concatenate([closeness[pivot] for pivot in pivot_ids])
        # |a - b| = a + b - 2 min(a, b), so only pivots present in both permutations affect the distance.
        overlap = np.bincount(
            rows,
            np.minimum(row_closeness, np.repeat(query_closeness, sizes[pivot_ids])),
            len(ids),
        )
        footrule = max_footrule - 2 * overlap
        # Scale by the norm: permutations only capture direction, but inner products also grow with magnitude.
        approx_scores = (expected_footrule - footrule) * norms
        candidates = np.flatnonzero(
            approx_scores >= np.partition(approx_scores, cutoff_index)[cutoff_index]
        )
        best.offer(
            query_index,
            ids[candidates],
            (forward[candidates] * queries[query_index]).sum(axis=1),
        )
