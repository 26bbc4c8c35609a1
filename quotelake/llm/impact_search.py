"""Exact top-k integer inner product search, using score-at-a-time traversal of an impact-ordered index.

A *segment* is the posting list of vectors that share a value, its *impact*, in one dimension. Segments
are stored and scanned by descending absolute impact, for a batch of queries at a time. A query
terminates early once bounds on the remaining segments leave only a few top-k candidates, which are
rescored exactly. See Anh and Moffat, "Pruned query evaluation using pre-computed impacts" (2006).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from quotelake.llm import vectors
from quotelake.llm.arrays import run_offsets

_QUERY_BATCH_SIZE = 64
_RESCORED_PER_RESULT = 16


@dataclass(frozen=True)
class ImpactIndex:
    shards: DataFrame
    scale: int


def build_impact_index(
    embeddings: DataFrame, scale: int = 64, shard_rows: int = vectors.SHARD_ROWS
) -> ImpactIndex:
    """Index each `embedding` by `vec_id`, quantising each component x to floor(scale * x).

    Skips null vectors and those with a null id, a null or non-finite component, or a norm large enough
    (2 ** 31 after scaling) to risk overflowing a 64-bit score. Duplicate ids resolve to the vector
    that sorts first. Shorter vectors are zero-padded.
    """
    build_fn = partial(_build_shard, scale=scale)
    return ImpactIndex(
        vectors.build_shards(
            _filter_valid_vectors(embeddings, scale), build_fn, shard_rows
        ),
        scale,
    )


def search_impact_index(
    index: ImpactIndex, queries: DataFrame, k: int = 20
) -> DataFrame:
    """Return up to `k` top-scoring matches per query as `query_id`, `rank`, `vec_id` and `score`.

    Queries are validated and quantised like indexed vectors, and never match their own id. Ties are
    broken by the smaller id.
    """
    valid_queries = _filter_valid_vectors(queries, index.scale)
    quantise_fn = partial(_quantise, scale=index.scale)
    return vectors.search_shards(
        index.shards, valid_queries, quantise_fn, _search_shard, k, "long"
    )


def _filter_valid_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    squared_norm = "aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)"
    return vectors.filter_finite_vectors(embeddings).filter(
        f"pow({scale:d}, 2) * {squared_norm} < pow(2, 62)"
    )


def _quantise(matrix: np.ndarray, scale: int) -> vectors.Arrays:
    return {"forward": np.floor(scale * matrix).astype(np.int64)}


def _build_shard(matrix: np.ndarray, scale: int) -> vectors.Arrays:
    forward = _quantise(matrix, scale)["forward"]
    dimensions, postings = np.nonzero(forward.T)
    impacts = forward[postings, dimensions]
    order = np.lexsort((impacts, -np.abs(impacts)))
    dimensions = dimensions[order]
    impacts = impacts[order]
    offsets = run_offsets(impacts * forward.shape[1] + dimensions)
    return {
        "forward": forward,
        "dimensions": dimensions[offsets[:-1]],
        "impacts": impacts[offsets[:-1]],
        "offsets": offsets,
        "postings": postings[order],
    }


def _build_impact_bands(
    shard: vectors.Arrays, forward: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Group segments into power-of-two impact bands, each paired with the vectors' residual norms.

    A band is a dimension-by-vector matrix, so one multiplication updates the accumulators of many
    queries. A residual norm is the L2 norm of the components not yet scanned after that band.
    """
    bands = []
    squared_residuals = (forward**2).sum(axis=1)
    band_offsets = run_offsets(np.frexp(shard["impacts"])[1])
    for start, end in zip(band_offsets[:-1], band_offsets[1:]):
        offsets = shard["offsets"][start : end + 1]
        postings = shard["postings"][offsets[0] : offsets[-1]]
        dimensions = np.repeat(shard["dimensions"][start:end], np.diff(offsets))
        impacts = np.repeat(shard["impacts"][start:end], np.diff(offsets))
        band = np.zeros(forward.shape[::-1], np.float32)
        band[dimensions, postings] = impacts
        np.subtract.at(squared_residuals, postings, impacts**2)
        bands.append((band, np.sqrt(squared_residuals).astype(np.float32)))
    return bands


def find_top_k_candidates(
    queries: np.ndarray,
    bands: list[tuple[np.ndarray, np.ndarray]],
    vector_norms: np.ndarray,
    k: int,
    thresholds: np.ndarray | float = -np.inf,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each query's index with the indices of the vectors that may be in its top `k`.

    Queries are normalised to unit length, so the remaining segments change a vector's score by at most
    its residual norm. A vector is pruned once `k` others are guaranteed to score higher, or if it
    cannot reach the query's entry in `thresholds`, a score already achieved in other shards.
    """
    norms = np.linalg.norm(queries, axis=1).clip(min=1)
    weights = (queries / norms[:, None]).astype(np.float32)
    thresholds = (thresholds / norms).astype(np.float32)
    tolerance = (
        vector_norms * (queries.shape[1] + len(bands) + 8) * np.finfo(np.float32).eps
    ).astype(np.float32)
    active = np.arange(len(queries))
    scores = np.zeros((len(queries), len(vector_norms)), np.float32)
    is_candidate = np.ones(scores.shape, bool)
    kth = max(len(vector_norms) - k, 0)
    for band, residuals in bands:
        scores += weights[active] @ band
        lower_bounds = scores - (residuals + tolerance)
        lower_bounds.partition(kth, axis=1)
        is_candidate = (
            scores + (residuals + tolerance)
            >= np.maximum(lower_bounds[:, kth], thresholds[active])[:, None]
        )
        is_done = np.count_nonzero(is_candidate, axis=1) <= _RESCORED_PER_RESULT * k
        if is_done.any():
            yield from zip(active[is_done], map(np.flatnonzero, is_candidate[is_done]))
            active = active[~is_done]
            scores = scores[~is_done]
            is_candidate = is_candidate[~is_done]
        if not len(active):
            return
    yield from zip(active, map(np.flatnonzero, is_candidate))


def _search_shard(
    shard: vectors.Arrays, block: vectors.Arrays, best: vectors.TopKAccumulator
) -> None:
    shard = {name: values.astype(np.int64) for name, values in shard.items()}
    ids, forward = shard["ids"], shard["forward"]
    bands = _build_impact_bands(shard, forward)
    norms = np.linalg.norm(forward, axis=1)
    for start in range(0, len(block["ids"]), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        queries = vectors.pad_or_truncate(
            block["forward"][batch], forward.shape[1]
        ).astype(np.int64)
        # Request k + 1 because one of the top matches may be the query itself.
        for query_idx, candidates in find_top_k_candidates(
            queries, bands, norms, best.k + 1, best.floors[batch]
        ):
            best.offer(
                start + query_idx,
                ids[candidates],
                forward[candidates] @ queries[query_idx],
            )
