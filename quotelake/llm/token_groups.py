"""Build and compare the columns of a token-group matrix: groups of similar sets with their token unions.

See Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (VLDB 2021).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quotelake.llm.arrays import (
    batches,
    flatten,
    lengths_to_offsets,
    expand_ranges,
    run_offsets,
)

MAX_MEMBERS = 256
MAX_TOKENS = 1 << 18

GROUP_SCHEMA = "group long, nodes array<long>, sizes array<long>, probes array<long>, tokens binary, holds binary"

_COLUMN_BATCH_SIZE = 1 << 14


def form_groups(sorted_sets: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split sets into size-bounded groups within each `family`. The input must be sorted by `family`."""
    for batch in sorted_sets:
        tokens, offsets = flatten(batch["tokens"], np.int64)
        nodes, sizes, n_probes = (
            batch[name].to_numpy() for name in ("node", "n_shingles", "n_probes")
        )
        cumulative_cost = lengths_to_offsets(
            np.maximum(np.diff(offsets), MAX_TOKENS // MAX_MEMBERS)
        )
        family_offsets = run_offsets(batch["family"].to_numpy())
        groups = []
        for start, end in zip(family_offsets[:-1], family_offsets[1:]):
            for first, last in start + np.array(
                list(batches(cumulative_cost[start : end + 1], MAX_TOKENS))
            ):
                union, columns = np.unique(
                    tokens[offsets[first] : offsets[last]], return_inverse=True
                )
                membership = np.zeros((last - first, len(union)), bool)
                membership[
                    np.repeat(
                        np.arange(last - first), np.diff(offsets[first : last + 1])
                    ),
                    columns,
                ] = True
                groups.append(
                    {
                        "group": nodes[first],
                        "nodes": nodes[first:last],
                        "sizes": sizes[first:last],
                        "probes": np.unique(
                            tokens[
                                expand_ranges(offsets[first:last], n_probes[first:last])
                            ]
                        ),
                        "tokens": union.tobytes(),
                        "holds": np.packbits(membership, axis=1).tobytes(),
                    }
                )
        if groups:
            yield pa.RecordBatch.from_pylist(groups)


@dataclass(frozen=True)
class Group:
    """A group's member IDs, set sizes, token union and bit-packed member-by-token matrix."""

    nodes: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    bits: np.ndarray

    @classmethod
    def read(cls, record: pa.StructScalar) -> "Group":
        nodes = record["nodes"].values.to_numpy()
        sizes = record["sizes"].values.to_numpy()
        bits = np.frombuffer(record["holds"].as_buffer(), np.uint8).reshape(
            len(nodes), -1
        )
        return cls(
            nodes, sizes, np.frombuffer(record["tokens"].as_buffer(), np.int64), bits
        )

    def holds(self, columns: np.ndarray) -> np.ndarray:
        return np.unpackbits(self.bits, axis=1).take(columns, axis=1)


def compute_similarities(
    queries: Group, target: Group, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate queries and their Jaccard similarity to each target member (0 below the threshold).

    A query's overlap with any member is at most its overlap with the group's token union. Together
    with the smallest member's size, this bounds the similarity, so queries that can't reach the
    threshold are pruned before the target's membership matrix is unpacked.
    """
    _, query_cols, target_cols = np.intersect1d(
        queries.tokens, target.tokens, assume_unique=True, return_indices=True
    )
    query_bits = queries.holds(query_cols)
    max_overlap = query_bits.sum(axis=1, dtype=np.int64)
    is_candidate = 100 * max_overlap >= percent * (
        queries.sizes + np.maximum(target.sizes.min() - max_overlap, 0)
    )
    if not is_candidate.any():
        return queries.nodes[:0], np.zeros((0, len(target.nodes)))

    query_bits, target_bits = query_bits[is_candidate], target.holds(target_cols)
    overlap = np.zeros((len(query_bits), len(target_bits)), np.int64)
    for start in range(0, len(query_cols), _COLUMN_BATCH_SIZE):
        left, right = (
            bits[:, start : start + _COLUMN_BATCH_SIZE].astype(np.float32)
            for bits in (query_bits, target_bits)
        )
        overlap += (left @ right.T).astype(np.int64)
    union = queries.sizes[is_candidate, None] + target.sizes - overlap
    return queries.nodes[is_candidate], np.where(
        100 * overlap >= percent * union, overlap / union, 0.0
    )


def all_links(queries: Group, target: Group, percent: int) -> dict[str, np.ndarray]:
    """Return each pair that meets the similarity threshold once, across two groups or within one."""
    nodes, similarity = compute_similarities(queries, target, percent)
    if queries.nodes[0] == target.nodes[0]:
        similarity = similarity * (nodes[:, None] < target.nodes)
    rows, columns = np.nonzero(similarity)
    return {
        "node": nodes[rows],
        "other": target.nodes[columns],
        "similarity": similarity[rows, columns],
    }


def spanning_links(
    queries: Group, target: Group, percent: int
) -> dict[str, np.ndarray]:
    """Return at most one edge per member, preserving the connected components of `all_links`."""
    nodes, similarity = compute_similarities(queries, target, percent)
    adjacency = similarity > 0
    sentinel = np.iinfo(np.int64).max
    query_labels, target_labels = nodes, target.nodes
    while adjacency.any():
        target_labels = np.minimum(
            target_labels,
            np.where(adjacency, query_labels[:, None], sentinel).min(axis=0),
        )
        updated_labels = np.minimum(
            query_labels, np.where(adjacency, target_labels, sentinel).min(axis=1)
        )
        if (updated_labels == query_labels).all():
            break
        query_labels = updated_labels
    members = np.append(nodes, target.nodes)
    labels = np.append(query_labels, target_labels)
    return {"node": members[members != labels], "other": labels[members != labels]}
