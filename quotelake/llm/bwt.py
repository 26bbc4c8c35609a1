"""Longest common prefix (LCP) arrays, computed from the Burrows-Wheeler transform (BWT) up to a threshold.

See Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on the
Burrows-Wheeler transform" (2013). The text is treated as cyclic, so it needs no end-of-text sentinel.
"""

import numpy as np

from quotelake.llm.arrays import expand_ranges


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted by at least the first `depth` bytes of each suffix.

    Backward extension of patterns up to that length doesn't require a full sort. Each pass packs
    as many ranks from the previous pass as fit into a 64-bit sort key.
    """
    ranks = text.astype(np.uint64)
    rank_bits = 8
    prefix_length = 1
    while True:
        ranks_per_key = min(64 // rank_bits, -(-depth // prefix_length))
        keys = ranks
        for i in range(1, ranks_per_key):
            keys = keys << rank_bits | np.roll(ranks, -i * prefix_length)
        order = np.argsort(keys)
        prefix_length *= ranks_per_key
        if prefix_length >= depth:
            return order
        keys = keys[order]
        ranks[order] = np.cumsum(
            np.append(False, keys[1:] != keys[:-1]), dtype=np.uint64
        )
        rank_bits = max(int(ranks[order[-1]]).bit_length(), 1)


def compute_lcp_array(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Compute the LCP length of each suffix array row with the previous row, capped at `threshold`.

    Rows that start with the same pattern form an interval. Pass `n` extends intervals one byte to
    the left and assigns `n` to each right boundary reached for the first time. Only those intervals
    are extended again. Boundaries that are never reached have an LCP of at least `threshold`.
    """
    size = len(bwt)
    order = np.argsort(bwt, kind="stable").astype(np.int32)
    same_byte = bwt[order[1:]] == bwt[order[:-1]]
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[order] = np.arange(size, dtype=np.int32)
    prev_occurrence[order] = np.append(-1, np.where(same_byte, order[:-1], -1))
    next_occurrence[order] = np.append(np.where(same_byte, order[1:], size), size)

    lcp = np.full(size + 1, threshold, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([size], np.int32)
    for length in range(threshold):
        widths = ends - starts
        rows = expand_ranges(starts, widths)
        # A byte's first and last occurrences in an interval bound the interval's extension by that byte.
        # Extensions don't overlap, so sorting pairs up their boundaries.
        first_rows = rows.compress(
            prev_occurrence.take(rows) < np.repeat(starts, widths)
        )
        last_rows = rows.compress(next_occurrence.take(rows) >= np.repeat(ends, widths))
        starts = np.sort(lf_mapping.take(first_rows))
        ends = np.sort(lf_mapping.take(last_rows)) + 1
        unvisited = lcp.take(ends) == threshold
        starts = starts.compress(unvisited)
        ends = ends.compress(unvisited)
        if not len(ends):
            break
        lcp[ends] = length
    return lcp[:size]


def find_min_owners(text: np.ndarray, owners: np.ndarray, length: int) -> np.ndarray:
    """For each position, return the minimum owner over all occurrences of its `length`-byte substring."""
    suffix_array = build_suffix_array(text, length)
    starts = np.flatnonzero(compute_lcp_array(text[suffix_array - 1], length) < length)
    min_owners = np.empty_like(owners)
    interval_mins = np.minimum.reduceat(owners[suffix_array], starts)
    min_owners[suffix_array] = np.repeat(
        interval_mins, np.diff(starts, append=len(text))
    )
    return min_owners
