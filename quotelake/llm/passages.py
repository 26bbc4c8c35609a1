"""Split a block of texts into candidate duplicate passages, each with a partition key (`home`).

A *window* is a substring of the minimum match length, and its *anchor* (minimizer) is the smallest hash
of its shorter substrings. Identical windows share an anchor, so a window whose anchor occurs once in the
corpus is unique. Any other window's key depends only on its bytes, so identical windows are co-located:

- A rare anchor is keyed by the corpus page where it first occurs. Adjacent windows of a duplicated
  text therefore share a key and are shuffled as one passage.
- A common anchor is used as the key itself, which spreads a heavily duplicated text over many keys.
- Each window of a hot anchor is keyed by its own hash, however many contexts the anchor appears in.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quotelake.llm.arrays import flatten, expand_ranges, mix64

MAX_OWNER_ID = np.iinfo(np.int64).max
PAGE_BYTES = 4096

# Log2 occurrence counts above which an anchor is treated as common or hot, respectively.
COMMON_LEVEL = 6
CROWDED_LEVEL = 14

_MAX_RUN = 256
_CACHED_BYTES = 1 << 15


@dataclass(frozen=True)
class Runs:
    """Runs of consecutive windows, each with a start offset, a window count and a shared key."""

    starts: np.ndarray
    counts: np.ndarray
    keys: np.ndarray

    def __getitem__(self, selector: np.ndarray) -> "Runs":
        return Runs(self.starts[selector], self.counts[selector], self.keys[selector])

    def __add__(self, other: "Runs") -> "Runs":
        return Runs(*map(np.append, vars(self).values(), vars(other).values()))


def hash_substrings(
    text: np.ndarray, length: int, at: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Hash every substring of `length` bytes, or only those starting at the positions in `at`."""
    padded = np.append(text, np.zeros(8, np.uint8))
    count = max(len(text) - length + 1, 0)
    words = np.ndarray(len(text), "<u8", padded, strides=1)
    hashes = np.uint64(length)
    for offset in range(0, length, 8):
        word = words[offset : offset + count][at]
        hashes = hashes ^ (
            word if length - offset >= 8 else word & (256 ** (length - offset) - 1)
        )
        hashes *= 0x9E3779B97F4A7C15
        hashes ^= hashes >> 29
    return hashes


def find_canonical_indices(texts: pa.Array, owner_ids: np.ndarray) -> np.ndarray:
    """For each text, return the index of the identical text with the smallest owner id."""
    codes = texts.dictionary_encode().indices.to_numpy()
    order = np.lexsort((owner_ids, codes))
    return order[np.searchsorted(codes[order], codes)]


class Block:
    """The texts of a block of documents, concatenated into one byte buffer."""

    def __init__(self, docs: pa.Table, window_size: int):
        self.text, self.offsets = flatten(docs["text"])
        self.window = window_size
        self._owners = docs["doc_id"].fill_null(MAX_OWNER_ID).to_numpy()

    def documents_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def owners(self, runs: Runs) -> np.ndarray:
        return self._owners[self.documents_at(runs.starts)]

    def passages(self, runs: Runs) -> pa.Array:
        text = self.text.tobytes()
        ends = runs.starts + runs.counts + self.window - 1
        return pa.array(
            [
                text[start:end]
                for start, end in zip(runs.starts.tolist(), ends.tolist())
            ],
            pa.binary(),
        )

    def anchored_runs(self, anchor_length: int) -> Runs:
        """Group each document's windows into bounded-length runs keyed by their shared anchor."""
        change_positions, anchors = self._anchor_changes(
            min(anchor_length, self.window)
        )
        start_limits = np.maximum(self.offsets[1:] - self.window + 1, self.offsets[:-1])
        boundaries = np.sort(
            np.concatenate([change_positions, self.offsets, start_limits]),
            kind="stable",
        )
        starts = boundaries[:-1]
        counts = np.diff(boundaries)
        starts = starts[counts > 0]
        counts = counts[counts > 0]
        n_chunks = -(-counts // _MAX_RUN) * (
            starts < start_limits[self.documents_at(starts)]
        )
        ends = np.repeat(starts + counts, n_chunks)
        starts = np.repeat(starts, n_chunks) + _MAX_RUN * expand_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        keys = mix64(anchors[np.searchsorted(change_positions, starts, "right") - 1])
        return Runs(starts, np.minimum(ends - starts, _MAX_RUN), keys)

    def single_windows(self, runs: Runs) -> Runs:
        """Split runs into individual windows, each keyed by its own hash."""
        starts = expand_ranges(runs.starts, runs.counts)
        return Runs(
            starts,
            np.ones_like(starts),
            hash_substrings(self.text, self.window, starts),
        )

    def _anchor_changes(self, anchor_length: int) -> tuple[np.ndarray, np.ndarray]:
        change_positions = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        hashes_per_window = self.window - anchor_length + 1
        for start in range(0, len(self.text) - self.window + 1, _CACHED_BYTES):
            min_hashes = hash_substrings(
                self.text[start : start + _CACHED_BYTES + self.window - 1],
                anchor_length,
            )
            covered = 1
            while covered < hashes_per_window:
                step = min(covered, hashes_per_window - covered)
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                covered = covered + step
            change_indices = np.flatnonzero(
                np.append(True, min_hashes[1:] != min_hashes[:-1])
            )
            change_positions.append(start + change_indices)
            anchors.append(min_hashes[change_indices])
        return np.concatenate(change_positions), np.concatenate(anchors)


def merge_adjacent_runs(runs: Runs) -> Runs:
    """Merge contiguous runs that have the same key."""
    is_first = np.ones(len(runs.starts), bool)
    is_first[1:] = (runs.starts[1:] != (runs.starts + runs.counts)[:-1]) | (
        runs.keys[1:] != runs.keys[:-1]
    )
    return Runs(
        runs.starts[is_first],
        np.add.reduceat(runs.counts, np.flatnonzero(is_first)),
        runs.keys[is_first],
    )
