"""Small NumPy and Arrow helpers for the work inside tasks.

Items of different lengths lie end to end in one array, item `i` from `offsets[i]` to `offsets[i + 1]`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def flatten(
    values: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The content of a string or binary column as numbers of `dtype`, with offsets. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    content = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return content, (offsets - offsets[0]) // content.itemsize


def to_binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of `flatten`."""
    ends = pa.py_buffer(np.asarray(offsets, np.int64) * content.itemsize)
    buffers = [None, ends, pa.py_buffer(np.ascontiguousarray(content))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(content: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), content)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions that all the given ranges cover, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_offsets(values: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal values."""
    edges = np.ones(len(values) + 1, bool)
    edges[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(edges)


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of set flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def batches(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of items that are together at most `size` long. A longer item is a range of its own."""
    first = 0
    while first < len(offsets) - 1:
        last = max(
            first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        )
        yield first, last
        first = last


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mixing of unsigned 64-bit values, with the constants of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def downcast(values: np.ndarray) -> np.ndarray:
    """The same numbers in the smallest signed type of their kind that holds them exactly."""
    if values.dtype.kind == "f":
        with np.errstate(over="ignore"):
            singles = values.astype(np.float32)
        return singles if np.array_equal(singles, values) else values
    reach = min(int(values.min(initial=0)), -1 - int(values.max(initial=0)))
    return values.astype(np.min_scalar_type(reach))
