"""Convert Arrow list columns to dense matrices within a task, one bounded batch at a time."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ListColumn = pa.Array | pa.ChunkedArray


def split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int = 512
) -> Iterator[pa.RecordBatch]:
    """Split batches so that their dense matrices stay small even with decades of daily columns."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def flatten_lists(lists: ListColumn) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return np.asarray(pc.list_flatten(lists))


def to_dense_matrix(
    labels: ListColumn,
    columns: np.ndarray,
    values: ListColumn | None = None,
    fill_value: float = 0.0,
) -> np.ndarray:
    """Build a matrix with one row per list, placing each value (1 by default) in its label's column.

    `columns` must be sorted and contain every label.
    """
    row_idx = np.repeat(
        np.arange(len(labels)), np.asarray(pc.list_value_length(labels))
    )
    matrix = np.full((len(labels), len(columns)), fill_value)
    matrix[row_idx, np.searchsorted(columns, flatten_lists(labels))] = (
        1.0 if values is None else flatten_lists(values)
    )
    return matrix
