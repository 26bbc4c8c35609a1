"""Apply a NumPy function to each stock's history, for recurrences that SQL can't express."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotelake.operators.execution import spread

# Maps column names to equal-length arrays sorted by date.
History = dict[str, np.ndarray]


def map_histories(
    df: DataFrame, func: Callable[[History], History], schema: str
) -> DataFrame:
    """Apply `func` to each stock's history; `schema` declares the columns that it returns.

    Rows must be unique by `stock_id` and `price_date`, which limits a history to one row per day.
    Each Arrow batch sends many stocks to Python, which is far cheaper than a batch per stock. The
    result also includes `stock_id`, and NaN and NaT are converted to null.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_stock(batches):
            columns = {name: table[name].to_numpy() for name in table.column_names}
            stock_ids, offsets = np.unique(columns["stock_id"], return_index=True)
            results = [
                func({name: values[start:end] for name, values in columns.items()})
                for start, end in pairwise([*offsets, len(table)])
            ]
            row_counts = [len(next(iter(result.values()))) for result in results]
            output_columns = {
                name: pa.array(
                    np.concatenate([result[name] for result in results]),
                    from_pandas=True,
                )
                for name in results[0]
            }
            yield pa.record_batch(
                {"stock_id": np.repeat(stock_ids, row_counts), **output_columns}
            )

    sorted_df = spread(df, "stock_id").sortWithinPartitions("stock_id", "price_date")
    return sorted_df.mapInArrow(process_partition, f"stock_id bigint, {schema}")


def _rebatch_by_stock(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Align sorted batches to stock boundaries by buffering each batch's last stock until the next batch."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        stock_ids = table["stock_id"].to_numpy()
        last_stock_offset = np.searchsorted(stock_ids, stock_ids[-1])
        buffered = table[last_stock_offset:].to_batches()
        if last_stock_offset:
            yield table[:last_stock_offset]
    if buffered:
        yield pa.Table.from_batches(buffered)


def discounted_sums(values: np.ndarray, decay: np.ndarray | float) -> np.ndarray:
    """Compute `sums[t] = values[t] + decay * sums[t - 1]` along the last axis.

    Uses a prefix scan that doubles the lag at each step, which avoids looping over individual days.
    """
    sums = values * np.ones_like(decay)
    for lag in 2 ** np.arange((sums.shape[-1] - 1).bit_length()):
        sums[..., lag:] += decay**lag * sums[..., :-lag]
    return sums
