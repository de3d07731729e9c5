"""Conversions between Arrow columns of equal-length arrays and NumPy matrices, for use inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

Arrays = dict[str, np.ndarray]


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column without nulls to a vector, or to a matrix if it holds equal-length lists."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into zero-copy slices of at most ``max_rows`` rows."""
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def batch_to_numpy(batch: pa.RecordBatch) -> Arrays:
    """Convert a batch to a dict of NumPy arrays keyed by column name."""
    return {name: to_numpy(batch[name]) for name in batch.column_names}


def to_list_array(
    matrix: np.ndarray, is_null: np.ndarray | None = None
) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one list per row."""
    num_rows, width = matrix.shape
    lists = pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
    return (
        lists
        if is_null is None
        else lists.take(pa.array(np.arange(num_rows), mask=is_null))
    )
