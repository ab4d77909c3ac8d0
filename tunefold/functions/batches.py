"""Vectorised conversion of array columns between Arrow and NumPy, and record batch resizing."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a float64 matrix."""
    values = vectors.flatten().to_numpy().astype(np.float64, copy=False)
    return values.reshape(len(vectors), len(values) // len(vectors))


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list."""
    return lists.value_lengths().to_numpy()


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` into consecutive slices of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches so that every output batch except the last is at least ``min_bytes``."""
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= min_bytes:
            yield _drain_batches(buffer)
            n_bytes = 0
    if buffer:
        yield _drain_batches(buffer)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most about ``max_bytes``, releasing unused Arrow memory after each batch."""
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * max_bytes // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(start, rows_per_slice)
        pa.default_memory_pool().release_unused()


def _drain_batches(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the batches and clear ``buffer`` to avoid holding two copies of the rows in memory."""
    combined = pa.concat_batches(buffer)
    buffer.clear()
    return combined
