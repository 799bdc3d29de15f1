"""Utilities for reshaping Arrow batches to keep per-task memory bounded."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# Fixed per-row overhead, so that batches of empty texts are also split.
ROW_BYTES = 256


def split_batches_by_bytes(
    batches: Batches, max_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with roughly `max_bytes` of ``text`` each."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + ROW_BYTES
        )
        _, start_offsets = np.unique(
            (np.cumsum(row_sizes) - row_sizes) // max_bytes, return_index=True
        )
        for start, end in pairwise([*start_offsets, batch.num_rows]):
            yield batch.slice(start, end - start)


def rebatch_by_group(
    batches: Batches, keys: Sequence[str], min_rows: int = 1
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows so that no group spans two batches. Input must be sorted by `keys`, which must be non-null.

    Yields each batch with its group offsets. Small groups share a batch to avoid the overhead of
    one Python call per group. The caller must ensure that group sizes are bounded.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            combined = pa.concat_batches(buffer)
            offsets = _find_group_offsets(combined, keys)[:-1]
            buffer = [combined.slice(offsets[-1])]
            if offsets[-1]:
                yield combined.slice(0, offsets[-1]), offsets
    if sum(map(len, buffer)):
        combined = pa.concat_batches(buffer)
        yield combined, _find_group_offsets(combined, keys)


def flatten_list_column(list_column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a list column. Null lists are treated as empty."""
    lengths = pc.list_value_length(list_column).fill_null(0).to_numpy()
    return list_column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_list_column(values: np.ndarray, lengths: Sequence[int] | np.ndarray) -> pa.Array:
    """Build a list column from flat `values` and per-row `lengths`."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def matrix_to_list_column(matrix: np.ndarray) -> pa.Array:
    """Convert `matrix` to a list column with one list per row."""
    return to_list_column(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_matrix(
    list_column: pa.Array, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert a list column to a matrix, truncating or zero-padding each row to `width`."""
    values, offsets = flatten_list_column(list_column)
    lengths = np.diff(offsets)
    if (lengths == width).all():
        return values.reshape(len(list_column), width).astype(dtype)
    row_indices, col_indices = expand_run_indices(lengths)
    matrix = np.zeros((len(list_column), width), dtype)
    matrix[row_indices[col_indices < width], col_indices[col_indices < width]] = values[
        col_indices < width
    ]
    return matrix


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run `lengths` to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_run_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run `lengths`, return each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def _find_group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    key_changes = [
        pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
        for key in keys
    ]
    return np.concatenate(
        [[0], np.flatnonzero(np.any(key_changes, axis=0)) + 1, [batch.num_rows]]
    )
