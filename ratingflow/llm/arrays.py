"""Conversions between Arrow batches and flat NumPy arrays within a Spark task.

A ragged column is stored as flat ``values`` plus ``offsets``: item ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def flatten_bytes(array: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary column. The column must not contain nulls."""
    array = array.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    if len(array) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(array: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list column, treating null lists as empty."""
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    return array.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        array.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of each segment of ``values``."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def find_run_offsets(
    first_column: np.ndarray, *other_columns: np.ndarray
) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(first_column) + 1, bool)
    is_boundary[1:-1] = first_column[1:] != first_column[:-1]
    for column in other_columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return is_boundary.nonzero()[0]


def collect_by_key(table: pa.Table, key: str) -> pa.Table:
    """Group by ``key`` and collect the other columns into lists, which are far cheaper to shuffle than many rows."""
    table = table.sort_by(key)
    offsets = find_run_offsets(table[key].to_numpy())
    list_columns = {
        name: to_list_array(table[name].combine_chunks(), offsets)
        for name in table.column_names
        if name != key
    }
    return pa.table({key: table[key].take(offsets[:-1]), **list_columns})


def explode_lists(grouped: pa.Table, key: str) -> pa.Table:
    """Explode the list columns into rows and drop the ``key`` column."""
    return pa.table(
        {
            name: grouped[name].combine_chunks().flatten()
            for name in grouped.column_names
            if name != key
        }
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a big-endian uint64, zero-padded past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def split_by_byte_size(array: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of roughly equal byte size, each at most ``max_bytes`` plus one item."""
    offsets = flatten_bytes(array)[1]
    total_bytes = int(offsets[-1]) + 1
    num_slices = -(-total_bytes // max_bytes)
    for start, end in pairwise(
        find_run_offsets(offsets[:-1] * num_slices // total_bytes)
    ):
        yield array[start:end]
