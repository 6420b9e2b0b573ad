"""Helpers for converting between nested Arrow arrays and flat NumPy arrays inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# BLAS multiplies narrow matrices of up to roughly this many rows without copying them first.
MATMUL_CHUNK_ROWS = 2048


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the last segment's end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.add.accumulate(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_to_2d(values: np.ndarray) -> np.ndarray:
    """Reshape a batch of matrices to 2D by flattening the leading dimensions."""
    return values.reshape(-1, values.shape[-1])


def transposed(values: np.ndarray) -> np.ndarray:
    """Return contiguous transposes of small matrices, faster than views as matmul right operands."""
    return np.ascontiguousarray(values.mT)


def chunked_matmul(
    rows: np.ndarray, matrix: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Compute ``rows @ matrix`` in chunks, for a tall, narrow ``rows`` matrix."""
    if out is None:
        out = np.empty((len(rows), matrix.shape[1]), rows.dtype)
    n_chunks = len(rows) // MATMUL_CHUNK_ROWS + 1
    for i in range(n_chunks):
        chunk = slice(i * len(rows) // n_chunks, (i + 1) * len(rows) // n_chunks)
        np.matmul(rows[chunk], matrix, out=out[chunk])
    return out


def scale_rows(rows: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply each short row by its factor, avoiding NumPy broadcasting's per-row loop overhead."""
    scaled = factors.repeat(rows.shape[-1]).reshape(rows.shape)
    scaled *= rows
    return scaled


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.empty(len(values), bool)
    is_start[:1], is_start[1:] = True, values[1:] != values[:-1]
    return is_start.nonzero()[0]


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to zero."""
    non_empty_idx = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.promote_types(values.dtype, np.int64)
    )
    sums[non_empty_idx] = np.add.reduceat(
        values, offsets[non_empty_idx], dtype=sums.dtype
    )
    return sums


def sum_by_key(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum float rows by key, returning the distinct keys and their sums in no particular order."""
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys.take(order)
    is_boundary = np.ones(len(keys) + 1, bool)
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=is_boundary[1:-1])
    # Reduce only duplicate keys: most keys occur once, and summing costs far more per key than
    # per row.
    is_singleton = is_boundary[:-1] & is_boundary[1:]
    singleton_idx = order.compress(is_singleton)
    dup_idx = order.compress(~is_singleton)
    starts = find_run_starts(keys.take(dup_idx))
    dup_rows = rows.take(dup_idx, axis=0)
    if rows.shape[1] % 2 == 0:
        # Columns are summed one at a time, so view them as complex numbers to halve their count.
        dup_rows = dup_rows.view(np.promote_types(rows.dtype, np.complex64))
    first_idx = np.concatenate([dup_idx.take(starts), singleton_idx])
    sums = rows.take(first_idx, axis=0)
    sums[: len(starts)] = np.add.reduceat(dup_rows, starts).view(rows.dtype)
    return keys.take(first_idx), sums


def unpack_bytes(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy flat view of all values' bytes, and the values' offsets into it."""
    _, offsets_buf, data = values.buffers()
    dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(offsets_buf, dtype)[values.offset :][
        : len(values) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(items: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array with the raw bytes of each segment of ``items`` as one value."""
    offsets_buf = pa.py_buffer(np.asarray(offsets, np.int64) * items.itemsize)
    buffers = [None, offsets_buf, pa.py_buffer(items.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the offsets of each list within ``lists.flatten()``."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def pack_lists(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of ``items``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)
