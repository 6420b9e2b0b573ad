"""Numerical kernels that run on each partition of titles during training and scoring.

A sparse matrix is stored as a list of slabs. A slab holds rows with the same number of entries as
three arrays (row indices, column indices, values), so NumPy can multiply it in one call.
"""

from __future__ import annotations

import gc
import sys
from collections.abc import Callable, Iterable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from reeltag.config import EPSILON

# Serialise these functions with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Slab = tuple[np.ndarray, np.ndarray, np.ndarray]
Block = dict[str, Any]

# Sized so that the weights gathered for one slab fit in the CPU cache.
SLAB_ENTRIES = 4096


def narrowed(numbers: np.ndarray) -> np.ndarray:
    """Downcast signed integers to the smallest dtype that fits; return other dtypes unchanged."""
    if numbers.dtype.kind != "i":
        return numbers
    lower_bound = min(int(numbers.min(initial=0)), -int(numbers.max(initial=0)) - 1)
    return numbers.astype(np.min_scalar_type(lower_bound), copy=False)


def deflate(numbers: np.ndarray) -> tuple:
    """Downcast and compress an array for transfer. Gradients are mostly zeros and small integers."""
    downcast = narrowed(numbers)
    return (
        pa.compress(downcast, "lz4", asbytes=True),
        downcast.nbytes,
        downcast.dtype,
        downcast.shape,
    )


def inflate(compressed: tuple) -> np.ndarray:
    """Decompress an array compressed by `deflate`."""
    data, n_bytes, dtype, shape = compressed
    return np.frombuffer(pa.decompress(data, n_bytes, "lz4"), dtype).reshape(shape)


def add_stripes(
    sum_type: np.dtype, parts: Iterable[tuple[int, tuple]]
) -> Iterable[tuple[int, np.ndarray]]:
    """Decompress arrays and sum them by key, in place. ``sum_type`` must be wide enough for any sum."""
    totals: dict[int, np.ndarray] = {}
    for key, compressed in parts:
        stripe = inflate(compressed)
        if key in totals:
            totals[key] += stripe
        else:
            totals[key] = stripe.astype(np.promote_types(stripe.dtype, sum_type))
    return totals.items()


def select_known_entries(
    vectors: pa.ListArray, buckets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row indices, indices into ``buckets`` and values of entries in those buckets."""
    entries = vectors.flatten()
    entry_buckets = entries.field("bucket").to_numpy()
    values = entries.field("value").to_numpy()
    rows = np.repeat(np.arange(len(vectors)), vectors.value_lengths().to_numpy())
    bucket_to_column = np.full(buckets.max(initial=0) + 2, -1, np.int32)
    bucket_to_column[buckets] = np.arange(len(buckets))
    columns = bucket_to_column.take(entry_buckets, mode="clip")
    is_known = columns >= 0
    return (
        narrowed(rows[is_known]),
        narrowed(columns[is_known]),
        narrowed(values[is_known]),
    )


def to_slabs(rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> list[Slab]:
    """Convert a sparse matrix from COO format to slabs, preserving entry order within each row."""
    lengths = np.bincount(rows)[rows]
    order = np.lexsort((rows, lengths))
    slabs = []
    length_groups = np.unique(lengths[order], return_index=True, return_counts=True)
    for length, start, size in zip(*length_groups):
        group_indices = order[start : start + size].reshape(-1, length)
        rows_per_slab = max(1, SLAB_ENTRIES // length)
        for row_offset in range(0, len(group_indices), rows_per_slab):
            slab_indices = group_indices[row_offset : row_offset + rows_per_slab]
            slabs.append(
                (rows[slab_indices[:, 0]], columns[slab_indices], values[slab_indices])
            )
    return slabs


def add_product(total: np.ndarray, sparse: list[Slab], dense: np.ndarray) -> np.ndarray:
    """Add ``sparse @ dense`` to ``total`` in place and return it."""
    for rows, columns, values in sparse:
        gathered = dense.take(columns, axis=0)
        total[rows] += np.einsum("re,reg->rg", values.astype(dense.dtype), gathered)
    return total


def add_product_fast(total: np.ndarray, sparse: list[Slab], dense: np.ndarray) -> None:
    """Add ``sparse @ dense`` to a contiguous ``total`` in place. Rounding may vary by CPU."""
    if not total.size:
        return
    # NumPy scatters rows much faster when each is viewed as a single opaque element.
    row_view = total.view(np.dtype((np.void, total[0].nbytes)))
    for rows, columns, values in sparse:
        gathered = dense.take(columns, axis=0)
        factors = values.astype(dense.dtype)[:, None]
        product = factors @ gathered if columns.shape[1] > 1 else factors * gathered
        updated_rows = total.take(rows, axis=0)
        updated_rows += product[:, 0].astype(total.dtype, copy=False)
        row_view.put(rows, updated_rows.view(row_view.dtype))


def pack_block(batch: pa.RecordBatch, buckets: np.ndarray) -> Block:
    """Pack a batch of ``vector``, ``genre_flags`` and ``trains`` for repeated matrix products."""
    rows, columns, values = select_known_entries(batch["vector"], buckets)
    flags = batch["genre_flags"].flatten().to_numpy().reshape(len(batch), -1)
    return {
        "by_title": to_slabs(rows, columns, values),
        "by_bucket": to_slabs(columns, rows, values),
        # Floats multiply faster than integers, and this dtype holds any integer gradient sum exactly.
        "sum_type": (
            np.float32 if np.bincount(columns, values).max(initial=0) < 2**24 else float
        ),
        "signs": (2 * flags - 1).astype(np.int8),
        "trains": batch["trains"].to_numpy(zero_copy_only=False)[:, None],
        "squared_norms": np.bincount(rows, np.square(values, dtype=float), len(batch))[
            :, None
        ],
    }


def hinge(
    block: Block, margins: np.ndarray, genres: np.ndarray
) -> tuple[np.ndarray, list]:
    """Return each title's coefficient in the negative hinge gradient, and three metrics per genre.

    The metrics are the total loss on the training titles, and the false positive and false
    negative counts on the block's held-out titles.
    """
    signs = block["signs"].take(genres, axis=1)
    is_train = block["trains"]
    signed_margins = signs * margins
    is_test = ~is_train[:, 0]
    predicted_positive = margins[is_test] > EPSILON
    actual_positive = signs[is_test] > 0
    metrics = [
        np.maximum(0, 1 - signed_margins[~is_test]).sum(axis=0),
        (predicted_positive & ~actual_positive).sum(axis=0),
        (actual_positive & ~predicted_positive).sum(axis=0),
    ]
    return signs * ((signed_margins < 1 - EPSILON) & is_train), metrics


def smooth_hinge(
    block: Block,
    margins: np.ndarray,
    genres: np.ndarray,
    widths: np.ndarray,
    n_train: int,
) -> tuple[np.ndarray, list]:
    """Compute a smoothed version of `hinge`, with one smoothing width per genre.

    The metrics are the sums of the hinge loss, the smoothed loss and the coefficient magnitudes.
    The width grows with a title's norm, so that no single title makes the problem ill-conditioned.
    """
    signs = block["signs"].take(genres, axis=1)
    width = widths[genres] * (1 + block["squared_norms"] / n_train)
    loss = np.maximum(0, 1 - signs * margins) * block["trains"]
    magnitude = np.minimum(1, loss / width)
    smoothed_loss = magnitude * (loss - magnitude * width / 2)
    return signs * magnitude, [
        loss.sum(axis=0),
        smoothed_loss.sum(axis=0),
        magnitude.sum(axis=0),
    ]


def compute_gradient(
    blocks: Iterable[Block],
    weights: np.ndarray,
    loss_fn: Callable,
    genres: np.ndarray,
    sum_type: type,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the metrics of ``loss_fn``, each summed over the blocks."""
    if not gc.get_freeze_count():
        # Workers run garbage collection after every task. Freezing avoids rescanning their imports.
        gc.freeze()
    gradient = np.zeros(weights.shape, sum_type)
    metrics = np.zeros((3, len(genres)))
    # Integer coefficients come from a threshold with a tolerance, so rounding does not affect them.
    accumulate = add_product_fast if gradient.dtype.kind == "i" else add_product
    for block in blocks:
        margins = np.zeros((len(block["signs"]), len(genres)))
        accumulate(margins, block["by_title"], weights)
        coefficients, block_metrics = loss_fn(block, margins, genres)
        coefficients = coefficients.astype(
            np.promote_types(coefficients.dtype, block["sum_type"]), order="C"
        )
        accumulate(gradient, block["by_bucket"], coefficients)
        metrics += block_metrics
    return gradient, metrics


def compute_margins(
    vectors: pa.ListArray, buckets: np.ndarray, weights: np.ndarray
) -> pa.ListArray:
    """Compute the dot product of each vector with every column of ``weights``."""
    return sparse_matmul_rows(
        to_slabs(*select_known_entries(vectors, buckets)), len(vectors), weights
    )


def sparse_matmul_rows(
    sparse: list[Slab], n_rows: int, dense: np.ndarray
) -> pa.ListArray:
    """Return the rows of ``sparse @ dense`` as an Arrow list array."""
    product = add_product(np.zeros((n_rows, dense.shape[1])), sparse, dense)
    offsets = np.arange(n_rows + 1, dtype=np.int32) * dense.shape[1]
    return pa.ListArray.from_arrays(offsets, product.ravel())
