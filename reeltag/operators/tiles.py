"""Helpers for splitting weight matrices into tiles, shuffling them and reassembling them.

A tile holds the weights for a subset of buckets and genres. A model is the sum of its tiles, so
any weight not covered by a tile is 0.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
from pyspark import RDD, cloudpickle

from reeltag.operators.kernels import deflate, inflate

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Buckets, genre indices and the compressed bucket-by-genre weight matrix.
Tile = tuple[np.ndarray, np.ndarray, tuple]

WEIGHTS_PER_TILE = 2**16


def split_into_tiles(
    buckets: np.ndarray, genres: np.ndarray, weights: np.ndarray
) -> Iterator[Tile]:
    """Split a weight matrix with one row per bucket and one column per genre into tiles."""
    rows_per_tile = max(1, WEIGHTS_PER_TILE // max(1, len(genres)))
    for start in range(0, len(buckets) if len(genres) else 0, rows_per_tile):
        rows = slice(start, start + rows_per_tile)
        yield buckets[rows], genres, deflate(np.ascontiguousarray(weights[rows]))


def add_tile(
    weights: np.ndarray, buckets: np.ndarray, genres: np.ndarray, tile: Tile
) -> None:
    """Add a tile's values for ``buckets`` and ``genres`` to ``weights`` in place.

    ``buckets`` and ``genres`` must be sorted in ascending order.
    """
    (rows, row_mask), (columns, column_mask) = _places(buckets, tile[0]), _places(
        genres, tile[1]
    )
    if len(rows) and len(columns):
        weights[np.ix_(rows, columns)] += inflate(tile[2])[row_mask][:, column_mask]


def assemble_tiles(
    tiles: Iterable[Tile], buckets: np.ndarray, genres: np.ndarray
) -> np.ndarray:
    """Sum tiles into a dense weight matrix for ``buckets`` and ``genres``, both ascending."""
    weights = np.zeros((len(buckets), len(genres)))
    for tile in tiles:
        add_tile(weights, buckets, genres, tile)
    return weights


def shuffle_to_partitions(pair_rdd: RDD, n_partitions: int) -> RDD:
    """Partition a pair RDD, using each key as the target partition index.

    Results with the same ``n_partitions`` are co-partitioned, so their union needs no further
    shuffle: each output partition concatenates the corresponding input partitions in order.
    """
    return pair_rdd.partitionBy(n_partitions, int)


def _places(
    sorted_keys: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(sorted_keys, lookup_keys.astype(sorted_keys.dtype))
    found = indices < len(sorted_keys)
    found[found] = sorted_keys[indices[found]] == lookup_keys[found]
    return indices[found], found
