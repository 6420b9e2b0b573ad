"""BK-trees over 64-bit fingerprints, with construction and search vectorised per tree level."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from reeltag.llm.arrays import concat_ranges

# Hamming distances range from 0 to 64 inclusive.
NUM_DISTANCES = 65


class BkTree(NamedTuple):
    """A tree whose children are keyed by their Hamming distance to their parent.

    Node 0 is the root. ``edges`` is sorted, and ``edges[i] = parent * NUM_DISTANCES + distance``
    points to node ``i + 1``. A node's children within a distance range are therefore contiguous.
    """

    fingerprints: np.ndarray
    edges: np.ndarray


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_bk_tree(fingerprints: np.ndarray) -> BkTree:
    """Build a BK-tree from one or more distinct fingerprints, as if inserted in the given order."""
    inserted = fingerprints[:1]
    pending = fingerprints[1:]
    edges = np.zeros(0, np.int64)
    parents = np.zeros(len(pending), np.int64)
    while len(pending):
        edge_keys = parents * NUM_DISTANCES + hamming_distances(
            pending, inserted[parents]
        )
        new_edges, first_indices, edge_indices = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        parents = np.delete(len(inserted) + edge_indices, first_indices)
        inserted = np.append(inserted, pending[first_indices])
        edges = np.append(edges, new_edges)
        pending = np.delete(pending, first_indices)
    return BkTree(inserted, edges)


def search(tree: BkTree, queries: np.ndarray, radius: int) -> np.ndarray:
    """Return all (query, tree fingerprint) pairs within ``radius``, as a ``(2, n)`` array.

    From a node at distance ``d``, only the edges from ``d - radius`` to ``d + radius`` are
    followed. By the triangle inequality, no other subtree can contain a match.
    """
    matches = [np.zeros((2, 0), np.int64)]
    nodes = np.zeros(len(queries), np.int64)
    while len(queries):
        candidates = tree.fingerprints[nodes]
        distances = hamming_distances(queries, candidates)
        matches.append(np.stack([queries, candidates])[:, distances <= radius])
        lower_bounds = nodes * NUM_DISTANCES + np.maximum(distances - radius, 0)
        upper_bounds = nodes * NUM_DISTANCES + np.minimum(
            distances + radius + 1, NUM_DISTANCES
        )
        starts, stops = np.searchsorted(tree.edges, [lower_bounds, upper_bounds])
        queries = np.repeat(queries, stops - starts)
        nodes = concat_ranges(starts + 1, stops - starts)
    return np.concatenate(matches, axis=1)
