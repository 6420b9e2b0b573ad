"""Hierarchical softmax output layer: a Huffman tree with a small softmax at every node.

A token's probability is the product of the branch probabilities on the path to its leaf. The result
is exactly normalised over the whole vocabulary, but a typical token requires evaluating only two or
three nodes instead of one logit per vocabulary entry.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from reeltag.llm.arrays import (
    lengths_to_offsets,
    flatten_to_2d,
    concat_ranges,
    find_run_starts,
    scale_rows,
    chunked_matmul,
    transposed,
)

BRANCHING_FACTOR = 16

# Visits to the same node are batched into blocks of this size, so one matmul handles them all.
BLOCK_SIZE = 32

# Smaller block size for nodes with at most this many visits, which covers most nodes in a batch.
SMALL_BLOCK_SIZE = 4

# Logits are clipped to this magnitude to keep their exponentials well within float32 range.
MAX_LOGIT = 40

# The bits of a float32, read as an integer, approximate this linear function of its logarithm.
FLOAT_BITS_PER_NAT = 2**23 / math.log(2)
FLOAT_BITS_AT_ZERO = round((127 - 0.0437) * 2**23)
MAX_BITS = np.float32(MAX_LOGIT) * FLOAT_BITS_PER_NAT

# Logits are exponentiated in chunks that fit in the CPU cache.
LOGITS_PER_CHUNK = 2**16


class HuffmanTree(NamedTuple):
    """Root-to-leaf token paths and the log relative frequency of each node's branches.

    A branch id is ``node * BRANCHING_FACTOR + branch``. ``paths[level, token]`` is the token's
    branch id at that level, or -1 below its leaf.
    """

    paths: np.ndarray
    log_shares: np.ndarray


def build_huffman_tree(counts: np.ndarray) -> HuffmanTree:
    """Build a Huffman tree from positive token counts."""
    n_nodes = max(1, -(-(len(counts) - 1) // (BRANCHING_FACTOR - 1)))
    n_leaves = n_nodes * (BRANCHING_FACTOR - 1) + 1
    # Pad the lowest-frequency node with dummy leaves.
    weights = [*counts.tolist(), *[1e-9] * (n_leaves - len(counts))]
    heap = sorted(zip(weights, range(n_leaves)))
    children = np.zeros((n_nodes, BRANCHING_FACTOR), int)
    child_weights = np.zeros((n_nodes, BRANCHING_FACTOR))
    for node in range(n_nodes):
        child_weights[node], children[node] = zip(
            *(heapq.heappop(heap) for _ in range(BRANCHING_FACTOR))
        )
        heapq.heappush(heap, (child_weights[node].sum(), n_leaves + node))

    # Traverse breadth-first from the root. Each child extends its parent's path with its branch id.
    paths = np.zeros((0, n_leaves + n_nodes), np.int32)
    nodes = np.array([n_nodes - 1])
    while len(nodes):
        child_ids = children[nodes].ravel()
        paths[:, child_ids] = np.repeat(
            paths[:, n_leaves + nodes], BRANCHING_FACTOR, axis=1
        )
        paths = np.pad(paths, ((0, 1), (0, 0)), constant_values=-1)
        paths[-1, child_ids] = (
            nodes[:, None] * BRANCHING_FACTOR + np.arange(BRANCHING_FACTOR)
        ).ravel()
        nodes = child_ids[child_ids >= n_leaves] - n_leaves
    # Invert `exponentiate` so that these logits reproduce the relative frequencies exactly.
    bits = (
        (child_weights / child_weights.sum(axis=1, keepdims=True))
        .astype(np.float32)
        .view(np.int32)
    )
    log_shares = (bits - FLOAT_BITS_AT_ZERO) / FLOAT_BITS_PER_NAT
    return HuffmanTree(paths[:, : len(counts)].copy(), log_shares.astype(np.float32))


def exponentiate(logits: np.ndarray) -> np.ndarray:
    """Exponentiate the logits, overwriting the input array.

    For float32, this interpolates between powers of two (Schraudolph, 1999), which is accurate to
    within 3% and much faster. Training and scoring use the same function, and softmax normalises by
    the sum of its values, so probabilities still sum to exactly 1.
    """
    if logits.dtype != np.float32:
        return np.exp(logits.clip(-MAX_LOGIT, MAX_LOGIT, out=logits), out=logits)
    flat = logits.ravel()
    for start in range(0, len(flat), LOGITS_PER_CHUNK):
        chunk = flat[start : start + LOGITS_PER_CHUNK]
        chunk *= FLOAT_BITS_PER_NAT
        # A range check is cheaper than clipping, which is rarely needed.
        if not -MAX_BITS <= chunk.min() <= chunk.max() <= MAX_BITS:
            chunk.clip(-MAX_BITS, MAX_BITS, out=chunk)
        bits = chunk.view(np.int32)
        bits[:] = chunk
        bits += FLOAT_BITS_AT_ZERO
    return flat.reshape(logits.shape)


def row_sums(values: np.ndarray) -> np.ndarray:
    """Return flattened sums over a short last axis, where matmul is much faster than ``sum``."""
    return flatten_to_2d(values) @ np.ones(values.shape[-1], values.dtype)


class Prediction:
    """Probabilities of target tokens, each conditioned on the hidden state at its position.

    ``weights`` has shape (nodes, hidden size, `BRANCHING_FACTOR`).
    """

    def __init__(
        self,
        paths: np.ndarray,
        weights: np.ndarray,
        states: np.ndarray,
        positions: np.ndarray,
        targets: np.ndarray,
    ) -> None:
        self._n_states = len(states)
        self._places = positions
        self._seating = layout = _build_block_layout(paths, targets)
        self._root = weights[-1]
        self._weights = [weights.take(group.nodes, axis=0) for group in layout.tiers]
        self._rows = positions.take(layout.visitors)
        slot_to_state = np.zeros(layout.tiers[-1].seats.stop, np.intp)
        slot_to_state[layout.seats] = self._rows
        self._states = states.take(slot_to_state, axis=0)
        self._odds = exponentiate(
            self._product(self._states, self._root, self._weights)
        )
        self._totals = row_sums(self._odds).take(layout.seats)
        self._chosen = layout.seats * BRANCHING_FACTOR + layout.branches

    def log_probabilities(self) -> np.ndarray:
        branch_log_probs = np.log(self._odds.take(self._chosen) / self._totals)
        return np.bincount(self._seating.visitors, branch_log_probs, len(self._places))

    def gradients(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return negative log-likelihood gradients as (state grads, node ids, node weight grads)."""
        layout = self._seating
        scale = np.zeros(len(self._odds), self._odds.dtype)
        scale[layout.seats] = 1 / self._totals
        errors = scale_rows(self._odds, scale)
        errors.ravel()[self._chosen] -= 1
        return self._by_state(errors), *self._by_node(errors)

    def _by_state(self, errors: np.ndarray) -> np.ndarray:
        layout = self._seating
        slot_grads = self._product(
            errors, transposed(self._root), map(transposed, self._weights)
        )
        root_level, *lower_levels = map(
            slice, layout.level_bounds, layout.level_bounds[1:]
        )

        def gather_state_grads(level: slice) -> np.ndarray:
            # Each state has at most one slot per level; the rest map to the zero padding slot.
            state_to_slot = np.full(self._n_states, len(self._places))
            state_to_slot[self._rows[level]] = layout.seats[level]
            return slot_grads.take(state_to_slot, axis=0)

        state_grads = gather_state_grads(root_level)
        for level in lower_levels:
            if 4 * len(self._rows[level]) < len(state_grads):
                state_grads[self._rows[level]] += slot_grads.take(
                    layout.seats[level], axis=0
                )
            else:
                state_grads += gather_state_grads(level)
        return state_grads

    def _by_node(self, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        groups = self._seating.tiers
        root_slots = slice(groups[0].seats.start)
        block_grads, *rare_grads = (
            group.blocks(self._states).mT @ group.blocks(errors) for group in groups
        )
        block_grads[0] += self._states[root_slots].T @ errors[root_slots]
        # Few nodes span multiple blocks, so looping over them is faster than ``np.add.reduceat``.
        starts = find_run_starts(groups[0].nodes)
        for start, stop in pairwise([*starts.tolist(), len(block_grads)]):
            if stop - start > 1:
                block_grads[start] = np.add.reduce(block_grads[start:stop])
        nodes = [groups[0].nodes.take(starts), *(group.nodes for group in groups[1:])]
        return np.concatenate(nodes), np.concatenate(
            [block_grads.take(starts, axis=0), *rare_grads]
        )

    def _product(
        self, rows: np.ndarray, root_weights: np.ndarray, group_weights: Iterable
    ) -> np.ndarray:
        product = np.empty((len(rows), root_weights.shape[1]), rows.dtype)
        groups = self._seating.tiers
        chunked_matmul(
            rows[: groups[0].seats.start],
            root_weights,
            product[: groups[0].seats.start],
        )
        for group, weights in zip(groups, group_weights):
            np.matmul(group.blocks(rows), weights, out=group.blocks(product))
        return product


class _BlockGroup(NamedTuple):
    """Contiguous equal-sized blocks, with each block's node id and their slot range (``seats``)."""

    nodes: np.ndarray
    seats: slice
    height: int

    def blocks(self, rows: np.ndarray) -> np.ndarray:
        return rows[self.seats].reshape(-1, self.height, rows.shape[1])


class _BlockLayout(NamedTuple):
    """Maps (target, node) visits, ordered by level, to row slots (``seats``) in per-node blocks.

    Every target visits the root. These visits take the first slots, followed by a padding slot. The
    root's full blocks precede all block groups (``tiers``) as they are multiplied as one matrix.
    """

    tiers: list[_BlockGroup]
    level_bounds: list[int]
    visitors: np.ndarray
    branches: np.ndarray
    seats: np.ndarray


def _build_block_layout(paths: np.ndarray, targets: np.ndarray) -> _BlockLayout:
    """Compute node visits once per distinct token and assign its occurrences contiguous slots."""
    token_order = np.argsort(targets, kind="stable")
    token_starts = find_run_starts(targets.take(token_order))
    token_paths = paths.take(targets.take(token_order.take(token_starts)), axis=1)
    path_indices = np.flatnonzero(token_paths >= 0)
    levels = path_indices // len(token_starts)
    path_indices = path_indices.take(
        np.argsort(levels << 32 | token_paths.take(path_indices))
    )
    token_indices = path_indices - levels * len(token_starts)
    branch_ids = token_paths.take(path_indices)
    counts = np.diff(token_starts, append=len(targets)).take(token_indices)

    visit_offsets = lengths_to_offsets(counts)
    node_starts = find_run_starts(branch_ids // BRANCHING_FACTOR)
    n_visits = np.add.reduceat(counts, node_starts)
    groups, first_slots = _build_block_groups(
        branch_ids.take(node_starts) // BRANCHING_FACTOR, n_visits
    )
    return _BlockLayout(
        groups,
        [*visit_offsets.take(find_run_starts(levels)), visit_offsets[-1]],
        token_order.take(concat_ranges(token_starts.take(token_indices), counts)),
        np.repeat(branch_ids % BRANCHING_FACTOR, counts),
        concat_ranges(first_slots, n_visits),
    )


def _build_block_groups(
    nodes: np.ndarray, n_visits: np.ndarray
) -> tuple[list[_BlockGroup], np.ndarray]:
    """Return the block groups and each node's first slot. ``nodes`` must start with the root."""
    is_rare = n_visits <= SMALL_BLOCK_SIZE
    n_blocks = -(-n_visits // BLOCK_SIZE)
    is_rare[0], n_blocks[0] = False, n_visits[0] // BLOCK_SIZE + 1
    rare_indices = np.flatnonzero(is_rare)
    n_blocks[rare_indices] = 0
    slot_offsets = lengths_to_offsets(n_blocks) * BLOCK_SIZE
    n_root_blocks = n_blocks[0] - 1
    first_slots = slot_offsets[:-1]
    rare_start = slot_offsets[-1]
    first_slots[rare_indices] = (
        rare_start + np.arange(len(rare_indices)) * SMALL_BLOCK_SIZE
    )
    groups = [
        _BlockGroup(
            nodes.repeat(n_blocks)[n_root_blocks:],
            slice(n_root_blocks * BLOCK_SIZE, rare_start),
            BLOCK_SIZE,
        ),
        _BlockGroup(
            nodes.take(rare_indices),
            slice(rare_start, rare_start + len(rare_indices) * SMALL_BLOCK_SIZE),
            SMALL_BLOCK_SIZE,
        ),
    ]
    return groups, first_slots
