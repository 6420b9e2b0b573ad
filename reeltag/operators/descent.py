"""Executor-side gradient descent. Each task handles one shard of titles for one genre group."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import Any

import numpy as np
from pyspark import Broadcast, cloudpickle

from reeltag.operators.kernels import Block, deflate, compute_gradient, hinge, inflate
from reeltag.operators.tiles import Tile, add_tile, split_into_tiles

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

L2_STRENGTH = 0.01

# Record kinds for a task's (kind, value) input pairs. Title blocks come last.
WEIGHTS, BASE, GRADIENT, BLOCK = range(4)
Records = Iterator[tuple[int, Any]]


class GradientDescent:
    """The gradient descent update rule and the per-task functions that apply it.

    Args:
        layout: The model's ``buckets`` and ``scale``, plus the `svm.DuplicateBucketGroups` fields.
        genre_groups: Genre indices per group. Task ``i`` handles group ``i % len(genre_groups)``.
        n_titles: The number of titles the loss is averaged over.
        chunk_size: The number of weight rows updated or sent at a time.
        has_base: Whether the weights are a correction on top of frozen base weights.
    """

    def __init__(
        self,
        layout: Broadcast,
        genre_groups: Sequence[np.ndarray],
        n_titles: int,
        chunk_size: int,
        has_base: bool = False,
    ) -> None:
        self._layout = layout
        self._groups = genre_groups
        self._n_titles = n_titles
        self._run_rows = chunk_size
        self._kinds = (WEIGHTS, BASE) if has_base else (WEIGHTS,)

    def begin(self, task_id: int, tiles: Records) -> Records:
        """Convert tiles to chunked task state, with one row per group of duplicate buckets."""
        return self._in_runs(self._read_tiles(task_id, tiles)[0])

    def pull(
        self, trace: bool, task_id: int, records: Records
    ) -> tuple[np.ndarray, list[tuple]]:
        """Run `_gradient` on the state and blocks, returning its metrics and compressed chunks."""
        state, blocks = self._read_state(task_id, records)
        neg_gradient, metrics = self._gradient(trace, task_id, state, blocks)
        return metrics, [
            (rows.start, deflate(neg_gradient[rows])) for rows in self._runs()
        ]

    def step(self, iteration: int, task_id: int, records: Records) -> Records:
        """Apply one update from the aggregated gradient chunks and return the new state."""
        state, gradient_chunks = self._read_state(task_id, records)
        for offset, chunk in gradient_chunks:
            self._update(
                state[WEIGHTS],
                slice(offset, offset + self._run_rows),
                inflate(chunk),
                iteration,
            )
        return self._in_runs(state)

    def end(self, task_id: int, records: Records) -> Iterator[Tile]:
        """Convert the state to tiles, on the first shard only since all hold the same weights."""
        state, _ = self._read_state(task_id, records)
        return self._tiles(task_id, state) if task_id < len(self._groups) else iter(())

    def run_alone(
        self, iterations: range, trace: bool, task_id: int, records: Records
    ) -> Iterable:
        """Run all iterations from tiles and blocks on a single shard, without synchronisation.

        Returns the updated tiles or, with ``trace``, one array of the metrics before each update.
        """
        state, remaining = self._read_tiles(task_id, records)
        blocks, history = list(remaining), []
        for iteration in iterations:
            neg_gradient, metrics = self._gradient(trace, task_id, state, blocks)
            history.append(metrics)
            for rows in self._runs():
                self._update(state[WEIGHTS], rows, neg_gradient[rows], iteration)
        return [np.array(history)] if trace else self._tiles(task_id, state)

    def _gradient(
        self, trace: bool, task_id: int, state: dict, blocks: Iterable[Block]
    ) -> tuple:
        """Return the shard's negative gradient, `kernels.hinge` sums and, if tracing, penalty."""
        layout = self._layout.value
        weights = state[WEIGHTS]
        scaled_weights = np.empty_like(weights)
        penalty = np.zeros(weights.shape[1])
        for rows in self._runs():
            sizes = layout["sizes"][rows]
            np.multiply(
                weights[rows],
                self._scale(rows) * sizes[:, None],
                out=scaled_weights[rows],
            )
            if BASE in state:
                scaled_weights[rows] += state[BASE][rows]
            if trace and task_id < len(self._groups):
                penalty += np.einsum(
                    "b,bg->g", sizes.astype(float), np.square(weights[rows])
                )
        neg_gradient, loss_stats = compute_gradient(
            blocks, scaled_weights, hinge, self._genres(task_id), layout["count_type"]
        )
        return neg_gradient, np.vstack([loss_stats, L2_STRENGTH / 2 * penalty])

    def _update(
        self, weights: np.ndarray, rows: slice, neg_gradient: np.ndarray, iteration: int
    ) -> None:
        learning_rate = 1 / math.sqrt(iteration)
        weights[rows] *= 1 - L2_STRENGTH * learning_rate
        weights[rows] += neg_gradient * (
            self._scale(rows) * (learning_rate / max(1, self._n_titles))
        )

    def _read_tiles(self, task_id: int, records: Records) -> tuple[dict, Iterator]:
        layout = self._layout.value
        genres = self._genres(task_id)
        state = {
            kind: np.zeros((len(layout["buckets"]), len(genres)))
            for kind in self._kinds
        }
        remaining = iter(())
        for kind, value in records:
            if kind not in state:
                remaining = _iter_values(value, records)
                break
            add_tile(state[kind], layout["buckets"], genres, value)
        state[WEIGHTS] = state[WEIGHTS][layout["leaders"]]
        if BASE in state:
            base_weights, state[BASE] = state[BASE], np.zeros_like(state[WEIGHTS])
            base_weights *= layout["scale"][:, None]
            np.add.at(state[BASE], layout["group_of"], base_weights)
        return state, remaining

    def _read_state(self, task_id: int, records: Records) -> tuple[dict, Iterator]:
        shape = len(self._layout.value["leaders"]), len(self._genres(task_id))
        state = {kind: np.zeros(shape) for kind in self._kinds}
        for kind, value in records:
            if kind not in state:
                return state, _iter_values(value, records)
            offset, chunk = value
            state[kind][offset : offset + len(chunk)] = chunk
        return state, iter(())

    def _in_runs(self, state: dict) -> Records:
        return (
            (kind, (rows.start, state[kind][rows]))
            for kind in state
            for rows in self._runs()
        )

    def _tiles(self, task_id: int, state: dict) -> Iterator[Tile]:
        layout = self._layout.value
        return split_into_tiles(
            layout["buckets"], self._genres(task_id), state[WEIGHTS][layout["group_of"]]
        )

    def _genres(self, task_id: int) -> np.ndarray:
        return self._groups[task_id % len(self._groups)]

    def _scale(self, rows: slice) -> np.ndarray:
        return self._layout.value["scale"][self._layout.value["leaders"][rows], None]

    def _runs(self) -> list[slice]:
        offsets = range(0, len(self._layout.value["leaders"]), self._run_rows)
        return [slice(offset, offset + self._run_rows) for offset in offsets]


def _iter_values(first: Any, records: Records) -> Iterator:
    yield first
    for _, value in records:
        yield value
