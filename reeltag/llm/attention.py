"""A small causal self-attention language model in NumPy, for use inside tasks.

Tokens are embedded and pass through one masked attention head, with a learnt bias for each
distance and a residual connection. A hard tanh follows, and then a `tree_softmax`.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from reeltag.llm.arrays import (
    flatten_to_2d,
    concat_ranges,
    scale_rows,
    sum_by_key,
    chunked_matmul,
    transposed,
)
from reeltag.llm.tree_softmax import Prediction, HuffmanTree, exponentiate, row_sums

Weights = dict[str, np.ndarray]

# For each weight array: the rows that a batch touched, and the gradient of these rows.
Gradients = dict[str, tuple[np.ndarray | slice, np.ndarray]]

# Positions in a batch of windows: for a step of training, and when only scoring.
STEP_POSITIONS, SCORING_POSITIONS = 4096, 16384

# The attention matrices take part in every prediction, and diverge with steps of the full size.
LEARNING_RATE_MULTIPLIERS = {"query": 0.1, "key": 0.1, "value": 0.2}


class WindowBatch(NamedTuple):
    """A batch of windows: their input tokens, and the predictions that count.

    ``places`` are flat positions in ``inputs``. Each has the token that follows it in ``targets``
    and the number of its text in ``owners``.
    """

    inputs: np.ndarray
    places: np.ndarray
    targets: np.ndarray
    owners: np.ndarray


def iter_window_batches(
    ids: np.ndarray,
    bounds: np.ndarray,
    context: int,
    overlap: int,
    random: np.random.Generator | None = None,
    batch_positions: int = STEP_POSITIONS,
) -> Iterator[WindowBatch]:
    """Cover texts with overlapping windows so that each token is predicted exactly once.

    Every text closes with the same end token, which also stands before its first token. A window
    that is not its text's first uses its first ``overlap`` positions as context only. With
    ``random``, the windows come in random order, and otherwise all first ones come first.
    """
    stride = context - overlap
    n_windows = np.maximum(1, -(-(np.diff(bounds) - overlap) // stride))
    owners = np.repeat(np.arange(len(n_windows)), n_windows)
    offsets = concat_ranges(np.zeros_like(n_windows), n_windows) * stride
    starts = bounds[owners] + offsets
    first = np.where(offsets, overlap, 0)[:, None]
    stop = (bounds[owners + 1] - starts)[:, None]
    # What a window reads beyond its text's end lies in the future of all its predictions.
    shifted = np.concatenate([ids[-1:], ids, np.zeros(context, ids.dtype)])
    spans = np.lib.stride_tricks.sliding_window_view(shifted, context + 1)

    order = (
        random.permutation(len(starts))
        if random
        else np.argsort(offsets > 0, kind="stable")
    )
    positions = np.arange(context)
    for batch in np.array_split(order, -(-len(order) * context // batch_positions)):
        tokens = spans[starts[batch]]
        places = np.flatnonzero((positions >= first[batch]) & (positions < stop[batch]))
        targets = tokens[:, 1:].take(places)
        yield WindowBatch(
            tokens[:, :-1], places, targets, owners[batch].take(places // context)
        )


def init_weights(tree: HuffmanTree, width: int, context: int, seed: int) -> Weights:
    """Weights with which the model predicts every token by its frequency alone."""
    normal = np.random.default_rng(seed).normal
    output = np.zeros((len(tree.log_shares), width, tree.log_shares.shape[1]))
    output[:, -1] = tree.log_shares
    weights = {
        "embedding": normal(0, 0.1, (tree.paths.shape[1], width)),
        "query": normal(0, 1 / width, (width, width)),
        "key": normal(0, 1 / width, (width, width)),
        "value": normal(0, width**-0.5, (width, width)),
        "distance": -np.log1p(np.abs(np.arange(context) - 1.0))[:, None],
        "output": output,
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class ForwardPass:
    """One batch of windows run through the model.

    Keys and values are never formed. The key matrix is folded into the queries, and the value
    matrix is applied after attending, which gives the same result with fewer products.
    """

    def __init__(self, weights: Weights, paths: np.ndarray, batch: WindowBatch) -> None:
        self._weights, self._batch = weights, batch
        n_windows, context = batch.inputs.shape
        window_of = batch.places // context
        # Positions that are only context in all windows need no queries.
        self._skipped = skipped = int((batch.places - window_of * context).min())
        self._places = batch.places - (window_of + 1) * skipped
        self._distances = np.subtract.outer(
            np.arange(skipped, context), np.arange(context)
        )
        self._embedded = weights["embedding"].take(batch.inputs, axis=0)
        self._asking = flatten_to_2d(self._embedded[:, skipped:])
        self._affinity = weights["query"] @ weights["key"].T
        queries = chunked_matmul(self._asking, self._affinity)
        self._queries = queries.reshape(n_windows, context - skipped, -1)
        self._columns = transposed(self._embedded)

        odds = exponentiate(self._queries @ self._columns)
        # The distance bias and the causal mask in one factor, which is zero for later positions.
        odds *= np.exp(weights["distance"].take(self._distances)) * (
            self._distances >= 0
        )
        self._attention = scale_rows(odds, 1 / row_sums(odds))

        self._attended = flatten_to_2d(self._attention @ self._embedded)
        mixed = chunked_matmul(self._attended, weights["value"])
        mixed += self._asking
        self._states = mixed.clip(-1, 1, out=mixed)
        # The last component is constant, which makes the last output weights biases.
        self._states[:, -1] = 1
        self._prediction = Prediction(
            paths, weights["output"], self._states, self._places, batch.targets
        )

    @property
    def log_probabilities(self) -> np.ndarray:
        return self._prediction.log_probabilities()

    def gradients(self) -> Gradients:
        """The gradient of the batch's negative log-likelihood."""
        weights, every_row = self._weights, slice(None)
        by_mixed, nodes, by_node = self._prediction.gradients()
        by_mixed *= np.abs(self._states) < 1

        by_attended = chunked_matmul(by_mixed, transposed(weights["value"]))
        by_attended = by_attended.reshape(self._queries.shape)
        by_logit = by_attended @ self._columns
        by_logit -= np.einsum("wqk,wqk->wq", by_logit, self._attention)[:, :, None]
        by_logit *= self._attention
        by_distance = np.bincount(
            np.abs(self._distances).ravel(), by_logit.sum(axis=0).ravel()
        )
        by_query = flatten_to_2d(by_logit @ self._embedded)
        by_affinity = self._asking.T @ by_query

        by_embedded = by_logit.mT @ self._queries
        by_embedded += self._attention.mT @ by_attended
        by_asking = chunked_matmul(by_query, transposed(self._affinity))
        by_asking += by_mixed
        by_embedded[:, self._skipped :] += by_asking.reshape(self._queries.shape)
        return {
            "embedding": sum_by_key(
                self._batch.inputs.ravel(), flatten_to_2d(by_embedded)
            ),
            "query": (every_row, by_affinity @ weights["key"]),
            "key": (every_row, by_affinity.T @ weights["query"]),
            "value": (every_row, self._attended.T @ by_mixed),
            "distance": (every_row, by_distance[:, None]),
            "output": (nodes, by_node),
        }


class Adagrad:
    """Gradient descent whose step size adapts to each row of each weight array."""

    def __init__(self, weights: Weights, rate: float) -> None:
        self.weights = {name: values.copy() for name, values in weights.items()}
        self._squares = {
            name: np.ones(len(values), np.float32) for name, values in weights.items()
        }
        self._rate = rate

    def step(self, gradients: Gradients) -> None:
        for name, (rows, gradient) in gradients.items():
            flat = gradient.reshape(len(gradient), -1)
            self._squares[name][rows] += (
                np.einsum("re,re->r", flat, flat) / flat.shape[1]
            )
            sizes = (
                self._rate
                * LEARNING_RATE_MULTIPLIERS.get(name, 1)
                / np.sqrt(self._squares[name][rows])
            )
            self.weights[name][rows] -= (flat * sizes[:, None]).reshape(gradient.shape)
