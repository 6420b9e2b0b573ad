"""Train models to convergence, using the duality gap as the stopping criterion.

The objective is the same as in `svm`: half the L2 strength times the squared weight norm, plus the
mean hinge loss. L-BFGS minimises a smoothed version, with one distributed pass per step for all
unconverged genres. The per-title negative loss derivatives form a feasible dual point, so the same
pass also yields a lower bound on the optimum. A genre stops once it is within tolerance of it.
"""

from __future__ import annotations

import logging
from collections import deque
from dataclasses import replace
from functools import partial

import numpy as np

from reeltag.operators import kernels
from reeltag.operators.descent import L2_STRENGTH
from reeltag.operators.models import ModelBank, ViewModel
from reeltag.operators.svm import Trainer
from reeltag.operators.tiles import split_into_tiles

log = logging.getLogger(__name__)

FIRST_WIDTH, NARROWING = 0.25, 0.4
LBFGS_HISTORY_SIZE = 6
SUFFICIENT_DECREASE = 1e-4
MAX_PASSES = 2000


class _LbfgsOptimiser:
    """L-BFGS with backtracking. The caller supplies the objective and gradient at ``trial``."""

    def __init__(self, start: np.ndarray) -> None:
        self.trial = self._point = self._gradient = start
        self._value = np.inf
        self._steps: deque[tuple[np.ndarray, np.ndarray]] = deque(
            maxlen=LBFGS_HISTORY_SIZE
        )

    def restart(self) -> None:
        """Reset the stored value after the objective changes, keeping the same trial point."""
        self._value = np.inf

    def observe(self, value: float, gradient: np.ndarray) -> None:
        delta_x = self.trial - self._point
        delta_grad = gradient - self._gradient
        if value > self._value + SUFFICIENT_DECREASE * _dot(self._gradient, delta_x):
            self.trial = self._point + 0.3 * delta_x
            return
        if np.isfinite(self._value) and _dot(delta_x, delta_grad) > 0:
            self._steps.append((delta_x, delta_grad))
        self._point, self._value, self._gradient = self.trial, value, gradient
        self.trial = self._point - self._newton_step(gradient)

    def _newton_step(self, gradient: np.ndarray) -> np.ndarray:
        step, alphas = gradient.copy(), []
        for delta_x, delta_grad in reversed(self._steps):
            alphas.append(_dot(delta_x, step) / _dot(delta_x, delta_grad))
            step -= alphas[-1] * delta_grad
        if self._steps:
            delta_x, delta_grad = self._steps[-1]
            step *= _dot(delta_x, delta_grad) / _dot(delta_grad, delta_grad)
        for delta_x, delta_grad in self._steps:
            step += (
                alphas.pop() - _dot(delta_grad, step) / _dot(delta_x, delta_grad)
            ) * delta_x
        return step


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    return float(np.einsum("b,b->", a, b))


def converge(
    trainer: Trainer, relative_gap: float = 0.015, absolute_gap: float = 0.0015
) -> ModelBank:
    """Train until no objective exceeds ``(1 + relative_gap) * optimum + absolute_gap``."""
    bank = trainer.untrained
    if not trainer.n_train:
        return bank
    tolerances = (relative_gap, absolute_gap)
    models = {
        view: _train_view_to_convergence(trainer, view, *tolerances)
        for view in bank.models
    }
    return replace(bank, models=models)


def _train_view_to_convergence(
    trainer: Trainer, view: str, relative_gap: float, absolute_gap: float
) -> ViewModel:
    initial_model = trainer.untrained.models[view]
    bucket_groups = trainer.twins[view]
    n_train = trainer.n_train
    n_genres = initial_model.n_genres
    # In both the loss and the penalty, k duplicate buckets are equivalent to one feature whose
    # value and weight are scaled by sqrt(k).
    group_scale = np.sqrt(bucket_groups.sizes)
    scale = initial_model.scale[bucket_groups.leaders] * group_scale
    optimisers = {
        genre: _LbfgsOptimiser(np.zeros(len(scale))) for genre in range(n_genres)
    }
    smoothing_widths = np.full(n_genres, FIRST_WIDTH)
    lower_bounds = np.zeros(n_genres)
    final_weights = np.zeros((len(scale), n_genres))
    for n_passes in range(1, MAX_PASSES + 1):
        active_genres = np.array(list(optimisers))
        scaled_weights = np.column_stack(
            [optimiser.trial * scale for optimiser in optimisers.values()]
        )
        loss_fn = partial(
            kernels.smooth_hinge, widths=smoothing_widths, n_train=n_train
        )
        neg_gradients, loss_stats = trainer.titles[view].pull(
            scaled_weights, loss_fn, active_genres
        )
        for column, genre in enumerate(active_genres):
            optimiser, neg_gradient = (
                optimisers[genre],
                neg_gradients[:, column] * scale / n_train,
            )
            hinge_loss, smoothed_loss, mean_dual_coef = loss_stats[:, column] / n_train
            penalty = L2_STRENGTH / 2 * _dot(optimiser.trial, optimiser.trial)
            dual_objective = mean_dual_coef - _dot(neg_gradient, neg_gradient) / (
                2 * L2_STRENGTH
            )
            lower_bounds[genre] = max(lower_bounds[genre], dual_objective)
            tolerance = relative_gap * lower_bounds[genre] + absolute_gap
            gradient = L2_STRENGTH * optimiser.trial - neg_gradient
            # The duality gap is optimisation error, which more steps reduce, plus smoothing error.
            optimisation_gap = _dot(gradient, gradient) / (2 * L2_STRENGTH)
            smoothing_gap = penalty + hinge_loss - dual_objective - optimisation_gap
            if penalty + hinge_loss - lower_bounds[genre] <= tolerance:
                final_weights[:, genre] = optimisers.pop(genre).trial / group_scale
            elif smoothing_gap > max(optimisation_gap, 0.8 * tolerance):
                smoothing_widths[genre] *= NARROWING
                optimiser.restart()
            else:
                optimiser.observe(penalty + smoothed_loss, gradient)
        if not optimisers:
            log.info("The %s models converged after %d passes", view, n_passes)
            tiles = list(
                split_into_tiles(
                    initial_model.buckets,
                    np.arange(n_genres),
                    final_weights[bucket_groups.group_of],
                )
            )
            return replace(
                initial_model,
                tiles=initial_model.tiles.context.parallelize(
                    tiles, max(1, len(tiles))
                ),
            )
    raise RuntimeError(f"the {view} models did not converge within {MAX_PASSES} passes")
