"""Single-machine reference implementations used to verify the distributed computations."""

from __future__ import annotations

import hashlib

import numpy as np


def md5_hash(text: str) -> int:
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16)


def bucket(term: str) -> int:
    return md5_hash(term) % 2**20


def java_bucket(term: str) -> int:
    code_units = np.frombuffer(term.encode("utf-16-le"), "<u2").tolist()
    return (
        sum(unit * 31**power for power, unit in enumerate(reversed(code_units))) % 2**20
    )


def is_train_title(title: str) -> bool:
    return md5_hash(f"11:{title}") / 2**32 < 0.7


def generate_split_titles(n_titles: int, training: bool) -> list[str]:
    candidates = (f"Title {i}" for i in range(20 * n_titles + 20))
    return [title for title in candidates if is_train_title(title) == training][
        :n_titles
    ]


def objective(x: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the SVM objective for each column of ``labels`` (+1 or -1) and ``weights``."""
    return 0.005 * (weights**2).sum(axis=0) + np.maximum(
        0, 1 - labels * (x @ weights)
    ).mean(axis=0)


def objective_lower_bound(
    x: np.ndarray, labels: np.ndarray, n_epochs: int = 300
) -> np.ndarray:
    """Compute a tight lower bound on `objective` using dual coordinate ascent."""
    duals = np.zeros(labels.shape)
    weights = np.zeros((x.shape[1], labels.shape[1]))
    scale = 0.01 * len(x)
    for _ in range(n_epochs):
        for row, label, dual in zip(x, labels, duals):
            delta = (
                np.clip(
                    dual + (1 - label * (row @ weights)) * scale / (row @ row), 0, 1
                )
                - dual
            )
            dual += delta
            weights += np.outer(row, delta * label) / scale
    return duals.mean(axis=0) - 0.005 * (weights**2).sum(axis=0)
