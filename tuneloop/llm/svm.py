"""A linear support vector machine trained on a bounded sample in memory."""

from __future__ import annotations

import numpy as np


def train(x: np.ndarray, y: np.ndarray, weight: np.ndarray | None = None, decay: float = 1e-4,
          steps: int = 200) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the weighted squared hinge loss plus ``decay`` / 2 times the squared norm.

    ``y`` is +1 or -1. Accelerated gradient steps of fixed length: the result
    depends only on the rows given.
    """
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(np.float32)
    weight = (np.ones(len(y)) if weight is None else weight) / (len(y) if weight is None else weight.sum())
    v = np.ones(x.shape[1], np.float32)
    for _ in range(12):
        v = x.T @ (weight.astype(np.float32) * (x @ v))
        norm = float(np.linalg.norm(v)) or 1.0
        v /= norm
    step = 1.0 / (decay + 2.2 * norm)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for i in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        grad = decay * ahead - 2 * (x.T @ (weight * y * slack).astype(np.float32))
        new = ahead - step * grad
        ahead = new + (i / (i + 3)) * (new - w)
        w = new
    return w[:-1].astype(np.float32), float(w[-1])
