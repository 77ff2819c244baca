"""Lightweight optimisers for models that are fitted on a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

_MAX_STEP_SIZE = 2.0
_MAX_BACKTRACKING_STEPS = 30


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimize(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    preconditioner: np.ndarray | float = 1.0,
    max_steps: int = 60,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise a smooth convex ``loss`` with L-BFGS, starting from ``x``.

    ``loss`` returns its value and gradient. ``preconditioner`` estimates the diagonal of the inverse Hessian.
    """
    value, gradient = loss(x)
    history = deque(maxlen=10)
    for _ in range(max_steps):
        step, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step = step - alphas[-1] * delta_grad
        step = step * preconditioner
        if history:
            delta_x, delta_grad = history[-1]
            step *= delta_x @ delta_grad / (delta_grad @ (delta_grad * preconditioner))
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step = step + (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
        step /= max(np.abs(step).max() / _MAX_STEP_SIZE, 1)
        for _ in range(_MAX_BACKTRACKING_STEPS):
            if (trial := loss(x + step))[0] <= value + 1e-4 * (gradient @ step):
                break
            step /= 2
        if value - trial[0] <= tolerance * abs(value):
            return x + step
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        x, (value, gradient) = x + step, trial
    return x


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, ridge: float = 1.0
) -> np.ndarray:
    """Fit a logistic regression and return its intercept and weights, which equal ``prior`` if there is no data."""
    design_matrix = np.column_stack([np.ones(len(features)), features])

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = design_matrix @ weights
        delta = weights - prior
        value = (
            np.logaddexp(0, log_odds).sum()
            - log_odds @ labels
            + ridge * (delta @ delta) / 2
        )
        return value, design_matrix.T @ (sigmoid(log_odds) - labels) + ridge * delta

    return minimize(loss, prior, tolerance=1e-9)
