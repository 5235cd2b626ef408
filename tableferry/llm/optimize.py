"""Numerical helpers for fitting small models."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def minimize(
    objective: Objective,
    num_params: int,
    max_iterations: int = 100,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise a smooth convex function of ``num_params`` variables with L-BFGS, starting at zero.

    ``objective`` returns the loss and its gradient. The search stops when a step's relative
    improvement in the loss is at most ``tolerance``.
    """
    params = np.zeros(num_params)
    history = deque(maxlen=12)
    loss, gradient = objective(params)
    for _ in range(max_iterations):
        step = -_lbfgs_direction(gradient, history)
        new_loss, new_gradient = objective(params + step)
        while new_loss > loss + 1e-4 * (gradient @ step) and np.abs(step).max() > 1e-12:
            step /= 2
            new_loss, new_gradient = objective(params + step)
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        improvement = loss - new_loss
        params = params + step
        loss = new_loss
        gradient = new_gradient
        if improvement <= tolerance * abs(loss):
            break
    return params


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, ...]]
) -> np.ndarray:
    """Approximate the inverse Hessian times the gradient using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
