"""Orthant-wise limited-memory quasi-Newton (OWL-QN) minimisation (Andrew and Gao, 2007).

The optimiser is a generator that requests one objective evaluation at a time. This lets the caller
batch evaluations for many optimisers into a single Spark job, which MLlib's optimisers cannot do.
"""

from collections import deque
from collections.abc import Callable, Generator

import numpy as np

HISTORY_SIZE = 8
PROGRESS_STEPS = 5
SUFFICIENT_DECREASE = 1e-4
MIN_STEP_SIZE = 1e-6

Minimiser = Generator[np.ndarray, tuple[float, np.ndarray], np.ndarray]
Preconditioner = Callable[[np.ndarray], np.ndarray]


def minimise(
    start: np.ndarray,
    l1: np.ndarray,
    scale: Preconditioner,
    tolerance: float,
    max_evaluations: int,
) -> Minimiser:
    """Minimise ``f(x) + l1 @ abs(x)`` for a smooth, convex, non-negative ``f``.

    Yields points, receives the value and gradient of ``f`` at each, and returns the best point.
    The preconditioner ``scale`` multiplies by an estimate of the inverse Hessian. Stops once the
    total decrease over ``PROGRESS_STEPS`` steps is at most ``tolerance`` times the objective.
    """
    l1_mask = l1 > 0 if l1.any() else None
    point, history = start, deque(maxlen=HISTORY_SIZE)
    loss, gradient = yield point
    losses = deque([loss + _dot(l1, np.abs(point))], maxlen=PROGRESS_STEPS + 1)
    step_size = 0.0
    for _ in range(max_evaluations - 1):
        if not step_size:
            subgrad = (
                gradient
                if l1_mask is None
                else _min_norm_subgradient(point, gradient, l1)
            )
            direction = _search_direction(subgrad, scale, history)
            if l1_mask is not None:
                orthant = np.where(point != 0, point, -subgrad)
            directional_derivative = _dot(subgrad, direction)
            if directional_derivative >= 0:
                break
            step_size = (
                1.0 if history else min(1.0, -losses[-1] / directional_derivative)
            )

        trial_point = point + np.float32(step_size) * direction
        if l1_mask is not None:
            trial_point *= ~l1_mask | (trial_point * orthant > 0)
        loss, trial_gradient = yield trial_point
        loss += _dot(l1, np.abs(trial_point))
        point_delta = trial_point - point
        expected_change = _dot(subgrad, point_delta)
        if not loss <= losses[-1] + SUFFICIENT_DECREASE * min(expected_change, 0):
            step_size *= _backtrack(loss - losses[-1], expected_change)
            if step_size < MIN_STEP_SIZE:
                break
            continue

        grad_delta = trial_gradient - gradient
        if l1_mask is not None:
            grad_delta *= point_delta != 0
        if (curvature := _dot(point_delta, grad_delta)) > 0:
            history.append((point_delta, grad_delta, curvature))
        point = trial_point
        gradient = trial_gradient
        step_size = 0.0
        losses.append(loss)
        if len(losses) == losses.maxlen and losses[0] - loss <= tolerance * loss:
            break
    return point


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threads stall when Spark tasks occupy the cores."""
    return float(np.einsum("i,i", left, right))


def _min_norm_subgradient(
    point: np.ndarray, gradient: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Return the minimum-norm subgradient: zero where the L1 penalty keeps a weight at zero."""
    soft_thresholded = gradient - np.clip(gradient, -l1, l1)
    return np.where(point == 0, soft_thresholded, gradient + np.copysign(l1, point))


def _search_direction(
    subgrad: np.ndarray, scale: Preconditioner, history: deque
) -> np.ndarray:
    """Compute the search direction from the subgradient using the L-BFGS two-loop recursion."""
    direction, alphas = -subgrad, []
    for point_delta, grad_delta, curvature in reversed(history):
        alphas.append(_dot(point_delta, direction) / curvature)
        direction -= alphas[-1] * grad_delta
    direction = scale(direction)
    if history:
        _, grad_delta, curvature = history[-1]
        direction *= curvature / max(_dot(grad_delta, scale(grad_delta)), 1e-30)
    for point_delta, grad_delta, curvature in history:
        direction += (
            alphas.pop() - _dot(grad_delta, direction) / curvature
        ) * point_delta
    return direction


def _backtrack(actual_change: float, expected_change: float) -> float:
    """Return the shrink factor for a rejected line search step, using quadratic interpolation."""
    excess = actual_change - expected_change
    return (
        float(np.clip(-expected_change / (2 * excess), 0.1, 0.5)) if excess > 0 else 0.5
    )
