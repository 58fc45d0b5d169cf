"""Optimizer for the linear models: picks the next coefficients from the last pass's loss and gradient.

Implements L-BFGS (Liu and Nocedal 1989) as a generator so that many fits can share a single
pass over the data. It operates only on coefficient vectors, never on rows.
"""

import logging
from collections import deque
from collections.abc import Generator
from typing import NamedTuple

import numpy as np

log = logging.getLogger(__name__)

_HISTORY_SIZE = 20
_MAX_LINE_SEARCH_STEPS = 25
# A fit has converged when the next step's expected decrease is below this fraction of the objective.
_SMOOTH_TOLERANCE = 1e-7
_HINGE_TOLERANCE = 2e-5
# The hinge loss is initially smoothed over this margin width. The width is then reduced until the
# duality gap due to smoothing is at most the given fraction of the objective.
_INITIAL_SMOOTHING = 0.03
_SMOOTHING_TOLERANCE = 0.01


class Evaluation(NamedTuple):
    objective: float
    softening_cost: float
    gradient: np.ndarray


class Preconditioner:
    """Approximate inverse Hessian, assuming equal curvature per row and correlation only among ``core`` features.

    Built from each feature's sum and sum of squares, and the Gram matrix of the core features. Without that matrix,
    co-occurring terms, such as a bigram and its words, require more and more passes as the row count grows.
    The last element of a coefficient vector is the intercept, which is not penalised.
    """

    def __init__(
        self,
        n_rows: int,
        sums: np.ndarray,
        sum_squares: np.ndarray,
        core: np.ndarray,
        gram: np.ndarray,
    ):
        self.mean = np.append(sums / n_rows, 0.0)
        scatter = sum_squares - sums**2 / n_rows
        self.core = core
        scatter[core], self.axes = np.linalg.eigh(
            gram - np.outer(sums[core], sums[core]) / n_rows
        )
        self.scatter = np.append(np.maximum(scatter, 0.0), n_rows)
        self.penalized = np.append(np.ones(len(sums)), 0.0)

    def curvature(self, step: np.ndarray, gradient_change: np.ndarray) -> float:
        """Estimate the per-row curvature from the change in gradient over a step."""
        loss_curvature = step @ (gradient_change - self.penalized * step)
        centred = np.append(step[:-1], step[-1] + self.mean @ step)
        centred[self.core] = centred[self.core] @ self.axes
        return max(loss_curvature / max(self.scatter @ centred**2, 1e-300), 1e-9)

    def solve(self, gradient: np.ndarray, curvature: float) -> np.ndarray:
        step = gradient - self.mean * gradient[-1]
        step[self.core] = step[self.core] @ self.axes
        step /= self.penalized + curvature * self.scatter
        step[self.core] = self.axes @ step[self.core]
        step[-1] -= self.mean @ step
        return step


def _compute_search_direction(
    gradient: np.ndarray, history: deque, precond: Preconditioner, curvature: float
) -> np.ndarray:
    """Compute the preconditioned descent direction with the L-BFGS two-loop recursion."""
    alphas = []
    for step, gradient_change in reversed(history):
        alphas.append(step @ gradient / (step @ gradient_change))
        gradient = gradient - alphas[-1] * gradient_change
    direction = precond.solve(gradient, curvature)
    for step, gradient_change in history:
        direction += step * (
            alphas.pop() - gradient_change @ direction / (step @ gradient_change)
        )
    return -direction


def _line_search(
    point: np.ndarray, direction: np.ndarray, smoothing: float, current: Evaluation
) -> Generator[tuple[np.ndarray, float], Evaluation, tuple[float, Evaluation]]:
    """Find a step size that satisfies the weak Wolfe conditions; it is nearly always 1."""
    initial_slope = current.gradient @ direction
    # Lower and upper bounds that bracket the step size, with their evaluations.
    low, low_eval = 0.0, current
    high, high_eval = None, None
    step_size = 1.0
    for _ in range(_MAX_LINE_SEARCH_STEPS):
        trial = yield point + step_size * direction, smoothing
        if trial.objective > current.objective + 1e-4 * step_size * initial_slope:
            high, high_eval = step_size, trial
        elif trial.gradient @ direction < 0.9 * initial_slope:
            low, low_eval = step_size, trial
        else:
            return step_size, trial
        if high is None:
            step_size *= 4
            continue
        # Try the intersection of the tangents at both bounds, which locates a single kink exactly.
        low_slope = low_eval.gradient @ direction
        high_slope = high_eval.gradient @ direction
        mean_slope = (high_eval.objective - low_eval.objective) / (high - low)
        step_size = low + (high - low) * np.clip(
            (high_slope - mean_slope) / (high_slope - low_slope), 1e-3, 0.9
        )
    return low, low_eval


def minimize_lbfgs(
    precond: Preconditioner, c: float, is_hinge: bool, max_iterations: int
) -> Generator[tuple[np.ndarray, float], Evaluation, np.ndarray]:
    """Yield (coefficients, smoothing) for the caller to evaluate, then return the best coefficients."""
    smoothing, tolerance = (
        (_INITIAL_SMOOTHING, _HINGE_TOLERANCE) if is_hinge else (1.0, _SMOOTH_TOLERANCE)
    )
    point = np.zeros(len(precond.mean))
    history = deque(maxlen=_HISTORY_SIZE)
    curvature = c / 4
    current = yield point, smoothing
    last_decrease = current.objective
    for _ in range(max_iterations):
        direction = _compute_search_direction(
            current.gradient, history, precond, curvature
        )
        expected_decrease = -current.gradient @ direction
        is_oversmoothed = (
            is_hinge
            and current.softening_cost > _SMOOTHING_TOLERANCE * current.objective
        )
        if is_oversmoothed and expected_decrease < current.softening_cost / 10:
            smoothing *= np.clip(
                0.7 * _SMOOTHING_TOLERANCE * current.objective / current.softening_cost,
                0.2,
                0.6,
            )
            current = yield point, smoothing
            continue
        # The expected decrease relies on the last step's curvature, which may be inaccurate after a long step.
        if max(expected_decrease, last_decrease / 100) <= tolerance * current.objective:
            break
        step_size, trial = yield from _line_search(point, direction, smoothing, current)
        step = step_size * direction
        gradient_change = trial.gradient - current.gradient
        point, current, last_decrease = (
            point + step,
            trial,
            current.objective - trial.objective,
        )
        if not step @ gradient_change > 0:
            break
        history.append((step, gradient_change))
        curvature = precond.curvature(step, gradient_change)
    else:
        log.warning(
            "A fit with c = %s has not converged after %d iterations", c, max_iterations
        )
    return point
