"""L-BFGS optimizer for a few hundred weights. It matches MLlib's steps, with the loss aggregated by the caller."""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

_NUM_CORRECTIONS = 10
_MAX_LINE_SEARCH_TRIALS = 10
_CONVERGENCE_WINDOW = 20
_TOLERANCE = 1e-6
_WOLFE_C1 = 1e-4
_WOLFE_C2 = 0.9


class Point(NamedTuple):
    """A weight vector with the loss and gradient evaluated at it."""

    weights: np.ndarray
    loss: float
    gradient: np.ndarray


class _Trial(NamedTuple):
    step: float
    loss: float
    slope: float
    point: Point


def _compute_search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Run the two-loop recursion over `history`, pairs of weight delta `s` and gradient delta `y`, newest first."""
    direction, alphas = -gradient, []
    for s, y in history:
        alphas.append(s @ direction / (s @ y))
        direction -= alphas[-1] * y
    if history:
        s, y = history[0]
        direction *= s @ y / (y @ y)
    for (s, y), alpha in zip(reversed(history), reversed(alphas)):
        direction += (alpha - y @ direction / (s @ y)) * s
    return direction


def _interpolate_cubic_step(*endpoints: _Trial) -> float:
    """Return the step that minimizes the cubic interpolant of two trials, clipped away from both endpoints."""
    left, right = sorted(endpoints, key=lambda trial: trial.step)
    width = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = np.sqrt(max(d1**2 - left.slope * right.slope, 0))
    return right.step - width * np.clip(
        (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2), 0.1, 0.9
    )


def _line_search(
    objective: Callable[[np.ndarray], Point],
    start: Point,
    direction: np.ndarray,
    step: float,
) -> Point | None:
    """Return a point along `direction` that satisfies the strong Wolfe conditions, or None if the search fails."""
    low = origin = _Trial(0.0, start.loss, start.gradient @ direction, start)
    if not origin.slope < 0:
        return None

    def evaluate_step(step_size: float) -> _Trial:
        point = objective(start.weights + step_size * direction)
        return _Trial(step_size, point.loss, point.gradient @ direction, point)

    def has_sufficient_decrease(trial: _Trial) -> bool:
        return (
            trial.loss <= origin.loss + _WOLFE_C1 * trial.step * origin.slope
            and trial.loss < low.loss
        )

    high, trials_left = None, _MAX_LINE_SEARCH_TRIALS
    while trials_left:
        is_bracketing = high is None
        trial = evaluate_step(
            step if is_bracketing else _interpolate_cubic_step(low, high)
        )
        if not has_sufficient_decrease(trial):
            high = trial
        elif abs(trial.slope) <= -_WOLFE_C2 * origin.slope:
            return trial.point
        else:
            if trial.slope * (1 if is_bracketing else high.step - low.step) >= 0:
                high = low
            low, step = trial, 1.5 * step
        trials_left = (
            _MAX_LINE_SEARCH_TRIALS if is_bracketing and high else trials_left - 1
        )
    return None


def minimize(
    objective: Callable[[np.ndarray], Point], point: Point, max_iterations: int
) -> Point:
    """Minimize `objective` from `point`, stopping at `max_iterations`, on convergence or if the line search fails."""
    history = deque(maxlen=_NUM_CORRECTIONS)
    losses = deque([np.inf], maxlen=_CONVERGENCE_WINDOW)
    for iteration in range(max_iterations):
        grad_norm = np.linalg.norm(point.gradient)
        if grad_norm <= _TOLERANCE or max(losses) - point.loss <= _TOLERANCE:
            break
        next_point = _line_search(
            objective,
            point,
            _compute_search_direction(point.gradient, history),
            1.0 if iteration else 1 / grad_norm,
        )
        if next_point is None and history:
            history.clear()
            next_point = _line_search(objective, point, -point.gradient, 1.0)
        if next_point is None:
            break
        history.appendleft(
            (next_point.weights - point.weights, next_point.gradient - point.gradient)
        )
        losses.append(next_point.loss)
        point = next_point
    return point
