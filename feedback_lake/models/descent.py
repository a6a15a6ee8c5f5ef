"""Limited-memory BFGS (L-BFGS) optimizer that updates model coefficients between data passes.

An optimizer is a generator: it yields the next point to evaluate and receives the loss and
gradient at that point. It only stores vocabulary-sized vectors.
"""

from collections import deque
from collections.abc import Callable, Generator, Sequence
from typing import NamedTuple

import numpy as np


class Solution(NamedTuple):
    """An optimizer's final point, iteration count and convergence status."""

    point: np.ndarray
    iterations: int
    converged: bool


Evaluation = tuple[float, np.ndarray]
Optimizer = Generator[np.ndarray, Evaluation, Solution]
# Multiplies a gradient by an approximate inverse Hessian.
Preconditioner = Callable[[np.ndarray], np.ndarray]

# Convergence threshold on the distance to the optimum, relative to the coefficient norm.
TOLERANCE = 0.02

_RECENT_STEPS = 10
_HISTORY_SIZE = 20
_MAX_BACKTRACKS = 20
# After this many steps, most rows are already on their final side of the margin.
_WARMUP_STEPS = 10
# Relative improvements in the objective below this are indistinguishable from rounding error.
_RESOLUTION = 1e-5


def minimize_lbfgs(
    size: int,
    precondition: Preconditioner,
    max_iterations: int,
    update_preconditioner: Callable[[np.ndarray], Preconditioner] | None = None,
) -> Optimizer:
    """Minimize a convex loss plus half the squared L2 norm of its `size` coefficients.

    `update_preconditioner` is called once after warmup to get one suited to the current point.
    """
    point = np.zeros(size)
    objective, gradient = yield point
    history = deque(maxlen=_HISTORY_SIZE)
    for iteration in range(max_iterations):
        if _has_converged(point, gradient, history):
            return Solution(point, iteration, True)
        if update_preconditioner and iteration == _WARMUP_STEPS:
            precondition = update_preconditioner(point)
        step = -_apply_inverse_hessian(gradient, history, precondition)
        step *= min(1, -objective / _dot(gradient, step))
        expected_decrease = -_dot(gradient, step)
        for _ in range(_MAX_BACKTRACKS):
            trial = point + step
            loss, loss_gradient = yield trial
            trial_objective = loss + _dot(trial, trial) / 2
            if trial_objective < objective + 1e-4 * _dot(gradient, step):
                break
            # Rounding can mask a small loss decrease, so also check the mean slope along the step.
            mean_slope = _dot(gradient + loss_gradient + trial, step) / 2
            if trial_objective <= objective * (
                1 + _RESOLUTION
            ) and mean_slope < 0.1 * _dot(gradient, step):
                break
            step /= 2
        else:
            return Solution(
                point, iteration, bool(expected_decrease <= _RESOLUTION * objective)
            )
        grad_delta = loss_gradient + trial - gradient
        if _dot(step, grad_delta) > 0:
            history.append((step, grad_delta, _dot(step, grad_delta)))
        point = trial
        objective = trial_objective
        gradient = loss_gradient + trial
    return Solution(point, max_iterations, _has_converged(point, gradient, history))


def _has_converged(point: np.ndarray, gradient: np.ndarray, history: deque) -> bool:
    """Return whether the estimated distance to the optimum is within tolerance.

    The L2 penalty makes the gradient norm an upper bound on that distance. The bound loosens as
    the row count grows, so the net displacement over recent steps is also used as an estimate.
    """
    error_estimates = [gradient]
    if len(history) >= _RECENT_STEPS:
        error_estimates.append(sum(step for step, *_ in list(history)[-_RECENT_STEPS:]))
    return any(
        _dot(error, error) <= TOLERANCE**2 * _dot(point, point)
        for error in error_estimates
    )


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque, precondition: Preconditioner
) -> np.ndarray:
    """Apply the two-loop recursion (Nocedal and Wright, Numerical Optimization, algorithm 7.4)."""
    direction, alphas = gradient.copy(), []
    for step, grad_delta, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * grad_delta
    direction = precondition(direction)
    if history:
        _, grad_delta, curvature = history[-1]
        direction *= curvature / _dot(grad_delta, precondition(grad_delta))
    for step, grad_delta, curvature in history:
        direction += (alphas.pop() - _dot(grad_delta, direction) / curvature) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product. Unlike with BLAS, the result does not depend on the thread count."""
    return np.einsum("i,i", left, right)


def minimize_batched(
    optimizers: dict[int, Optimizer],
    evaluate: Callable[[dict[int, np.ndarray]], Sequence[Evaluation]],
) -> dict[int, Solution]:
    """Run optimizers in lockstep, batching all pending points into one `evaluate` call."""
    points = {key: next(optimizer) for key, optimizer in optimizers.items()}
    results = {}
    while points:
        for key, evaluation in list(zip(points, evaluate(points))):
            try:
                points[key] = optimizers[key].send(evaluation)
            except StopIteration as stop:
                results[key] = stop.value
                del points[key]
    return results
