"""Newton solvers on Spark aggregates, for one fit or a batch of penalised fits that share each pass over the data.

Spark aggregates the loss, gradient and Hessian; only these model-sized arrays are handled here. With an L1
penalty the step is a proximal Newton step (Lee, Sun and Saunders 2014).
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Most fits take under ten passes. An outlier can stall progress for about seven passes per order of magnitude, and a
# loss with no minimum stalls indefinitely. Fits that reach this limit are reported as unconverged.
MAX_PASSES = 150
# Relative changes in the objective below this threshold are treated as rounding error.
TOLERANCE = 1e-12
# Inner iteration limits for one step. A step that is still inexact at the limit is refined in the next pass.
_MAX_SWEEPS_PER_PASS = 500
_MAX_CG_ITERATIONS = 200


class Derivatives(NamedTuple):
    """A loss with its gradient and Hessian. The first axis indexes the fits."""

    loss: np.ndarray
    gradient: np.ndarray
    hessian: np.ndarray


class Solution(NamedTuple):
    coefficients: np.ndarray
    converged: np.ndarray


def get_rounding_tolerance(objective: np.ndarray | float) -> np.ndarray | float:
    """Return the threshold below which a change in the objective is treated as rounding error."""
    return TOLERANCE * np.maximum(np.abs(objective), 1)


def minimize_smooth(
    start: np.ndarray,
    evaluate: Callable[[np.ndarray], float],
    propose_step: Callable[[], tuple[np.ndarray, str | None]],
) -> tuple[np.ndarray, str]:
    """Minimise a smooth objective. Return the best point and the status from `propose_step`, or else 'unconverged'.

    `evaluate(point)` computes the objective in one pass. If it is no worse than before, `propose_step()` returns
    the next step, plus a status if that step is the last. Otherwise the previous step is halved.
    """
    point = start
    step = np.zeros_like(start)
    best_objective = np.inf
    for _ in range(MAX_PASSES):
        objective = evaluate(point + step)
        if np.isfinite(
            objective
        ) and objective <= best_objective + get_rounding_tolerance(objective):
            point, best_objective = point + step, objective
            step, status = propose_step()
            if status:
                return point + step, status
        else:
            step = step / 2
    return point, "unconverged"


def solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    precondition: Callable[[np.ndarray], np.ndarray],
    gradient: np.ndarray,
    objective: float,
) -> np.ndarray:
    """Solve for the Newton step by preconditioned conjugate gradient, using only Hessian-vector products.

    The tolerance is loose while the predicted relative decrease is large, and tightens towards the optimum.
    """
    step = np.zeros_like(gradient)
    residual = gradient
    direction = precondition(gradient)
    norm_sq = residual @ direction
    rounding_tol = get_rounding_tolerance(objective)
    stopping_tol = max(
        norm_sq * min(0.01, norm_sq * TOLERANCE / rounding_tol),
        rounding_tol * TOLERANCE,
    )
    for _ in range(_MAX_CG_ITERATIONS):
        if norm_sq <= stopping_tol:
            break
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        step = step + step_size * direction
        residual = residual - step_size * product
        preconditioned = precondition(residual)
        norm_sq, prev_norm_sq = residual @ preconditioned, norm_sq
        direction = preconditioned + norm_sq / prev_norm_sq * direction
    return step


def minimize(
    evaluate: Callable[[np.ndarray, np.ndarray], Derivatives],
    l1: np.ndarray,
    l2: np.ndarray,
    start: np.ndarray,
) -> Solution:
    """Minimise loss(b) + sum(l1 * |b| + l2 * b^2 / 2) for each row of `l1`, `l2` and `start`.

    `evaluate(fit_ids, coefficients)` makes one pass for the unconverged fits. A step that does not lower the
    objective is halved in the next pass. A fit converges when it meets the optimality conditions to within
    rounding error and its next step is small. Fits that do not converge keep the best point found.
    """
    accepted, trial = np.zeros(l1.shape), start.copy()
    best_objective = np.full(len(l1), np.inf)
    converged = np.zeros(len(l1), dtype=bool)
    for _ in range(MAX_PASSES):
        fit_ids = np.flatnonzero(~converged)
        if not fit_ids.size:
            break
        point = trial[fit_ids]
        loss, gradient, hessian = evaluate(fit_ids, point)
        objective = loss + (
            l1[fit_ids] * np.abs(point) + l2[fit_ids] * point**2 / 2
        ).sum(axis=1)
        tol = get_rounding_tolerance(objective)
        accept = np.isfinite(objective + hessian.sum(axis=(1, 2))) & (
            objective <= best_objective[fit_ids] + tol
        )

        rejected_ids = fit_ids[~accept]
        fit_ids = fit_ids[accept]
        point = point[accept]
        trial[rejected_ids] = (trial[rejected_ids] + accepted[rejected_ids]) / 2
        accepted[fit_ids], best_objective[fit_ids] = point, objective[accept]

        gradient = gradient[accept] + l2[fit_ids] * point
        hessian = _regularize_hessian(hessian[accept], l2[fit_ids])
        trial[fit_ids] = _solve_l1_subproblem(hessian, gradient, l1[fit_ids], point)
        pred_decrease = gradient * (point - trial[fit_ids]) + l1[fit_ids] * (
            np.abs(point) - np.abs(trial[fit_ids])
        )
        kkt_error = _compute_kkt_violations(
            gradient, l1[fit_ids], point
        ) ** 2 / np.diagonal(hessian, axis1=1, axis2=2)
        optimal = (
            np.maximum(pred_decrease.sum(axis=1), kkt_error.max(axis=1)) <= tol[accept]
        )
        converged[fit_ids] = optimal & np.isclose(
            trial[fit_ids], point, rtol=1e-4, atol=1e-4
        ).all(axis=1)
    return Solution(np.where(converged[:, None], trial, accepted), converged)


def _compute_kkt_violations(
    gradient: np.ndarray, l1: np.ndarray, point: np.ndarray
) -> np.ndarray:
    """Return the violations of the KKT conditions: |gradient| <= l1 at zero, else gradient = -l1 * sign(point)."""
    return np.where(
        point == 0, np.maximum(np.abs(gradient) - l1, 0), gradient + l1 * np.sign(point)
    )


def _regularize_hessian(hessian: np.ndarray, l2: np.ndarray) -> np.ndarray:
    """Add the L2 penalty to the diagonal, plus a small damping term that keeps singular systems solvable."""
    diagonal = np.diagonal(hessian, axis1=1, axis2=2)
    damping = np.where(diagonal > 0, 1e-13 * diagonal, 1 - diagonal)
    return hessian + (l2 + damping)[:, :, None] * np.eye(l2.shape[1])


def _solve(matrices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.linalg.solve(matrices, vectors[:, :, None])[:, :, 0]


def _solve_l1_subproblem(
    hessian: np.ndarray, gradient: np.ndarray, l1: np.ndarray, point: np.ndarray
) -> np.ndarray:
    """Minimise the local quadratic approximation plus the L1 penalty.

    A coordinate descent sweep selects the active set of non-zero coefficients. Sweeps alone converge slowly when
    covariates are correlated, so each is followed by an exact solve on the active set.
    """
    if not l1.any():
        return point - _solve(hessian, gradient)
    rhs = np.einsum("kij,kj->ki", hessian, point) - gradient
    coefs = point.copy()
    for _ in range(_MAX_SWEEPS_PER_PASS):
        prev_coefs = coefs.copy()
        for j in range(coefs.shape[1]):
            coefs[:, j] = 0
            residual = rhs[:, j] - (hessian[:, j] * coefs).sum(axis=1)
            excess = np.abs(residual) - l1[:, j]
            coefs[:, j] = np.where(
                excess > 1e-10 * l1[:, j],
                np.sign(residual) * excess / hessian[:, j, j],
                0,
            )
        if np.allclose(coefs, prev_coefs, rtol=1e-11, atol=1e-13):
            break
        coefs = _solve_active_set(hessian, rhs, l1, coefs)
    return coefs


def _solve_active_set(
    hessian: np.ndarray, rhs: np.ndarray, l1: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Move towards the exact minimum for the current signs, stopping where a coefficient reaches zero."""
    active = start != 0
    system = np.where(
        active[:, :, None] & active[:, None, :], hessian, np.eye(start.shape[1])
    )
    optimum = _solve(system, np.where(active, rhs - l1 * np.sign(start), 0))
    max_step_sizes = np.divide(
        start, start - optimum, out=np.ones(start.shape), where=start * optimum < 0
    )
    return start + max_step_sizes.min(axis=1, keepdims=True) * (optimum - start)
