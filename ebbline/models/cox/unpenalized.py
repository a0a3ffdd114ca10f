"""Fitting and statistical inference for the unpenalised Cox model."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from ebbline.functions.numeric import Z_95
from ebbline.models.blocks import RowBlocks
from ebbline.models.cox.efron import Likelihood, compute_likelihood
from ebbline.models.cox.likelihood import survival_blocks
from ebbline.models.cox.model import CoxModel
from ebbline.models.newton import minimize_smooth
from ebbline.operators.scaling import Scaling
from ebbline.session import create_local_df

# A difference of doubles below this fraction of its operands is treated as cancellation error.
_PRECISION = 1e-12

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CoxFit:
    """Cox fit result. `status` is 'converged', 'singular' or 'unconverged'. The model has terms only if converged."""

    covariates: tuple[str, ...]
    status: str
    degrees: int
    null_log_likelihood: float
    log_likelihood: float | None = None
    model: CoxModel = CoxModel()
    # (name, coefficient, standard error) for each fitted covariate, in its original units.
    estimates: tuple[tuple[str, float, float], ...] = ()
    # Matrix R of shape (covariates, degrees), where R @ R.T is the coefficient covariance in the original units.
    covariance_root: np.ndarray | None = None

    @classmethod
    def fit(
        cls, table: DataFrame, covariates: Sequence[str], efron: bool = True
    ) -> "CoxFit":
        """Maximise the partial likelihood with Efron or Breslow tie handling. Constant covariates are excluded."""
        scaling = Scaling.fit(table, covariates)
        non_constant = scaling.deviation > 0
        with survival_blocks(table, scaling) as blocks:
            solver = _WhitenedNewtonSolver(
                blocks, np.eye(len(covariates))[:, non_constant], efron
            )
            weight, status = minimize_smooth(
                np.zeros(len(covariates)), solver.measure, solver.propose
            )

        base_fields = (
            scaling.columns,
            status,
            int(non_constant.sum()),
            0 - solver.passes[0].loss,
        )
        if status != "converged":
            log.warning(
                "the Cox likelihood has no unique finite maximum: the fit is %s", status
            )
            return cls(*base_fields)
        scale = np.where(non_constant, scaling.deviation, 1)
        se = np.linalg.norm(solver.basis, axis=1) / scale
        estimates = zip(
            np.compress(non_constant, covariates).tolist(),
            (weight / scale)[non_constant],
            se[non_constant],
        )
        model = CoxModel(scaling.columns, scaling.mean, scale, weight)
        return cls(
            *base_fields,
            0 - solver.passes[-1].loss,
            model,
            tuple(estimates),
            solver.basis / scale[:, None],
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return each covariate's coefficient, hazard ratio, standard error, 95% confidence interval and Wald test."""
        test_results = {
            name: (
                coefficient,
                std_error,
                math.erfc(abs(coefficient / std_error) / math.sqrt(2)),
            )
            for name, coefficient, std_error in self.estimates
        }
        rows = [
            (name, *test_results.get(name, (None, None, None)))
            for name in self.covariates
        ]
        return create_local_df(
            spark,
            rows,
            "covariate string, coefficient double, std_error double, p_value double",
        ).selectExpr(
            "covariate",
            "coefficient",
            "exp(coefficient) as hazard_ratio",
            "std_error",
            f"coefficient - {Z_95}D * std_error as lower_95",
            f"coefficient + {Z_95}D * std_error as upper_95",
            "coefficient / std_error as z",
            "p_value",
        )

    def statistics(self, spark: SparkSession) -> DataFrame:
        """Return one row with the status, log-likelihoods, partial AIC and likelihood-ratio test."""
        fit_stats = (None, None, None)
        if self.log_likelihood is not None:
            lr_stat = 2 * (self.log_likelihood - self.null_log_likelihood)
            fit_stats = (
                2 * self.degrees - 2 * self.log_likelihood,
                lr_stat,
                chi_squared_sf(lr_stat, self.degrees),
            )
        return create_local_df(
            spark,
            [
                (
                    self.status,
                    self.degrees,
                    self.log_likelihood,
                    self.null_log_likelihood,
                    *fit_stats,
                )
            ],
            "status string, degrees int, log_likelihood double, null_log_likelihood double,"
            " partial_aic double, ratio_statistic double, p_value double",
        )


class _WhitenedNewtonSolver:
    """Computes Newton steps in a basis where the information matrix is the identity.

    One outlier can make covariates so nearly collinear that the other rows are lost to rounding in cross-product
    sums. Each pass therefore projects the rows onto the previous pass's basis before forming any products,
    as in an iterated Cholesky QR decomposition. Rank is determined from that basis, at the precision of the rows.
    """

    def __init__(self, blocks: RowBlocks, basis: np.ndarray, efron: bool):
        self._blocks, self._efron = blocks, efron
        # Once the fit has converged, basis @ basis.T is the covariance of the coefficients.
        self.basis = basis
        self.passes: list[Likelihood] = []

    def measure(self, coefficients: np.ndarray) -> float:
        self.passes.append(
            likelihood := compute_likelihood(
                self._blocks, coefficients, self.basis, self._efron
            )
        )
        return likelihood.loss if np.isfinite(likelihood.information).all() else np.inf

    def propose(self) -> tuple[np.ndarray, str | None]:
        _, gradient, information, magnitude = self.passes[-1]
        zero_step = np.zeros(len(self.basis))
        if not gradient.size:
            return zero_step, "converged"
        if not magnitude > 0:
            return zero_step, "singular"
        eigenvalues, eigenvectors = np.linalg.eigh(information)
        above_tolerance = eigenvalues > _PRECISION * magnitude
        whitening = eigenvectors / np.sqrt(
            np.maximum(eigenvalues, _PRECISION * magnitude)
        )
        self.basis = self.basis @ whitening
        rows = self.basis[self.basis.any(axis=1)]
        min_singular_value = np.linalg.svd(
            rows / np.linalg.norm(rows, axis=1, keepdims=True), compute_uv=False
        )[-1]
        if min_singular_value < _PRECISION or not above_tolerance.any():
            return zero_step, "singular"
        if np.abs(rows).max() > _PRECISION**-2:
            # Monotone likelihood: the information vanishes along a direction with no finite maximum.
            return zero_step, "unconverged"
        if not above_tolerance.all():
            return zero_step, None
        # The step is in standard errors. It is also small on a plateau, so check that the information is stable too.
        step = whitening.T @ gradient
        converged = (
            np.abs(step).max() < 1e-7 + 1e-14 / min_singular_value
            and np.abs(eigenvalues - 1).max() < 0.01
        )
        return -self.basis @ step, "converged" if converged else None


def chi_squared_sf(statistic: float, dof: int) -> float:
    """Compute the chi-squared survival function, using its finite series for integer degrees of freedom."""
    if statistic <= 0 or dof == 0:
        return 1.0
    half_stat = statistic / 2
    powers = np.arange(dof % 2 / 2, dof / 2)
    series = sum(
        math.exp(power * math.log(half_stat) - half_stat - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, series + dof % 2 * math.erfc(math.sqrt(half_stat)))
