"""Elastic-net Cox models with Breslow tie handling (Simon, Friedman, Hastie and Tibshirani 2011).

At penalty alpha and L1 ratio r, the coefficients b minimise -L / n + alpha * (r |b| + (1 - r) b^2 / 2).
Fitting the regularisation path sequentially would take hundreds of passes over the data. Instead, a few anchor
penalties are fitted in one batch and the rest in a second, each warm-started by interpolating between its two
anchors. This takes about a dozen passes, which all folds share in cross-validation.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.models.blocks import RowBlocks
from ebbline.models.cox.likelihood import (
    NO_FOLD,
    negative_log_likelihood,
    survival_blocks,
)
from ebbline.models.cox.model import CoxModel
from ebbline.models.newton import Derivatives, Solution, minimize
from ebbline.operators.concordance import RISK_DECIMALS, compute_concordance_in_ranges
from ebbline.operators.scaling import Scaling
from ebbline.session import create_local_df, get_shuffle_partitions
from ebbline.settings import PathSettings

# Fallback score for a fold whose fit fails or whose concordance is undefined.
RANDOM_CONCORDANCE = 0.5
# Number of steps between anchor penalties. The last penalty is always an anchor.
ANCHOR_SPACING = 9
# Riders sampled per risk range. The sample only affects partitioning, not the results.
_SAMPLES_PER_RANGE = 60

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PenaltyPath:
    """One model per penalty, starting at the smallest that zeroes all coefficients. Empty if there are no events.

    A fit that has not `converged` keeps the best coefficients found.
    """

    alphas: tuple[float, ...] = ()
    models: tuple[CoxModel, ...] = ()
    converged: tuple[bool, ...] = ()

    @classmethod
    def fit(
        cls,
        table: DataFrame,
        covariates: Sequence[str],
        settings: PathSettings = PathSettings(),
    ) -> "PenaltyPath":
        if table.where("event").isEmpty():
            return cls()
        scaling = Scaling.fit(table, covariates)
        with survival_blocks(table, scaling) as blocks:
            return _fit_paths(blocks, scaling, {NO_FOLD: scaling}, settings)[NO_FOLD]

    def at(self, step: int) -> CoxModel:
        """Return the model at a 1-based step, or a model with no terms if the path is empty."""
        return self.models[step - 1] if self.models else CoxModel()

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per step and covariate, including zero coefficients."""
        rows = [
            (step, name, alpha, *term, self.converged[step - 1])
            for step, (alpha, model) in enumerate(
                zip(self.alphas, self.models), start=1
            )
            for name, *term in zip(
                model.covariates, model.weight, model.center, model.spread
            )
        ]
        ddl = "step int, covariate string, alpha double, coefficient double, center double, spread double"
        return create_local_df(spark, rows, f"{ddl}, converged boolean")


@dataclass(frozen=True)
class CrossValidation:
    """The `path` fitted on the full table, and the held-out concordance per fold (row) and step (column)."""

    path: PenaltyPath
    scores: np.ndarray

    @classmethod
    def run(
        cls,
        table: DataFrame,
        covariates: Sequence[str],
        n_folds: int,
        settings: PathSettings = PathSettings(),
    ) -> "CrossValidation":
        """Refit the path with each `fold` held out, fitting the scaling on the training folds only."""
        if table.where("event").isEmpty():
            return cls(PenaltyPath(), np.empty((n_folds, 0)))
        fold_scalings = Scaling.fit_by(table, covariates, "fold")
        scalings = {
            held_out: Scaling.pooled(
                covariates,
                [stats for fold, stats in fold_scalings.items() if fold != held_out],
            )
            for held_out in (NO_FOLD, *range(n_folds))
        }
        with survival_blocks(table, scalings[NO_FOLD]) as blocks:
            paths = _fit_paths(blocks, scalings[NO_FOLD], scalings, settings)
        full_path = paths.pop(NO_FOLD)
        scores = np.full((n_folds, settings.steps), RANDOM_CONCORDANCE)
        concordance_df = _compute_held_out_concordance(
            table, covariates, paths, scalings[NO_FOLD].rows
        )
        for fold, step, concordance in (
            concordance_df.select("fold", "step", "concordance").dropna().collect()
        ):
            scores[fold, step] = concordance
        return cls(full_path, scores)

    @property
    def best_step(self) -> int:
        """The step with the highest mean concordance. Ties go to the larger penalty."""
        return int(self.scores.mean(axis=0).argmax()) + 1 if self.scores.size else 0

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per step, with the mean and population standard deviation of its scores."""
        summary = zip(
            self.path.alphas,
            self.scores.mean(axis=0),
            self.scores.std(axis=0),
            strict=True,
        )
        rows = [
            (step, *values, step == self.best_step)
            for step, values in enumerate(summary, start=1)
        ]
        ddl = "step int, alpha double, mean_concordance double, sd_concordance double, best boolean"
        return create_local_df(spark, rows, ddl)


def _get_covariate_scales(scaling: Scaling, settings: PathSettings) -> np.ndarray:
    """Return the scale on which each covariate's coefficient is penalised and reported."""
    return np.where(
        settings.standardize & (scaling.deviation > 0), scaling.deviation, 1.0
    )


def _compute_penalty_grid(
    blocks: RowBlocks, scaling: Scaling, settings: PathSettings
) -> np.ndarray:
    if not 0 < settings.l1_ratio <= 1:
        raise ValueError("a penalty path needs an L1 ratio above 0 and at most 1")
    (gradient,) = negative_log_likelihood(
        blocks, np.zeros((1, len(scaling.columns)))
    ).gradient
    max_gradient = np.abs(
        gradient * scaling.deviation / _get_covariate_scales(scaling, settings)
    ).max()
    return (
        max_gradient
        / (scaling.rows * settings.l1_ratio)
        * np.geomspace(1, settings.min_ratio, settings.steps)
    )


def _fit_paths(
    blocks: RowBlocks,
    block_scaling: Scaling,
    scalings: dict[int, Scaling],
    settings: PathSettings,
) -> dict[int, PenaltyPath]:
    """Fit one path per held-out fold, each with its own scaling, on blocks scaled by `block_scaling`.

    A Cox model is invariant to shifting a covariate, and rescaling one only rescales its penalty, so all folds
    can share one copy of the data.
    """
    alphas = _compute_penalty_grid(blocks, block_scaling, settings)

    def repeat_per_alpha(values: list) -> np.ndarray:
        return np.repeat(values, len(alphas), axis=0)

    held_out = repeat_per_alpha(list(scalings))
    non_constant = repeat_per_alpha(
        [scaling.deviation > 0 for scaling in scalings.values()]
    )
    scales = (
        repeat_per_alpha(
            [_get_covariate_scales(scaling, settings) for scaling in scalings.values()]
        )
        * block_scaling.inverse_deviation
    )
    strength = np.concatenate([alphas * scaling.rows for scaling in scalings.values()])[
        :, None
    ]

    def compute_derivatives(
        batch: np.ndarray, fit_ids: np.ndarray, coefs: np.ndarray
    ) -> Derivatives:
        # Deduplicate fits with the same fold and coefficients, such as a fold's anchors on the first pass.
        points, inverse = np.unique(
            np.column_stack([held_out[batch][fit_ids], coefs]),
            axis=0,
            return_inverse=True,
        )
        loss, gradient, hessian = (
            values[inverse.ravel()]
            for values in negative_log_likelihood(blocks, points[:, 1:], points[:, 0])
        )
        free_mask = non_constant[batch][fit_ids]
        return Derivatives(
            loss,
            gradient * free_mask,
            hessian * free_mask[:, :, None] * free_mask[:, None, :],
        )

    l1 = strength * settings.l1_ratio * scales
    l2 = strength * (1 - settings.l1_ratio) * scales**2
    solution = Solution(np.zeros(l1.shape), np.zeros(len(l1), bool))
    indices = np.arange(len(l1))
    is_anchor = np.isin(
        indices % len(alphas), [*range(0, len(alphas), ANCHOR_SPACING), len(alphas) - 1]
    )
    for batch in (is_anchor, ~is_anchor):
        start = [
            np.interp(indices[batch], indices[is_anchor], coefs)
            for coefs in solution.coefficients[is_anchor].T
        ]
        batch_solution = minimize(
            partial(compute_derivatives, batch),
            l1[batch],
            l2[batch],
            np.column_stack(start),
        )
        solution.coefficients[batch], solution.converged[batch] = batch_solution
    if not solution.converged.all():
        log.warning(
            "%d elastic-net Cox fits did not converge", (~solution.converged).sum()
        )
    weights = solution.coefficients * scales
    paths = {}
    for fold, scaling in scalings.items():
        make_model = partial(
            CoxModel,
            scaling.columns,
            scaling.mean,
            _get_covariate_scales(scaling, settings),
        )
        mask = held_out == fold
        paths[fold] = PenaltyPath(
            tuple(alphas),
            tuple(map(make_model, weights[mask])),
            tuple(solution.converged[mask]),
        )
    return paths


def _compute_held_out_concordance(
    table: DataFrame,
    covariates: Sequence[str],
    paths: dict[int, PenaltyPath],
    riders: int,
) -> DataFrame:
    """Compute each fold's concordance for every converged, non-zero model on its path. Steps are 0-based.

    The join fans each rider out to one row per step, so risk range bounds are precomputed from a sample of riders.
    """
    spark = table.sparkSession
    valid_models = [
        (fold, step, model)
        for fold, path in paths.items()
        for step, model in enumerate(path.models)
        if path.converged[step] and np.any(model.weight)
    ]
    n_ranges = math.ceil(get_shuffle_partitions(spark) / max(len(valid_models), 1))
    sample = np.zeros((1, len(covariates)))
    if n_ranges > 1:
        sample_size = n_ranges * _SAMPLES_PER_RANGE
        sample_df = table.where(
            F.pmod(F.xxhash64(*table.columns), F.lit(riders)) < sample_size
        ).select(*covariates)
        sample = np.array(sample_df.head(2 * sample_size) or sample, float)

    rows = []
    for group, (fold, step, model) in enumerate(valid_models):
        slope = model.weight / model.spread
        bounds = np.quantile(
            (sample - model.center) @ slope,
            np.arange(1, n_ranges) / n_ranges,
            method="lower",
        )
        rows.append(
            (
                fold,
                step,
                group,
                bounds.round(RISK_DECIMALS).tolist(),
                slope @ model.center,
                *slope,
            )
        )
    slope_cols = [f"_slope_{index}" for index in range(len(covariates))]
    terms_ddl = ", ".join(f"{name} double" for name in ("_offset", *slope_cols))
    ddl = f"fold int, step int, group_number int, bounds array<double>, {terms_ddl}"
    # Small enough to broadcast: at most one row per fold and step, and about one bound per task.
    models_df = F.broadcast(create_local_df(spark, rows, ddl))
    risk_expr = " + ".join(
        f"{slope} * `{name}`"
        for slope, name in zip(slope_cols, covariates, strict=True)
    )
    # The join multiplies the rows, so use more partitions than the input size alone would need.
    repartitioned_df = table.repartition(get_shuffle_partitions(spark), *table.columns)
    risks_df = repartitioned_df.join(models_df, "fold").withColumn(
        "risk", F.expr(f"{risk_expr} - _offset")
    )
    return compute_concordance_in_ranges(
        risks_df, ["fold", "step"], len(valid_models), n_ranges
    )
