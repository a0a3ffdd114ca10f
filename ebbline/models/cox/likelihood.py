"""The Cox partial likelihood with Breslow tie handling, evaluated for many coefficient vectors in one pass.

Each block sums exp(risk), and its products with the covariates, per duration. Risk set totals are cumulative
sums over durations, so executor output scales with the number of distinct durations rather than riders.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.models.blocks import Block, RowBlocks, Sums, task_count
from ebbline.models.newton import Derivatives
from ebbline.operators.scaling import Scaling
from ebbline.session import get_core_count

NO_FOLD = -1
# Weights are computed one slice at a time to bound the size of the (fits x rows) weight matrix.
_MAX_ROWS_PER_SLICE = 2048


def estimate_centers(table: DataFrame, covariates: Sequence[str]) -> np.ndarray:
    """Return approximate medians. Any centre gives the same model, but an outlier-skewed mean can overflow exp."""
    medians_df = table.selectExpr(
        *[f"percentile_approx(double(`{name}`), 0.5, 20)" for name in covariates]
    )
    return np.array(medians_df.first(), dtype=float)


@contextmanager
def survival_blocks(table: DataFrame, scaling: Scaling) -> Iterator[RowBlocks]:
    """Yield the table as row blocks of standardised covariates, including its `fold` column if present.

    Rows are range-partitioned by duration, so each partition covers only a few. Skewed durations are split by hash.
    """
    covariates = scaling.columns
    inverse_std = scaling.inverse_deviation
    center = estimate_centers(table, covariates)

    def prepare_block(columns: Block) -> Block:
        order = np.argsort(columns["duration"], kind="stable")
        x = (
            np.column_stack([columns[name] for name in covariates]) - center
        ) * inverse_std
        return {
            "x": x[order],
            **{name: columns[name][order] for name in ("duration", "event", "fold")},
        }

    fold = F.col("fold") if "fold" in table.columns else F.lit(0)
    n_partitions = task_count(scaling.rows, get_core_count(table.sparkSession))
    df = table.repartitionByRange(n_partitions, "duration", F.xxhash64(*table.columns))
    with RowBlocks.pack(
        df.select("duration", "event", fold.alias("fold"), *covariates), prepare_block
    ) as blocks:
        yield blocks


def negative_log_likelihood(
    blocks: RowBlocks, coefficients: np.ndarray, held_out: np.ndarray | None = None
) -> Derivatives:
    """Compute the loss, gradient and Hessian for each row of `coefficients`, excluding its `held_out` fold."""
    n_fits, n_covariates = coefficients.shape
    held_out = np.full(n_fits, NO_FOLD) if held_out is None else held_out
    sums = blocks.sum(partial(_compute_duration_sums, coefficients, held_out))
    triu = np.triu_indices(n_covariates)
    loss = np.zeros(n_fits)
    gradient = np.zeros((n_fits, n_covariates))
    hessian_triu = np.zeros((n_fits, len(triu[0])))
    risk_set_sums = 0
    with np.errstate(all="ignore"):
        for duration in sorted({duration for _, duration in sums}, reverse=True):
            risk_set_sums = risk_set_sums + sums["weighted", duration]
            event_sums = sums["events", duration]
            has_events = event_sums[:, 0] > 0
            terms = event_sums[has_events, :1] * _compute_log_moments(
                risk_set_sums[has_events], n_covariates
            )
            loss[has_events] += terms[:, 0] - (
                event_sums[has_events, 1:] * coefficients[has_events]
            ).sum(axis=1)
            gradient[has_events] += (
                terms[:, 1 : n_covariates + 1] - event_sums[has_events, 1:]
            )
            hessian_triu[has_events] += terms[:, n_covariates + 1 :]
    hessian = np.zeros((n_fits, n_covariates, n_covariates))
    hessian[:, triu[0], triu[1]] = hessian[:, triu[1], triu[0]] = hessian_triu
    return Derivatives(loss, gradient, hessian)


def iter_duration_slices(block: Block) -> Iterator[tuple[int, slice]]:
    """Yield (duration, slice) pairs that split a block into bounded slices of rows with the same duration."""
    durations, starts = np.unique(block["duration"], return_index=True)
    for duration, group_start, group_end in zip(
        durations.tolist(), starts, [*starts[1:], len(block["x"])]
    ):
        for start in range(group_start, group_end, _MAX_ROWS_PER_SLICE):
            yield duration, slice(start, min(start + _MAX_ROWS_PER_SLICE, group_end))


def _compute_duration_sums(
    coefficients: np.ndarray, held_out: np.ndarray, block: Block
) -> Sums:
    """For each duration and fit, sum (1, x, x x') weighted by exp(risk), and sum (1, x) over the events."""
    n_covariates = coefficients.shape[1]
    triu = np.triu_indices(n_covariates)
    sums = {}
    for duration, row_slice in iter_duration_slices(block):
        x = block["x"][row_slice]
        event = block["event"][row_slice]
        moments = np.column_stack([np.ones(len(x)), x, x[:, triu[0]] * x[:, triu[1]]])
        is_train = block["fold"][row_slice] != held_out[:, None]
        with np.errstate(all="ignore"):
            weights = np.where(is_train, np.exp(coefficients @ x.T), 0)
            totals = {
                "weighted": weights @ moments,
                "events": is_train[:, event] @ moments[event, : n_covariates + 1],
            }
        for kind, total in totals.items():
            sums[kind, duration] = sums.get((kind, duration), 0) + total
    return sums


def _compute_log_moments(sums: np.ndarray, n_covariates: int) -> np.ndarray:
    """Compute the log total weight and the mean and covariance of x from weighted sums of (1, x, x x')."""
    triu = np.triu_indices(n_covariates)
    moments = sums / sums[:, :1]
    mean = moments[:, 1 : n_covariates + 1]
    covariance = moments[:, n_covariates + 1 :] - mean[:, triu[0]] * mean[:, triu[1]]
    return np.column_stack([np.log(sums[:, 0]), mean, covariance])
