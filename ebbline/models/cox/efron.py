"""Cox partial likelihood with Efron's tie correction (1977), evaluated term by term for any number of ties.

For the k-th from last of d tied events, the risk set includes the fraction f = k / d of the tied weight, plus the
full weight of the other rows at risk. Its terms depend on k only through that denominator, so each duration needs
just six sums over k. Tasks compute these over interleaved ranges of k.
"""

from functools import partial
from typing import NamedTuple

import numpy as np

from ebbline.models.blocks import Block, RowBlocks, Sums
from ebbline.models.cox.likelihood import iter_duration_slices

# Each task processes a duration's terms in chunks of this size.
_RUN_TERMS = 65_536


class Likelihood(NamedTuple):
    """The negative log-likelihood, with its derivatives along the columns of a basis."""

    loss: float
    gradient: np.ndarray
    information: np.ndarray
    # The information matrix is a difference of sums of squares. Their magnitude determines its rounding error.
    magnitude: float


def compute_likelihood(
    blocks: RowBlocks, coefficients: np.ndarray, basis: np.ndarray, efron: bool
) -> Likelihood:
    """Compute the loss and its derivatives in one pass. If `efron` is false, use Breslow's method (f = 1) for ties."""
    sums = blocks.sum(partial(_compute_duration_moments, coefficients, basis))
    durations = sorted({duration for _, duration in sums}, reverse=True)
    dim = basis.shape[1] + 1
    tied, censored, events = (
        np.array([sums[name, duration] for duration in durations]).reshape(
            len(durations), *shape
        )
        for name, shape in (
            ("tied", (dim, dim)),
            ("censored", (dim, dim)),
            ("events", (dim + 1,)),
        )
    )
    with np.errstate(all="ignore"):
        survivors = censored.cumsum(axis=0)
        survivors[1:] += tied[:-1].cumsum(axis=0)
        # Moments have shape (durations with events, survivors or tied, dim, dim), normalized by the risk set weight.
        counts, moments = (
            events[events[:, 0] > 0, 0],
            np.stack([survivors, tied], axis=1)[events[:, 0] > 0],
        )
        at_risk = moments[:, :, 0, 0].sum(axis=1)
        moments /= at_risk[:, None, None, None]
        terms = blocks.sum_by_task(
            partial(
                _compute_tie_sums,
                counts.astype(int),
                moments[:, :, 0, 0],
                efron,
                blocks.tasks,
            )
        )
        first_moments = moments[:, :, 0, 1:]
        second_moments = np.einsum("ta,taij->ij", terms["once"], moments[:, :, 1:, 1:])
        return Likelihood(
            counts @ np.log(at_risk) + terms["log"].sum() - events[:, -1].sum(),
            np.einsum("ta,tai->i", terms["once"], first_moments)
            - events[:, 1:-1].sum(axis=0),
            second_moments
            - np.einsum(
                "tab,tai,tbj->ij", terms["twice"], first_moments, first_moments
            ),
            np.trace(second_moments),
        )


def _compute_duration_moments(
    coefficients: np.ndarray, basis: np.ndarray, block: Block
) -> Sums:
    """Compute a block's moments for each duration.

    Sums (1, x)(1, x)' weighted by exp(log_risk) separately for events and censored rows, and (1, x, log_risk) over
    the events.
    """
    x = np.column_stack([np.ones(len(block["x"])), block["x"] @ basis])
    log_risk, sums = block["x"] @ coefficients, {}
    with np.errstate(all="ignore"):
        weighted = x * np.exp(log_risk)[:, None]
        for duration, rows in iter_duration_slices(block):
            is_event = block["event"][rows]
            stats = {
                "tied": weighted[rows][is_event].T @ x[rows][is_event],
                "censored": weighted[rows][~is_event].T @ x[rows][~is_event],
                "events": np.append(
                    x[rows][is_event].sum(axis=0), log_risk[rows][is_event].sum()
                ),
            }
            for name, value in stats.items():
                sums[name, duration] = sums.get((name, duration), 0) + value
    return sums


def _compute_tie_sums(
    counts: np.ndarray, weights: np.ndarray, efron: bool, tasks: int, task: int
) -> Sums:
    """Compute one task's partial sums of ln D, (1, f) / D and (1, f)(1, f)' / D^2 for each duration."""
    sums = {
        "log": np.zeros(len(counts)),
        "once": np.zeros((len(counts), 2)),
        "twice": np.zeros((len(counts), 2, 2)),
    }
    with np.errstate(all="ignore"):
        for i, (count, (survivor_weight, tied_weight)) in enumerate(
            zip(counts, weights, strict=True)
        ):
            for start in range(task + 1, count + 1, tasks * _RUN_TERMS):
                k = np.arange(start, min(start + tasks * _RUN_TERMS, count + 1), tasks)
                fraction = k / count if efron else np.ones(len(k))
                denominator = survivor_weight + fraction * tied_weight
                ratios = np.array([1 / denominator, fraction / denominator])
                sums["log"][i] += np.log(denominator).sum()
                sums["once"][i] += ratios.sum(axis=1)
                sums["twice"][i] += ratios @ ratios.T
    return sums
