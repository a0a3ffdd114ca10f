"""Probability calibration of scores by exact isotonic regression, without binning.

Adjacent scores with non-increasing churn rates are pooled, and the pooling order does not matter (Ayer et al.
1955). Tasks therefore pool within score ranges first and emit only their pools. The rates of a range's pools
are distinct fractions, so n rows produce at most about n^(2/3) pools, and usually about n^(1/3).
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.numeric import fill_non_finite, is_finite
from ebbline.operators.joins import join_lookup
from ebbline.operators.pair_blocks import iter_sorted_blocks, summarize_groups
from ebbline.operators.ranking import with_rank_in_array
from ebbline.storage.scratch import materialize

# Approximate number of scores that a task pools at a time.
BLOCK_ROWS = 2_000_000

_POOL_COLUMNS = ("low", "high", "n_rows", "positives")


def fit_calibration(scores_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's score pools, from `low` to `high`, with their `n_rows`, `positives` and `probability`.

    The probabilities increase with the score and minimise squared error among all non-decreasing fits. Only rows
    with a finite `score` and a `label` of 0 or 1 are used. Rows are not deduplicated.
    """
    valid_df = scores_df.where(is_finite("score") & F.col("label").isin(0, 1))
    counts_df = valid_df.groupBy(*by, "score").agg(
        F.count("*").alias("n_rows"), F.sum("label").alias("positives")
    )
    pools_df = counts_df.selectExpr(
        *by, "score as low", "score as high", "n_rows", "positives"
    )
    n_prev = float("inf")
    while True:
        sorted_df = pools_df.repartitionByRange(*by, "low").sortWithinPartitions(
            *by, "low"
        )
        pools_df = materialize(
            sorted_df.mapInArrow(
                partial(_pool_blocks, by, BLOCK_ROWS), sorted_df.schema.toNullable()
            )
        )
        n_pools = pools_df.count()
        if n_pools <= BLOCK_ROWS or 2 * n_pools > n_prev:
            break
        n_prev = n_pools
    merged_df = summarize_groups(
        pools_df,
        by,
        _pool_adjacent_violators,
        "low double, high double, n_rows bigint, positives bigint",
    )
    return merged_df.withColumn("probability", F.col("positives") / F.col("n_rows"))


def apply_calibration(
    scores_df: DataFrame, pools_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add a `probability` to every row using the pools from `fit_calibration`. A non-finite `score` is set to null.

    It is linearly interpolated between pools, clamped beyond the outer ones, and null with no score or no pools.
    """
    grouped_df = pools_df.groupBy(*by).agg(
        F.expr("sort_array(collect_list(struct(low, high, probability))) as pools")
    )
    array_exprs = [
        f"pools.{name} as _{name}" for name in ("low", "high", "probability")
    ]
    lookup_df = materialize(grouped_df.selectExpr(*by, *array_exprs))
    (max_pools,) = lookup_df.agg(F.max(F.size("_low"))).first()
    joined_df = join_lookup(
        scores_df.withColumn("score", fill_non_finite("score")), lookup_df, by, "left"
    )
    ranked_df = with_rank_in_array(
        joined_df, "_low", "score", max_pools or 0, "_rank", inclusive=True
    )

    p_low = "get(_probability, _rank - 1)"
    p_high = "get(_probability, _rank)"
    start = "get(_high, _rank - 1)"
    end = "get(_low, _rank)"
    # Halve the scores if their difference would overflow.
    scale = f"if({end} - {start} < double('inf'), 1D, 0.5D)"
    weight = f"greatest((score * {scale} - {start} * {scale}) / ({end} * {scale} - {start} * {scale}), 0)"
    probability = f"if(score is null, null, coalesce({p_low} + ({p_high} - {p_low}) * {weight}, {p_low}, {p_high}))"
    return ranked_df.select(
        *scores_df.columns, F.expr(probability).alias("probability")
    )


def _pool_blocks(
    by: Sequence[str], rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_sorted_blocks(batches, by, rows):
        pools = _pool_adjacent_violators(
            {name: block[name].to_numpy() for name in _POOL_COLUMNS}
        )
        yield pa.record_batch(
            {name: pa.repeat(block[name][0], len(pools["low"])) for name in by} | pools
        )


def _pool_adjacent_violators(given: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Merge adjacent pools until their positive rates increase: vectorised while effective, then one at a time."""
    order = np.argsort(given["low"], kind="stable")
    # Each pool spans two consecutive remaining `bounds`, and its totals are differences of cumulative sums.
    cum_rows, cum_positives = (
        np.append(0, np.cumsum(given[name][order])) for name in ("n_rows", "positives")
    )
    bounds, n_prev = np.arange(len(order) + 1), np.inf
    while len(bounds) < 0.9 * n_prev:
        rates = np.diff(cum_positives[bounds]) / np.diff(cum_rows[bounds])
        bounds, n_prev = bounds[
            np.concatenate([[True], rates[1:] > rates[:-1], [True]])
        ], len(bounds)

    stack = []
    for point in zip(
        bounds.tolist(),
        cum_rows[bounds].tolist(),
        cum_positives[bounds].tolist(),
        strict=True,
    ):
        while len(stack) > 1 and _share(stack[-2], stack[-1]) >= _share(
            stack[-1], point
        ):
            stack.pop()
        stack.append(point)
    bounds, cum_rows, cum_positives = np.array(stack).T
    score_ranges = (
        given["low"][order[bounds[:-1]]],
        given["high"][order[bounds[1:] - 1]],
    )
    return dict(
        zip(
            _POOL_COLUMNS,
            (*score_ranges, np.diff(cum_rows), np.diff(cum_positives)),
            strict=True,
        )
    )


def _share(start: tuple[int, int, int], end: tuple[int, int, int]) -> float:
    return (end[2] - start[2]) / (end[1] - start[1])
