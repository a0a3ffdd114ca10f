"""Harrell's concordance index (Harrell et al. 1982), computed over all pairs without materializing them."""

from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbline.functions.numeric import WIDE_INTEGER, logarithmic_bin, round_half_up
from ebbline.operators.curves import filter_finite_risks
from ebbline.operators.joins import join_lookup
from ebbline.operators.pair_blocks import iter_sorted_blocks, summarize_groups
from ebbline.operators.ranking import with_rank_in_array
from ebbline.session import get_shuffle_partitions
from ebbline.storage.scratch import materialize

# Risk scores that are equal when rounded to this many decimals count as tied.
RISK_DECIMALS = 8
# Approximate number of rows a task processes at a time when counting pairs.
BLOCK_ROWS = 2_000_000
PAIR_COUNTS = ("comparable", "concordant", "tied")

_COUNTS = ("riders", *PAIR_COUNTS)


def rounded_risk() -> Column:
    return round_half_up("risk", RISK_DECIMALS)


def _exit_order() -> Column:
    """Build the `exit` sort key. At the same duration, events (even) sort before censored observations (odd)."""
    return (F.col("duration").cast("long") * 2 + (~F.col("event")).cast("int")).alias(
        "exit"
    )


def concordance_index(risks_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's rider count, `concordance`, and comparable, concordant and tied pairs as exact decimals.

    A churned rider is compared with every rider who exited later. A single shuffle range-partitions the rows by
    risk. Each task counts the pairs within its blocks and emits only the summaries needed to count pairs
    across blocks. Salting spreads a heavily skewed risk value across tasks.
    """
    salted_df = filter_finite_risks(risks_df).withColumns(
        {"risk": rounded_risk(), "_origin": F.spark_partition_id()}
    )
    return _aggregate_range_counts(
        salted_df.select(*by, "risk", _exit_order(), "_origin").repartitionByRange(
            *by, "risk", "_origin"
        ),
        by,
    )


def compute_concordance_in_ranges(
    risks_df: DataFrame, by: Sequence[str], groups: int, ranges: int
) -> DataFrame:
    """Compute `concordance_index` without Spark's range sampling pass, for risks that are expensive to compute.

    Each row must have a `group_number` below `groups`, and the ascending `bounds` between its group's `ranges`.
    The bounds do not affect the result. A risk equal to several bounds is spread over all the ranges between them.
    """
    scored_df = filter_finite_risks(risks_df).withColumns(
        {"risk": rounded_risk(), "_origin": F.spark_partition_id()}
    )
    for name, inclusive in (("_lowest", False), ("_highest", True)):
        scored_df = with_rank_in_array(
            scored_df, "bounds", "risk", ranges - 1, name, inclusive
        )
    # Assign consecutive ranges to each partition so that blocks do not overlap across partitions.
    num_partitions = get_shuffle_partitions(risks_df.sparkSession)
    range_index_sql = "_lowest + _origin % (_highest - _lowest + 1)"
    partition_id = F.expr(
        f"int((bigint(group_number) * {ranges} + {range_index_sql}) * {num_partitions} div {max(groups * ranges, 1)}) as _task"
    )
    return _aggregate_range_counts(
        scored_df.select(*by, "risk", _exit_order(), partition_id).repartitionById(
            num_partitions, "_task"
        ),
        by,
    )


def _aggregate_range_counts(partitioned_df: DataFrame, by: Sequence[str]) -> DataFrame:
    keys = [*by, "_group"]
    sorted_df = partitioned_df.sortWithinPartitions(*by, "risk").select(
        *by, F.lit(0).alias("_group"), "risk", "exit"
    )
    counts_schema = StructType.fromDDL("riders bigint, concordant bigint, tied bigint")
    summaries_df = sorted_df.mapInArrow(
        partial(_summarize_blocks, keys, BLOCK_ROWS),
        StructType([*sorted_df.schema, *counts_schema]),
    )

    def count_group_pairs(summary: dict[str, np.ndarray]) -> dict[str, list]:
        comparable, *across_blocks = count_pairs(
            *_merge_duplicate_cells(summary["exit"], summary["risk"], summary["riders"])
        )
        within_blocks = (sum(summary[name].tolist()) for name in ("concordant", "tied"))
        totals = (
            int(summary["riders"].sum()),
            comparable,
            *map(sum, zip(across_blocks, within_blocks, strict=True)),
        )
        return {
            name: [Decimal(total)] for name, total in zip(_COUNTS, totals, strict=True)
        }

    ddl = ", ".join(f"{name} {WIDE_INTEGER}" for name in _COUNTS)
    return summarize_groups(summaries_df, keys, count_group_pairs, ddl).selectExpr(
        *by,
        "bigint(riders) as riders",
        *PAIR_COUNTS,
        "try_divide(double(concordant) + double(tied) / 2, double(comparable)) as concordance",
    )


def as_bigint(count_col: str) -> Column:
    """Cast a pair count to bigint. Overflow, from billions of riders in one group, raises an error in any SQL mode."""
    overflow_error = F.raise_error(
        F.lit(
            f"{count_col} pairs exceed 64 bits; use the decimals of concordance_index"
        )
    )
    return F.when(F.col(count_col) > 2**63 - 1, overflow_error).otherwise(
        F.col(count_col).cast("bigint")
    )


def _summarize_blocks(
    keys: list[str], rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's rider counts per exit for its minimum risk, maximum risk and all interior risks combined.

    Only the boundary risks can occur in other blocks, so merging the rest does not affect pairs across blocks.
    The `concordant` and `tied` columns hold the corrections for pairs within the block.
    """
    for block in iter_sorted_blocks(batches, keys, rows):
        exits, risks, riders = _merge_duplicate_cells(
            block["exit"].to_numpy(), block["risk"].to_numpy(), np.ones(len(block), int)
        )
        is_interior = (risks > risks[0]) & (risks < risks[-1])
        summary = _merge_duplicate_cells(
            exits, np.where(is_interior, risks[is_interior.argmax()], risks), riders
        )
        corrections = np.zeros((2, len(summary[0])), np.int64)
        corrections[:, 0] = np.subtract(
            count_pairs(exits, risks, riders)[1:], count_pairs(*summary)[1:]
        )
        columns = {
            name: pa.repeat(block[name][0], corrections.shape[1]) for name in keys
        }
        columns |= {"risk": summary[1], "exit": summary[0], "riders": summary[2]}
        yield pa.record_batch(
            {**columns, "concordant": corrections[0], "tied": corrections[1]}
        )


def _merge_duplicate_cells(
    exits: np.ndarray, risks: np.ndarray, riders: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum the rider counts for each distinct (exit, risk) cell, sorted by risk."""
    order = np.lexsort((exits, risks))
    exits, risks = exits[order], risks[order]
    starts = np.flatnonzero(
        np.append(True, (exits[1:] != exits[:-1]) | (risks[1:] != risks[:-1]))
    )
    return exits[starts], risks[starts], np.add.reduceat(riders[order], starts)


def approx_concordance(
    risks_df: DataFrame, by: Sequence[str], tolerance: float = 0.002
) -> DataFrame:
    """Estimate the concordance to within `tolerance`, usually in one pass that shuffles only a histogram.

    The error is bounded: only pairs within a bin of unequal risks can be scored incorrectly, by 0.5 each.
    Groups whose error bound exceeds the tolerance fall back to the exact computation.
    """
    scored_df = filter_finite_risks(risks_df).withColumn("risk", rounded_risk())
    histogram_df = scored_df.groupBy(
        *by, logarithmic_bin("risk", 128).alias("bin"), _exit_order()
    ).agg(
        F.count("*").alias("riders"),
        F.min("risk").alias("low"),
        F.max("risk").alias("high"),
    )

    def estimate_concordance(group: dict[str, np.ndarray]) -> dict[str, list]:
        exits, riders = group["exit"], group["riders"]
        _, first_indices, bins = np.unique(
            group["bin"], return_index=True, return_inverse=True
        )
        reference_risks = group["low"][first_indices][bins]
        in_mixed_bin = np.isin(
            bins,
            bins[
                (group["low"] != reference_risks) | (group["high"] != reference_risks)
            ],
        )
        comparable, concordant, tied = count_pairs(exits, bins, riders)
        ambiguous_pairs = count_pairs(
            exits[in_mixed_bin], bins[in_mixed_bin], riders[in_mixed_bin]
        )[2]
        return {
            "riders": [riders.sum()],
            "events": [riders[exits % 2 == 0].sum()],
            "concordance": [
                (concordant + tied / 2) / comparable if comparable else None
            ],
            "close": [ambiguous_pairs / 2 <= tolerance * comparable],
        }

    # A group's size is bounded by the number of bins and weeks, regardless of its rider count.
    ddl = "riders bigint, events bigint, concordance double, close boolean"
    estimates_df = materialize(
        summarize_groups(histogram_df, by, estimate_concordance, ddl)
    )
    accepted_df = estimates_df.where("close").drop("close")
    fallback_groups_df = estimates_df.where("not close").select(*by, "events")
    if fallback_groups_df.isEmpty():
        return accepted_df
    exact_df = concordance_index(
        join_lookup(risks_df, fallback_groups_df, by), [*by, "events"]
    )
    return accepted_df.unionByName(exact_df.select(*accepted_df.columns))


def count_pairs(
    exits: np.ndarray, risks: np.ndarray, riders: np.ndarray
) -> tuple[int, int, int]:
    """Count comparable, concordant and tied pairs over distinct cells weighted by `riders`, in O(n log n).

    With cells sorted by risk and exit, a concordant pair is an inversion: an event that follows a later exit.
    Two distinct exit ranks have exactly one highest differing bit, so inversions are counted bit by bit.
    """
    order = np.lexsort((exits, risks))
    exits = exits[order]
    risks = risks[order]
    riders = riders[order]
    events = riders * (exits % 2 == 0)
    cumulative_riders = np.cumsum(riders)
    tied = _exact_dot(
        events,
        cumulative_riders[np.searchsorted(risks, risks, side="right") - 1]
        - cumulative_riders,
    )

    unique_exits, rank = np.unique(exits, return_inverse=True)
    riders_per_exit = np.zeros(len(unique_exits), dtype=np.int64)
    np.add.at(riders_per_exit, rank, riders)
    comparable = _exact_dot(
        events, (riders_per_exit.sum() - np.cumsum(riders_per_exit))[rank]
    )

    concordant = 0
    rank = rank.astype(np.min_scalar_type(len(unique_exits)))
    for bit in range(len(unique_exits).bit_length()):
        higher_bits = rank >> bit >> 1
        group_order = np.argsort(higher_bits, kind="stable")
        group_sizes = np.bincount(higher_bits)
        is_later = (rank[group_order] >> bit) % 2
        prefix_sums = np.concatenate([[0], np.cumsum(riders[group_order] * is_later)])
        group_prefix_sums = prefix_sums[1:] - prefix_sums[
            np.cumsum(group_sizes) - group_sizes
        ].repeat(group_sizes)
        concordant += _exact_dot(
            events[group_order] * (1 - is_later), group_prefix_sums
        )
    return comparable, concordant, tied


def _exact_dot(left: np.ndarray, right: np.ndarray) -> int:
    may_overflow = int(left.sum()) * int(right.max(initial=0)) >= 2**63
    return int(
        np.dot(left.astype(object), right.astype(object))
        if may_overflow
        else np.dot(left, right)
    )
