"""Scalable running totals and ranks for large or skewed groups.

A window function processes each group in a single task. To avoid that, the sorted rows are split into
consecutive blocks, each block is summed independently, and the block totals are applied as offsets.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ebbline.functions.identity import seeded_hash
from ebbline.operators.joins import join_lookup, join_null_safe
from ebbline.session import get_shuffle_partitions
from ebbline.storage.scratch import materialize

BLOCK_COLUMN = "_block"
MIN_BLOCK_ROWS = 100_000
MAX_BLOCK_ROWS = 5_000_000

_OFFSET_PREFIX = "_carried_"
_POSITION_RENAMES = {"running__one": "position", "total__one": "group_size"}


def assign_ordered_blocks(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add `BLOCK_COLUMN`, a block ID that is non-decreasing in sort order. Tied rows share a block.

    Spark resamples range boundaries on each evaluation, so the result is materialized to keep the IDs stable.
    """

    def materialize_blocks(partitioned_df: DataFrame) -> DataFrame:
        return materialize(
            partitioned_df.withColumn(BLOCK_COLUMN, F.spark_partition_id())
        )

    blocks = materialize_blocks(df.repartitionByRange(*by, *order))
    # Spark coalesces small range partitions. If none were coalesced, they may be too large instead.
    if count_blocks(blocks) >= get_shuffle_partitions(df.sparkSession):
        required_blocks = math.ceil(blocks.count() / MAX_BLOCK_ROWS)
        if required_blocks > count_blocks(blocks):
            return materialize_blocks(
                blocks.repartitionByRange(required_blocks, *by, *order)
            )
    return blocks


def count_blocks(blocks: DataFrame) -> int:
    """Return the number of blocks in the output of `assign_ordered_blocks`."""
    return max(len(blocks.inputFiles()), 1)


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    values: Sequence[str],
) -> DataFrame:
    """Add `running_<value>`, the cumulative sum including the current row, and `total_<value>`, the group total.

    `order` must be unique within each group: aggregate ties first, or append a key as a tiebreaker.
    """
    blocks = assign_ordered_blocks(df, by, order)
    num_blocks = count_blocks(blocks)
    block_sums = _with_block_sums(blocks, num_blocks, by, order, values)
    if num_blocks == 1:
        return block_sums.drop(BLOCK_COLUMN)
    # Safe to broadcast: only a block's first and last groups can span blocks, giving at most two rows per block.
    offsets = F.broadcast(_compute_block_offsets(blocks, by, values))
    return _apply_block_offsets(
        join_null_safe(block_sums, offsets, [*by, BLOCK_COLUMN], "left")
    )


def with_position(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add `position`, the 1-based row number within each group, and `group_size`. `order` must have no ties."""
    numbered_df = with_running_totals(
        df.withColumn("_one", F.lit(1)), by, order, ["_one"]
    )
    return numbered_df.drop("_one").withColumnsRenamed(_POSITION_RENAMES)


def with_random_position(
    df: DataFrame, by: Sequence[str], key: Sequence[str], seed: int
) -> DataFrame:
    """Like `with_position`, but ordered by a seeded hash of the unique key. `df` should be cheap to recompute.

    Hashes are uniformly distributed, so equal-width hash ranges give balanced blocks with a single shuffle.
    """
    row_count = df.count()
    num_blocks = max(
        1,
        min(row_count // MIN_BLOCK_ROWS, get_shuffle_partitions(df.sparkSession)),
        math.ceil(row_count / MAX_BLOCK_ROWS),
    )
    hashed_df = df.withColumns({"_one": F.lit(1), "_draw": seeded_hash(seed, *key)})
    blocks = hashed_df.withColumn(
        BLOCK_COLUMN, F.expr(f"int((_draw / pow(2, 64) + 0.5D) * {num_blocks})")
    )
    numbered_df = _with_block_sums(blocks, num_blocks, by, ["_draw", *key], ["_one"])
    if num_blocks > 1:
        offsets = materialize(_compute_block_offsets(blocks, by, ["_one"]))
        numbered_df = _apply_block_offsets(
            join_lookup(numbered_df, offsets, [*by, BLOCK_COLUMN], "left")
        )
    return numbered_df.withColumnsRenamed(_POSITION_RENAMES).select(
        *df.columns, *_POSITION_RENAMES.values()
    )


def with_rank_in_array(
    df: DataFrame,
    array_col: str,
    value_col: str,
    max_length: int,
    output_col: str,
    inclusive: bool = False,
) -> DataFrame:
    """Add the number of elements in an ascending array that are < the value, or <= it if `inclusive`.

    Runs as a binary search in generated code. Arrays must have at most `max_length` elements.
    """
    ranked_df = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range(max_length.bit_length())):
        condition = f"get(`{array_col}`, `{output_col}` + {2**bit - 1}) {'<=' if inclusive else '<'} `{value_col}`"
        ranked_df = ranked_df.withColumn(
            output_col, F.expr(f"`{output_col}` + if({condition}, {2**bit}, 0)")
        )
    return ranked_df


def _with_block_sums(
    blocks: DataFrame,
    num_blocks: int,
    by: Sequence[str],
    order: Sequence[Column | str],
    values: Sequence[str],
) -> DataFrame:
    block_window = Window.partitionBy(*by, BLOCK_COLUMN).orderBy(*order)
    return blocks.repartitionById(num_blocks, BLOCK_COLUMN).withColumns(
        _window_sum_exprs(block_window, values)
    )


def _compute_block_offsets(
    blocks: DataFrame, by: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """For each block of a multi-block group, compute the sums over preceding blocks and over all other blocks."""
    sum_exprs = _window_sum_exprs(Window.partitionBy(*by).orderBy(BLOCK_COLUMN), values)
    offset_exprs = {
        f"{_OFFSET_PREFIX}{kind}_{name}": sum_exprs[f"{kind}_{name}"] - F.col(name)
        for kind in ("running", "total")
        for name in values
    }
    return (
        blocks.groupBy(*by, BLOCK_COLUMN)
        .agg(*[F.sum(name).alias(name) for name in values])
        .withColumns(
            {**offset_exprs, "_blocks": F.count("*").over(Window.partitionBy(*by))}
        )
        .where("_blocks > 1")
        .select(*by, BLOCK_COLUMN, *offset_exprs)
    )


def _window_sum_exprs(window: WindowSpec, values: Sequence[str]) -> dict[str, Column]:
    frame_ends = {"running": Window.currentRow, "total": Window.unboundedFollowing}
    return {
        f"{kind}_{name}": F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, end)
        )
        for kind, end in frame_ends.items()
        for name in values
    }


def _apply_block_offsets(joined_df: DataFrame) -> DataFrame:
    offset_cols = {
        name.removeprefix(_OFFSET_PREFIX): name
        for name in joined_df.columns
        if name.startswith(_OFFSET_PREFIX)
    }
    adjusted_sums = {
        name: F.expr(f"`{name}` + coalesce(`{offset_col}`, 0)")
        for name, offset_col in offset_cols.items()
    }
    return joined_df.withColumns(adjusted_sums).drop(
        BLOCK_COLUMN, *offset_cols.values()
    )
