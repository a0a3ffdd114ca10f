"""Pair counting by risk and time, without materializing pairs or collecting a whole group in one task.

Counts per risk and time are range-partitioned into blocks by risk. One task counts the pairs within a block.
Cross-block pairs depend only on each block's counts per time, so the same computation runs again on that
small summary, with the block number as the risk.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbline.operators.ranking import BLOCK_COLUMN, count_blocks, assign_ordered_blocks


def build_blocks_with_summary(
    counts: DataFrame,
    by: Sequence[str],
    risk_col: str,
    time_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Partition the counts into risk blocks, and add a summary block per group with one row per block and time."""
    blocks = assign_ordered_blocks(
        counts.select(*by, risk_col, time_col, *value_cols), by, [risk_col]
    )
    num_partitions = count_blocks(blocks)
    summary = (
        blocks.groupBy(
            *by, F.col(BLOCK_COLUMN).cast("double").alias(risk_col), time_col
        )
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .withColumn(BLOCK_COLUMN, -1 - F.pmod(F.hash(F.lit(0), *by), num_partitions))
    )
    return blocks.unionByName(summary).repartitionById(num_partitions, BLOCK_COLUMN)


def is_summary(block: dict[str, np.ndarray]) -> bool:
    """Return whether a block from `build_blocks_with_summary` is the summary used for cross-block pairs."""
    return block[BLOCK_COLUMN][0] < 0


def iter_sorted_blocks(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], max_rows: int
) -> Iterator[pa.Table]:
    """Split a partition, already sorted by `keys`, into single-group blocks of at most `max_rows` rows."""
    buffer, group_key = None, None
    for batch in batches:
        run_ends = {
            end
            for name in keys
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        for start, end in pairwise([0, *sorted(run_ends)]):
            run = pa.Table.from_batches([batch[start:end]])
            previous_key = group_key
            group_key = [batch[name][start] for name in keys]
            if buffer and group_key != previous_key:
                yield buffer
            buffer = (
                pa.concat_tables([buffer, run]) if group_key == previous_key else run
            )
            while len(buffer) >= max_rows:
                yield buffer[:max_rows]
                buffer = buffer[max_rows:]
    if buffer:
        yield buffer


def summarize_groups(
    df: DataFrame,
    by: Sequence[str],
    summarize: Callable[[dict[str, np.ndarray]], dict[str, Sequence]],
    ddl: str,
) -> DataFrame:
    """Apply `summarize` to each group's columns as NumPy arrays, returning the group keys and the columns of `ddl`.

    Each group must be small enough to fit in one task's memory.
    """
    summary_schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(summary_schema)

    def summarize_group(group: pa.Table) -> pa.Table:
        columns = {name: group[name].to_numpy() for name in group.column_names}
        result = pa.table(summarize(columns), schema=arrow_schema)
        for name in by:
            result = result.append_column(name, pa.repeat(group[name][0], len(result)))
        return result

    key_schema = df.select(*by).schema.toNullable()
    return (
        df.groupBy(*by)
        .applyInArrow(summarize_group, StructType([*summary_schema, *key_schema]))
        .select(*by, *summary_schema.names)
    )
