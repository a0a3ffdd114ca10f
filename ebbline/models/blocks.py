"""Training data cached on the executors as blocks of NumPy arrays.

Every model is trained by repeating one step: compute per-block statistics for the current model, then
tree-aggregate the model-sized results. A boosted model takes about a thousand such passes, and planning a
DataFrame query for each would cost more than running it, so the blocks and their states are RDDs.
"""

import gc
import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame, SparkSession

from ebbline.session import PickledFunction

Block = dict[str, np.ndarray]
Sums = dict[Hashable, np.ndarray]

BLOCK_ROWS = 65_000
# Rows per task: enough to amortize startup overhead, but few enough to keep each cached partition small.
TASK_ROW_BOUNDS = (32_000, 4_000_000)
# Approximate maximum number of partial results merged in any aggregation step, including the final one.
FAN_IN = 16
# More GC-tracked objects than this indicates newly imported libraries. A pass itself creates only a few thousand.
_IMPORTED_OBJECTS = 30_000


def task_count(rows: int, cores: int) -> int:
    """Return the number of partitions to use for training."""
    min_rows, max_rows = TASK_ROW_BOUNDS
    return max(2, min(math.ceil(rows / min_rows), cores), math.ceil(rows / max_rows))


class RowBlocks:
    """Immutable, cached row blocks. Use as a context manager to unpersist them on exit.

    Blocks lost to executor failure are recomputed from the input.
    """

    def __init__(self, spark: SparkSession, rdd: RDD):
        self.spark = spark
        self.rdd = cache_unbatched(rdd)
        self.tasks = max(rdd.getNumPartitions(), 1)
        self._tree_depth = max(1, math.ceil(math.log(self.tasks, FAN_IN)))
        self._total = PickledFunction(_sum_partition)

    @classmethod
    def pack(cls, df: DataFrame, convert: Callable[[Block], Block]) -> "RowBlocks":
        """Split each partition into blocks, apply `convert` to each block's columns and cache the result."""
        return cls(df.sparkSession, _to_block_rdd(df, convert))

    @classmethod
    def deal(
        cls, df: DataFrame, convert: Callable[[Block], Block], key: str, tasks: int
    ) -> "RowBlocks":
        """Like `pack`, but repartition the converted rows into `tasks` partitions by a random `key`.

        Rows must be on each array's last axis.

        On every pass, each task reports all query plan metrics for its stage, even when reading from cache.
        The shuffle avoids this by isolating the input's plan in an earlier stage. Rows are then sorted so that a
        recomputed block still aligns with its saved state.
        """
        shares = (
            _to_block_rdd(df, convert)
            .flatMap(partial(_split_block_by_task, key, tasks))
            .partitionBy(tasks, int)
            .values()
        )
        return cls(
            df.sparkSession,
            shares.mapPartitions(partial(_build_sorted_blocks, BLOCK_ROWS)),
        )

    def sum(self, measure: Callable[[Block], Sums]) -> Sums:
        """Apply `measure` to each block in one pass and sum the resulting arrays by key."""
        return self.add_up(self.rdd, partial(map, measure))

    def sum_by_task(self, measure: Callable[[int], Sums]) -> Sums:
        """Sum `measure` over `range(tasks)`, for work that scales with the row count but does not read the rows."""
        task_ids = self.spark.sparkContext.range(self.tasks, numSlices=self.tasks)
        return self.add_up(task_ids, partial(map, measure))

    def add_up(self, rdd: RDD, measure: Callable[[Iterator], Iterable[Sums]]) -> Sums:
        """Sum the output of `measure` across partitions. `rdd` must have the same partition count as the blocks."""
        partial_sums = self.task_totals(rdd, measure)
        if self._tree_depth == 1:
            return reduce(add_sums, partial_sums.collect(), {})
        return partial_sums.treeAggregate({}, add_sums, add_sums, self._tree_depth)

    def task_totals(
        self, rdd: RDD, measure: Callable[[Iterator], Iterable[Sums]]
    ) -> RDD:
        """Return an RDD of the per-partition sums that `add_up` aggregates."""
        return rdd.mapPartitionsWithIndex(partial(self._total, measure))

    def __enter__(self) -> "RowBlocks":
        return self

    def __exit__(self, *_) -> None:
        self.rdd.unpersist()


def cache_unbatched(rdd: RDD) -> RDD:
    """Cache an RDD with a serializer batch size of one, so zipping it avoids an extra round trip through Python."""
    return rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1)).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )


def freeze_imports(items: Iterator) -> Iterator:
    """Exempt a worker's imported libraries from the full garbage collection that follows each of its tasks.

    Traversing them takes longer than processing a block and would delay the next pass.
    """
    if len(gc.get_objects()) > _IMPORTED_OBJECTS:
        gc.collect()
        gc.freeze()
    return items


def _sum_partition(
    measure: Callable[[Iterator], Iterable[Sums]], _: int, items: Iterator
) -> list[Sums]:
    return [reduce(add_sums, measure(freeze_imports(items)), {})]


def _to_block_rdd(df: DataFrame, convert: Callable[[Block], Block]) -> RDD:
    def serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch(batches):
            columns = {name: table[name].to_numpy() for name in table.column_names}
            yield pa.record_batch({"block": [pickle.dumps(convert(columns))]})

    return df.mapInArrow(serialize_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def _split_block_by_task(
    key: str, tasks: int, block: Block
) -> Iterator[tuple[int, np.ndarray]]:
    """Convert a block's rows to structured records, grouped by target partition."""
    records = np.empty(
        len(block[key]),
        [(name, array.dtype, array.shape[:-1]) for name, array in block.items()],
    )
    for name, array in block.items():
        records[name] = array.T
    partition_ids = block[key] % tasks
    order = np.argsort(partition_ids)
    unique_ids, starts = np.unique(partition_ids[order], return_index=True)
    return zip(
        unique_ids.tolist(), np.split(records.take(order), starts[1:]), strict=True
    )


def _build_sorted_blocks(
    block_rows: int, shares: Iterator[np.ndarray]
) -> Iterator[Block]:
    if (first := next(shares, None)) is None:
        return
    records = np.concatenate([first, *shares])
    records.view(f"S{records.itemsize}").sort()
    for start in range(0, len(records), block_rows):
        yield {
            name: records[name][start : start + block_rows].T.copy()
            for name in records.dtype.names
        }


def _rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        while len(buffer) >= BLOCK_ROWS:
            yield buffer[:BLOCK_ROWS]
            buffer = buffer[BLOCK_ROWS:]
    if buffer:
        yield buffer


def add_sums(left: Sums, right: Sums) -> Sums:
    """Merge partial sums by key. Blocks may emit 32-bit values to save space, so addition promotes to 64 bits."""
    merged = {
        key: np.add(
            left[key], right[key], dtype=np.promote_types(left[key].dtype, np.int64)
        )
        for key in left.keys() & right.keys()
    }
    return {**left, **right, **merged}
