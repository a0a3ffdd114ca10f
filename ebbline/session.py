"""Spark session configuration and utilities."""

import pickle
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 16
# Models are sent to tasks in chunks of about PART_BYTES. A chunk plus its code must not exceed MAX_BROADCAST_BYTES.
PART_BYTES = 32 << 20
MAX_BROADCAST_BYTES = 64 << 20
# Chunks up to this size are inlined in the task closure, which Spark already broadcasts for each stage.
INLINE_BYTES = 64 << 10

# These settings only improve performance. Results do not depend on the session configuration.
RECOMMENDED_SETTINGS = {
    # Over TCP, Python tasks often wait 40 ms for a delayed ACK, which doubles the runtime of a boosting pass.
    "spark.python.unix.domain.socket.enabled": "true",
    # Recording the call site of every column expression takes longer than many small stages do.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A study runs a few hundred distinct stages, but the codegen cache holds only 100 entries by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def session_builder() -> SparkSession.Builder:
    """Return a SparkSession builder with the recommended settings."""
    return SparkSession.builder.appName("ebbline").config(map=RECOMMENDED_SETTINGS)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a small set of driver-side rows, using Arrow so that reads need no Python task."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def get_core_count(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, preferring the AQE initial partition count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


class PickledFunction:
    """Wrapper that pickles a function once for reuse across passes. Tasks deserialise the unwrapped function."""

    def __init__(self, func: Callable):
        self._function = func
        self.content = cloudpickle.dumps(func)

    def __call__(self, *args):
        return self._function(*args)

    def __reduce__(self):
        return pickle.loads, (self.content,)


def broadcast_function(
    spark: SparkSession, func: Callable[..., Result]
) -> Callable[..., Result]:
    """Serialise a function that captures a model chunk, and broadcast it unless it is small enough to inline.

    Raises ValueError if it exceeds `MAX_BROADCAST_BYTES`, so callers must split larger models.
    """
    pickled = PickledFunction(func)
    if len(pickled.content) > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"{len(pickled.content)} bytes are too many to send to every task"
        )
    if len(pickled.content) <= INLINE_BYTES:
        return pickled
    broadcast_var = spark.sparkContext.broadcast(pickled)
    return lambda *args: broadcast_var.value(*args)


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int | None = None,
) -> list[Result]:
    """Run independent Spark actions concurrently so that the cluster does not idle between stages."""
    with ThreadPoolExecutor(max_workers or MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
