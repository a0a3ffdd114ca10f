"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ebbline.storage.files import resolve_hadoop_path

_scope: ContextVar[list | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="ebbline-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory that is deleted when the enclosing `scratch_scope` or the application exits."""
    path = f"{get_checkpoint_dir(spark)}/ebbline-scratch/{uuid4().hex}"
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    if (scratch_dirs := _scope.get()) is not None:
        scratch_dirs.append((filesystem, hadoop_path))
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it can be reused without recomputation.

    Unlike a cache, the Parquet copy survives executor loss, supports column pruning for each reader,
    and gives the optimizer accurate size statistics.
    """
    return _write_and_read_back(df, create_scratch_dir(df.sparkSession))


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to materialize its result and delete its intermediate scratch tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        result_path = create_scratch_dir(df.sparkSession)
        with scratch_scope():
            return _write_and_read_back(operator(df, *args, **kwargs), result_path)

    return wrapper


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit. Data needed afterwards must be saved elsewhere."""
    scratch_dirs = []
    token = _scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for filesystem, hadoop_path in scratch_dirs:
            filesystem.delete(hadoop_path, True)
            filesystem.cancelDeleteOnExit(hadoop_path)


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
