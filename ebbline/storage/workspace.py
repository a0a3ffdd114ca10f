"""Job output directory management."""

from collections.abc import Callable, Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ebbline.session import run_concurrently
from ebbline.storage.scratch import get_checkpoint_dir
from ebbline.storage.table import Table

OUTPUT_DIR_KEY = "spark.ebbline.output.dir"


class Workspace:
    """A directory of named tables for a job run.

    Restarting with the same `run_id` reuses the completed tables and builds the rest. Running with a
    different `run_id` overwrites them all.
    """

    def __init__(self, spark: SparkSession, folder: str, run_id: str | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.run_id = run_id or uuid4().hex[:12]

    @classmethod
    def fresh(cls, spark: SparkSession, job_name: str) -> "Workspace":
        """Create a workspace under `spark.ebbline.output.dir`, falling back to the shared checkpoint directory."""
        root = (
            spark.conf.get(OUTPUT_DIR_KEY, None)
            or f"{get_checkpoint_dir(spark)}/ebbline-output"
        )
        return cls(spark, f"{root}/{job_name}-{uuid4().hex[:12]}")

    def child(self, name: str) -> "Workspace":
        """Return a workspace in a subdirectory with the same `run_id`."""
        return Workspace(self.spark, f"{self.folder}/{name}", self.run_id)

    def table(
        self, name: str, keys: Sequence[str] = (), order: Sequence[str] = ()
    ) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", keys, order)

    def read(self, name: str) -> DataFrame:
        """Read a table's current snapshot, regardless of which run wrote it."""
        return self.table(name).read()

    def finished(self, name: str) -> bool:
        """Return whether this run has already written the table."""
        return self.table(name).last_tag() == self.run_id

    def store(
        self,
        name: str,
        builder: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
        values: Sequence[str] = (),
    ) -> DataFrame:
        """Write a table with `Table.replace` and return it. `builder` is skipped if this run already wrote it."""
        if self.finished(name):
            return self.read(name)
        return self.table(name).replace(builder(), self.run_id, partition_by, values)

    def store_all(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Call `store` concurrently for independent tables."""
        stored_dfs = run_concurrently(
            self.spark, [partial(self.store, *item) for item in builders.items()]
        )
        return dict(zip(builders, stored_dfs, strict=True))
