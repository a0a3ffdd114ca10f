"""Streaming file sources and exactly-once micro-batch writes to stored tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from ebbline.storage.files import resolve_hadoop_path
from ebbline.storage.scratch import scratch_scope
from ebbline.storage.table import Table

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files arriving in a directory, or from a single file."""
    fs, hadoop_path = resolve_hadoop_path(spark, str(path))
    # A streaming source requires a directory or glob, so wrap a single file name in a brace pattern.
    source_path = (
        f"{hadoop_path.getParent().toString()}/{{{hadoop_path.getName()}}}"
        if fs.isFile(hadoop_path)
        else str(path)
    )
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(source_path)
    )


def file_stream(
    spark: SparkSession, directory: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the `path` of each file arriving under a directory, without opening it. Hidden files are skipped."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    reader = _create_stream_reader(spark, files_per_batch).option(
        "recursiveFileLookup", "true"
    )
    return reader.load(str(directory), "binaryFile", schema).select("path")


@dataclass(frozen=True)
class TableStream:
    """A stream that writes each micro-batch to `table` through `apply`, tagged with its batch ID.

    On restart, Spark replays the last batch with the same ID and files, and tables that already committed
    that tag skip the write. The streaming checkpoint is stored next to the table.
    """

    source: DataFrame
    apply: Callable[[DataFrame, str], None]
    table: Table
    output_mode: str = "append"

    def start(self, **trigger) -> StreamingQuery:
        """Start the query with the given `DataStreamWriter.trigger` arguments, such as processingTime='10 minutes'."""
        writer = self.source.writeStream.outputMode(self.output_mode).foreachBatch(
            self._apply_batch
        )
        return (
            writer.option("checkpointLocation", f"{self.table.folder}_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def drain(self) -> DataFrame:
        """Process all available data, stop the query, and return the table's contents."""
        self.start(availableNow=True).awaitTermination()
        if self.table.last_tag() is None:
            self.apply(
                self.table.spark.createDataFrame([], self.source.schema), "empty"
            )
        return self.table.read()

    def _apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply(batch_df, f"batch{batch_id}")
