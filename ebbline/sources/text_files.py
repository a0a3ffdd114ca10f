"""Read lines from many text files, and extract their headers without a full scan.

Spark reads the lines, splitting large files across tasks. Headers come from a separate pass over the file listing,
in which each task opens its assigned files and reads a few kilobytes from each.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.session import get_core_count, create_local_df, get_shuffle_partitions
from ebbline.sources.direct import STORAGE_ERRORS, DirectFiles, HiddenFile
from ebbline.storage.files import as_uri, list_hidden_files
from ebbline.storage.scratch import materialize

# Hidden files are treated as data only if they have one of these suffixes. The rest are Spark's marker files.
DATA_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2")
# In the Spark fallback, fully scanning a file up to this size is cheaper than launching a dedicated task.
SMALL_FILE_BYTES = 4 << 20
# Target bytes per task when coalescing small files, and the estimated cost in bytes of opening each file.
TASK_BYTES = 32 << 20
HEADER_READ_BYTES = 16 << 10
# Scans of up to this many files keep Spark's default partitioning.
SMALL_FILE_COUNT = 32

_READ_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
# Setting both higher than any file size prevents Spark from splitting or combining files.
_ONE_TASK_PER_FILE = dict.fromkeys(
    ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"], "256g"
)


@dataclass(frozen=True)
class TextFiles:
    """Reader for the files that Spark discovers under `paths`, plus any `hidden` files read through Arrow."""

    spark: SparkSession
    paths: Sequence[str]
    hidden: Sequence[HiddenFile] = ()
    # Names of skipped data files: those in hidden directories, and any hidden files that Arrow cannot access.
    unread: Sequence[str] = ()

    @classmethod
    def below(cls, spark: SparkSession, path: str) -> "TextFiles":
        """Create a reader for a single file, or for all files under a directory."""
        path = str(path)
        hidden_files = DirectFiles(spark).hidden(as_uri(spark, path), DATA_SUFFIXES)
        if hidden_files is None:
            skipped_paths = list_hidden_files(spark, path, DATA_SUFFIXES)
            return cls(
                spark,
                [path],
                unread=[file.rpartition("/")[2] for file in skipped_paths],
            )
        skipped_names = [
            unquote(file.uri.rpartition("/")[2])
            for file in hidden_files
            if file.in_hidden_folder
        ]
        return cls(
            spark,
            [path],
            [file for file in hidden_files if not file.in_hidden_folder],
            skipped_names,
        )

    def listing(self) -> DataFrame:
        """Return the `_uri` of every input file, including empty files."""
        uris = [*self._text.inputFiles(), *(file.uri for file in self.hidden)]
        return create_local_df(self.spark, zip(uris), "_uri string")

    def lines(self) -> DataFrame:
        """Return each non-empty `_line` with its file's `_uri`, stripping line endings and any byte-order mark."""
        lines_df = self._bundled(
            _lines_with_file_metadata(self._text).select("_uri", "_line")
        )
        if not self.hidden:
            return lines_df
        hidden_df = self._hidden_listing().repartition(
            min(len(self.hidden), get_shuffle_partitions(self.spark))
        )
        return lines_df.union(
            self._read_directly(hidden_df, whole=True).select("_uri", "_line")
        )

    def first_lines(self) -> DataFrame:
        """Return the `_uri`, `_modified` timestamp and first line (`_header`) of each non-empty file."""
        # List the files for the text scan first, so a file arriving between listings cannot have lines but no header.
        text_df = self._text
        files_df = self._bundled(self._files.select(*_file_metadata_columns()))
        files_df = files_df.union(self._hidden_listing()) if self.hidden else files_df
        headers_df = materialize(
            self._read_directly(files_df, whole=False).withColumnRenamed(
                "_line", "_header"
            )
        )
        failed_df = headers_df.where("_header is null")
        if failed_df.isEmpty():
            return headers_df
        fallback_df = _read_first_lines_with_spark(text_df, self.paths).join(
            failed_df, "_uri", "left_semi"
        )
        return materialize(
            headers_df.where("_header is not null").unionByName(fallback_df)
        )

    @cached_property
    def _text(self) -> DataFrame:
        return _read_text(self.spark, self.paths)

    @cached_property
    def _files(self) -> DataFrame:
        return (
            self.spark.read.options(**_READ_OPTIONS)
            .format("binaryFile")
            .load(list(self.paths))
        )

    @cached_property
    def _count_and_weight(self) -> tuple[int, int | None]:
        return (
            self._files.coalesce(get_core_count(self.spark))
            .agg(F.count("*"), F.sum(F.col("length") + HEADER_READ_BYTES))
            .first()
        )

    def _bundled(self, df: DataFrame) -> DataFrame:
        """Coalesce small files into fewer tasks. Spark's default 4 MB open cost fits only a few files per task."""
        file_count, cost_bytes = self._count_and_weight
        return (
            df
            if file_count <= SMALL_FILE_COUNT
            else df.coalesce(
                max(get_core_count(self.spark), math.ceil(cost_bytes / TASK_BYTES))
            )
        )

    def _hidden_listing(self) -> DataFrame:
        hidden_df = create_local_df(
            self.spark,
            self.hidden,
            "_uri string, size long, millis long, buried boolean",
        )
        return hidden_df.select("_uri", F.timestamp_millis("millis").alias("_modified"))

    def _read_directly(self, files: DataFrame, whole: bool) -> DataFrame:
        read_fn = partial(
            _read_all_lines if whole else _read_first_lines, DirectFiles(self.spark)
        )
        lines_df = files.mapInArrow(
            read_fn, "_uri string, _modified timestamp, _line binary"
        )
        return lines_df.withColumn("_line", F.col("_line").cast("string"))


def _read_first_lines(
    direct: DirectFiles, files: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each file's first line, or null if Arrow cannot read the file. Empty files produce no row."""

    def read_header(uri: str) -> bytes | None:
        try:
            return next(direct.lines(uri), [b""])[0]
        except STORAGE_ERRORS:
            return None

    for batch in files:
        headers = list(map(read_header, batch["_uri"].to_pylist()))
        yield batch.append_column("_line", pa.array(headers, pa.binary())).filter(
            [header != b"" for header in headers]
        )


def _read_all_lines(
    direct: DirectFiles, files: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in files:
        for row_index, uri in enumerate(batch["_uri"].to_pylist()):
            for lines in direct.lines(uri):
                yield batch.take([row_index] * len(lines)).append_column(
                    "_line", pa.array(lines, pa.binary())
                )


def _read_text(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.options(**_READ_OPTIONS).text(list(paths))


def _file_metadata_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("_uri"),
        F.col("_metadata.file_modification_time").alias("_modified"),
    ]


def _lines_with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return non-empty lines with file metadata. Spark's text source already strips a leading byte-order mark."""
    line = F.expr(
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) as _line"
    )
    split_offset = F.col("_metadata.file_block_start").alias("_split")
    return text_df.where(~F.col("value").isin("", "\r")).select(
        line, split_offset, *_file_metadata_columns()
    )


def _read_first_lines_with_spark(text_df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Read headers by scanning small files in full and giving each large file a task that stops after one line."""
    spark = text_df.sparkSession
    is_small = F.col("_metadata.file_size") <= SMALL_FILE_BYTES
    line_order = F.struct("_split", F.monotonically_increasing_id())
    small_file_lines_df = _lines_with_file_metadata(text_df.where(is_small)).withColumn(
        "_order", line_order
    )
    small_files_df = small_file_lines_df.groupBy("_uri", "_modified").agg(
        F.min_by("_line", "_order").alias("_header")
    )
    if text_df.where(~is_small).isEmpty():
        return small_files_df
    header_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **_ONE_TASK_PER_FILE,
    }.items() - header_session.conf.getAll.items():
        header_session.conf.set(key, value)
    lines_df = _lines_with_file_metadata(
        _read_text(header_session, paths).where(~is_small)
    ).where("_split = 0")
    # Use an RDD because the DataFrame API has no per-partition limit.
    rdd = lines_df.selectExpr(
        "_uri", "_line", "unix_micros(_modified)"
    ).rdd.mapPartitions(lambda rows: islice(rows, 1))
    large_files_df = spark.createDataFrame(
        rdd, "_uri string, _header string, _modified long"
    )
    return small_files_df.unionByName(
        large_files_df.withColumn("_modified", F.timestamp_micros("_modified"))
    )
