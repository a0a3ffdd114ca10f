"""Parquet tables with atomic replace, append and upsert operations that never interrupt reads."""

import math
import re
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbline.operators.sieve import join_prefiltered
from ebbline.storage.files import list_committed_writes, get_folder_size

# Delete marker: an upsert row with this column set to true deletes its key.
TOMBSTONE = "_withdrawn"
# Number of buckets in a keyed table, hashed on the first key column. Existing tables depend on this value.
BUCKETS = 32
# Once pending upserts exceed PENDING_SHARE of the table's size, each new upsert first compacts a bucket. The number
# of buckets compacted scales with the size of the previous upsert, up to MAX_COMPACTED_SHARE of all buckets.
PENDING_SHARE = 1 / 8
MAX_COMPACTED_SHARE = 1 / 4
# Above this count, pending upserts are merged into one commit to limit read amplification.
MAX_UPSERTS = 32
# Parquet can only skip whole pages, so keyed tables use small ones.
PAGE_ROWS = 1024

_BUCKET = "_bucket"
_TAG = r"[\w.]+"
_WRITE_NAME = re.compile(
    rf"(\d+)-(full|append|upsert|merged|buckets\d+to\d+)-({_TAG})-\w+"
)


class TableCommit(NamedTuple):
    number: int
    kind: str
    tag: str
    path: str

    @property
    def buckets(self) -> range:
        """The buckets that this commit stores in full."""
        if match := re.fullmatch(r"buckets(\d+)to(\d+)", self.kind):
            return range(int(match[1]), int(match[2]) + 1)
        return range(BUCKETS if self.kind == "full" else 0)


class _Snapshot(NamedTuple):
    """The commits that make up a table: the base commit of each bucket, any appends, and pending changes."""

    bases: list[TableCommit]
    appends: list[TableCommit]
    changes: list[TableCommit]


class Table:
    """A single-writer table stored as one Parquet subdirectory per commit.

    A commit becomes visible once Spark writes its `_SUCCESS` marker, so an interrupted write leaves the table
    unchanged. Each commit has an idempotency tag, such as a batch ID, which lets a restarted job skip it.
    Commits never modify or delete earlier ones.

    Within a bucket, rows are sorted by the `order` columns, which default to the keys. Filtering on the first
    sort column skips most files and pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.keys = list(keys)
        self._order = list(order or keys)
        # Commits are immutable, so each schema is inferred at most once and then cached.
        self._schemas: dict[str, StructType] = {}

    def history(self) -> list[TableCommit]:
        """Return all completed commits, oldest first, including superseded ones."""
        matches = filter(
            None,
            map(_WRITE_NAME.fullmatch, list_committed_writes(self.spark, self.folder)),
        )
        return sorted(
            TableCommit(int(match[1]), match[2], match[3], f"{self.folder}/{match[0]}")
            for match in matches
        )

    def superseded(self) -> list[TableCommit]:
        """Return the commits that are no longer read, which the table's owner may delete."""
        active_commits = {
            self._last_delivery(),
            *(commit for commits in self._contents() for commit in commits),
        }
        return [commit for commit in self.history() if commit not in active_commits]

    def last_tag(self) -> str | None:
        """Return the tag of the latest commit, or None if the table has no commits."""
        history = self.history()
        return history[-1].tag if history else None

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._rows(self._contents()).drop(_BUCKET)

    def last_written(self) -> DataFrame:
        """Return only the rows written by the latest `replace`, `append` or `upsert`."""
        return self._scan([self._last_delivery()]).drop(_BUCKET)

    def untouched(self) -> DataFrame:
        """Return the current rows not written by the latest `upsert`, prefiltering the anti join to limit shuffling."""
        latest = self._last_delivery()
        snapshot = self._contents()
        df = self._rows(
            snapshot._replace(
                changes=[commit for commit in snapshot.changes if commit != latest]
            )
        )
        unchanged_df = join_prefiltered(
            df, self._scan([latest]).select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.select(*df.columns).drop(_BUCKET)

    def replace(
        self,
        rows: DataFrame,
        tag: str,
        partition_by: Sequence[str] = (),
        values: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with `rows` and return a DataFrame that reads the written data.

        Spark sorts entire rows by any non-constant partition columns, spilling to disk in large tasks. If the first
        partition column has only a few known `values`, list each exactly once to write it in its own pass over `rows`.
        """
        output_df = (
            self._bucketed(rows).sort(_BUCKET, *self._order) if self.keys else rows
        )
        return self.spark.read.schema(rows.schema).parquet(
            self._write(output_df, "full", tag, partition_by, values)
        )

    def replace_rekeyed(
        self, rows: DataFrame, tag: str, rekey: Callable[[Column], Column]
    ) -> None:
        """Like `replace`, but `rekey` expands the first key from a short ID to its stored form after the shuffle."""
        key_name = self.keys[0]
        key = rekey(F.col(self.keys[0]))
        ranged_df = rows.repartitionByRange(
            _bucket_id(key), *[key if col == key_name else col for col in self._order]
        )
        rekeyed_df = self._bucketed(ranged_df.withColumn(key_name, key))
        self._write(rekeyed_df.sortWithinPartitions(_BUCKET, *self._order), "full", tag)

    def append(self, rows: DataFrame, tag: str) -> None:
        """Append rows to an unkeyed table. No-op if the latest commit already has this tag."""
        if self.keys:
            raise ValueError(f"{self.folder} has key columns, so it takes upserts")
        last_tag = self.last_tag()
        if last_tag != tag:
            self._write(rows, "full" if last_tag is None else "append", tag)

    def upsert(self, changes: DataFrame, tag: str) -> None:
        """Insert, update or delete rows. No-op if the latest commit already has this tag.

        Keys in `changes` must be unique and non-null. An upsert never rewrites the whole table.
        """
        if not self.keys:
            raise ValueError(f"upserts into {self.folder} need key columns")
        if TOMBSTONE not in changes.columns:
            changes = changes.withColumn(TOMBSTONE, F.lit(False))
        history = self.history()
        if not history:
            self.replace(changes.where(~F.col(TOMBSTONE)).drop(TOMBSTONE), tag)
        elif history[-1].tag != tag:
            # Avoid compacting twice if the job was interrupted after compaction.
            if history[-1].kind == "upsert":
                self._compact(history[-1].tag)
            version_col = F.lit(self._next_number()).alias(
                "_write", metadata={"keys": self.keys}
            )
            versioned_df = self._bucketed(changes).select("*", version_col)
            self._write(
                versioned_df.sortWithinPartitions(_BUCKET, *self._order), "upsert", tag
            )

    def _compact(self, tag: str) -> None:
        """Compact the oldest buckets and merge pending upserts as needed, without changing the table's data."""
        snapshot = self._contents()
        first_bucket, base = min(
            enumerate(snapshot.bases), key=lambda entry: entry[1].number
        )
        bucket_bytes = get_folder_size(self.spark, base.path) / len(base.buckets)
        size_ratios = [
            get_folder_size(self.spark, commit.path) / bucket_bytes
            for commit in snapshot.changes
        ]
        if sum(size_ratios) > PENDING_SHARE * BUCKETS:
            last_bucket = (
                min(
                    first_bucket
                    + math.ceil(min(size_ratios[-1], MAX_COMPACTED_SHARE * BUCKETS)),
                    BUCKETS,
                )
                - 1
            )
            compacted_df = self._rows(snapshot).where(
                F.col(_BUCKET).between(first_bucket, last_bucket)
            )
            self._write(
                compacted_df.sort(_BUCKET, *self._order),
                f"buckets{first_bucket}to{last_bucket}",
                tag,
            )
            snapshot = self._contents()
        if len(snapshot.changes) > MAX_UPSERTS:
            merged_df = self._changes(snapshot)[0].withMetadata(
                "_write", {"keys": self.keys}
            )
            self._write(
                merged_df.sortWithinPartitions(_BUCKET, *self._order), "merged", tag
            )

    def _contents(self) -> _Snapshot:
        bases, appends, changes = {}, [], []
        for commit in self.history():
            bases |= dict.fromkeys(commit.buckets, commit)
            if commit.kind in ("full", "append"):
                appends = [*appends, commit] if commit.kind == "append" else []
            elif commit.kind in ("upsert", "merged"):
                changes = [*changes, commit] if commit.kind == "upsert" else [commit]
        if not bases:
            raise FileNotFoundError(f"no table has been written to {self.folder}")
        pending_changes = [commit for commit in changes if commit > min(bases.values())]
        return _Snapshot(
            [bases[bucket] for bucket in range(BUCKETS)], appends, pending_changes
        )

    def _rows(self, snapshot: _Snapshot) -> DataFrame:
        live_buckets = {
            base: [n for n in base.buckets if snapshot.bases[n] == base]
            for base in sorted(set(snapshot.bases))
        }
        fully_live_bases = [
            base
            for base, buckets in live_buckets.items()
            if len(buckets) == len(base.buckets)
        ]
        scans = [
            self._scan([base]).where(F.col(_BUCKET).isin(live_buckets[base]))
            for base in live_buckets
            if base not in fully_live_bases
        ]
        if fully_live_bases:
            scans.append(self._scan([*fully_live_bases, *snapshot.appends]))
        base_df = reduce(lambda left, right: left.unionByName(right), scans)
        if not snapshot.changes:
            return base_df
        changes_df, join_keys = self._changes(snapshot)
        unchanged_df = base_df.join(changes_df, join_keys, "left_anti").select(
            *base_df.columns
        )
        return unchanged_df.unionByName(
            changes_df.where(~F.col(TOMBSTONE)).select(*base_df.columns)
        )

    def _changes(self, snapshot: _Snapshot) -> tuple[DataFrame, list[str]]:
        """Return the latest uncompacted change for each key, along with the key columns."""
        changes_df = self._scan(snapshot.changes)
        keys = [_BUCKET, *changes_df.schema["_write"].metadata["keys"]]
        if snapshot.changes[0] < max(snapshot.bases):
            base_versions = ", ".join(str(base.number) for base in snapshot.bases)
            changes_df = changes_df.where(f"_write > array({base_versions})[{_BUCKET}]")
        if len(snapshot.changes) > 1:
            values = F.struct(
                *[name for name in changes_df.columns if name not in keys]
            )
            changes_df = (
                changes_df.groupBy(*keys)
                .agg(F.max_by(values, "_write").alias("row"))
                .select(*keys, "row.*")
            )
        return changes_df, keys

    def _last_delivery(self) -> TableCommit:
        return max(
            commit
            for commit in self.history()
            if commit.kind in ("full", "append", "upsert")
        )

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(_BUCKET, _bucket_id(F.col(f"`{self.keys[0]}`")))

    def _scan(self, commits: Sequence[TableCommit]) -> DataFrame:
        paths = [commit.path for commit in commits]
        df = self.spark.read.load(paths, "parquet", self._schemas.get(paths[0]))
        self._schemas[paths[0]] = df.schema
        return df

    def _next_number(self) -> int:
        return max((commit.number for commit in self.history()), default=0) + 1

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        tag: str,
        partition_by: Sequence[str] = (),
        values: Sequence[str] = (),
    ) -> str:
        if not re.fullmatch(_TAG, tag):
            raise ValueError(
                f"a tag holds only letters, digits, underscores and dots: {tag!r}"
            )
        path = f"{self.folder}/{self._next_number():06d}-{kind}-{tag}-{uuid4().hex[:8]}"
        partition_dfs = [
            _filter_to_constant(rows, partition_by[0], value) for value in values
        ] or [rows]
        for df in partition_dfs:
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs",
                df is partition_dfs[-1],
            )
            if self.keys:
                # Hex keys dominate the size of large tables. Zstandard halves their size, unlike the default codec.
                writer = writer.option(
                    "parquet.page.row.count.limit", PAGE_ROWS
                ).option("compression", "zstd")
            writer.parquet(
                path,
                "error" if df is partition_dfs[0] else "append",
                list(partition_by) or None,
            )
        self._schemas[path] = rows.schema
        return path


def _filter_to_constant(rows: DataFrame, column: str, value: str) -> DataFrame:
    return rows.where(F.col(column) == value).withColumn(column, F.lit(value))


def _bucket_id(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), BUCKETS).cast("int")
