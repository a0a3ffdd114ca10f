import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from ebbline.session import run_concurrently, create_local_df
from ebbline.storage import table as table_module
from ebbline.storage.scratch import materialize, scratch_scope, get_checkpoint_dir
from ebbline.storage.table import TOMBSTONE
from ebbline.storage.workspace import Workspace
from tests.support import rows


def pairs(spark, *values):
    return create_local_df(spark, values, "key int, value string")


def test_replace_overwrites_existing_rows(spark, workspace):
    table = workspace.table("t")
    table.replace(pairs(spark, (1, "old")), "a")
    table.replace(pairs(spark, (2, "new")), "b")
    assert rows(table.read()) == [(2, "new")]


def test_failed_write_leaves_table_unchanged(spark, workspace):
    table = workspace.table("t")
    table.replace(spark.range(3), "a")
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8).selectExpr("if(id = 7, raise_error('stop'), id) as id"), "b"
        )
    assert (table.last_tag(), table.read().count()) == ("a", 3)
    assert table.replace(spark.range(8), "b").count() == 8


def test_replayed_append_is_skipped(spark, workspace):
    table = workspace.table("t")
    for tag in ("a", "a", "b", "b"):
        table.append(pairs(spark, (1, tag)), tag)
    assert rows(table.read()) == [(1, "a"), (1, "b")]


@pytest.mark.parametrize("upserts_between_merges", [1, 32])
def test_upserts_insert_update_and_delete(
    spark, workspace, monkeypatch, upserts_between_merges
):
    monkeypatch.setattr(table_module, "MAX_UPSERTS", upserts_between_merges)
    table = workspace.table("t", ("key",))
    batches = [
        [(1, "a", False), (2, "a", False), (3, "a", False), (9, None, True)],
        [(1, "b", False), (2, None, True), (4, "b", False)],
        [(1, None, False), (4, None, True)],
        [(2, "back", False)],
    ]
    for batch_id, changes in enumerate(batches):
        table.upsert(
            create_local_df(
                spark, changes, f"key int, value string, {TOMBSTONE} boolean"
            ),
            f"d{batch_id}",
        )
    table.upsert(pairs(spark, (2, "replayed")), "d3")
    assert rows(workspace.read("t")) == [(1, None), (2, "back"), (3, "a")]


@pytest.mark.parametrize(("pending_share", "max_upserts"), [(0, 32), (0, 2), (1000, 2)])
def test_compaction_rewrites_one_bucket_at_a_time_and_preserves_rows(
    spark, workspace, monkeypatch, pending_share, max_upserts
):
    for name, value in {
        "BUCKETS": 4,
        "PENDING_SHARE": pending_share,
        "MAX_UPSERTS": max_upserts,
    }.items():
        monkeypatch.setattr(table_module, name, value)
    rng, expected, table = (
        random.Random(0),
        dict.fromkeys(range(200), "first"),
        workspace.table("t", ("key",)),
    )
    table.replace(pairs(spark, *expected.items()), "first")
    for batch_id in range(7):
        changes = [
            (key, f"d{batch_id}", rng.random() < 0.3)
            for key in rng.sample(range(0, 240, 4), 25)
        ]
        table.upsert(
            create_local_df(
                spark, changes, f"key int, value string, {TOMBSTONE} boolean"
            ),
            f"d{batch_id}",
        )
        expected |= {
            key: None if is_deleted else value for key, value, is_deleted in changes
        }
        assert rows(workspace.read("t")) == sorted(
            item for item in expected.items() if item[1]
        )
        assert table.last_written().count() == 25

    first_write, *later_writes = table.history()
    compacted_buckets = [list(write.buckets) for write in later_writes if write.buckets]
    assert compacted_buckets == ([] if pending_share else [[i % 4] for i in range(6)])
    assert ("merged" in {write.kind for write in later_writes}) == (max_upserts == 2)
    assert max(pq.read_table(write.path).num_rows for write in later_writes) < 80
    assert (first_write in table.superseded()) == (not pending_share)
    assert not any(
        write.path in file
        for write in table.superseded()
        for file in table.read().inputFiles()
    )


def test_compaction_scales_with_upsert_size(spark, workspace):
    def generate_batch(count, seed):
        return spark.range(0, count, 1, 1).selectExpr(
            "id as key", f"sha2(concat(id, '-{seed}'), 256) as value"
        )

    table = workspace.table("t", ("key",))
    expected = {}
    for batch_id, count in enumerate(
        [10_000, 10, 10, 6000, 10, 5000, 5000, 4000, 4000, 10, 10]
    ):
        table.upsert(generate_batch(count, batch_id), f"d{batch_id}")
        expected |= rows(generate_batch(count, batch_id))
    bucket_ranges = [
        (write.buckets[0], write.buckets[-1])
        for write in table.history()[1:]
        if write.buckets
    ]
    assert bucket_ranges == [
        (0, 7),
        (8, 8),
        (9, 16),
        (17, 24),
        (25, 31),
        (0, 7),
        (8, 8),
    ]
    assert rows(table.read()) == sorted(expected.items())
    table.upsert(generate_batch(0, 0), "splits_a_compacted_range")
    assert table.history()[-2].buckets == range(9, 10) and rows(table.read()) == sorted(
        expected.items()
    )


def test_table_is_built_once_per_run_and_overwritten_by_new_run(spark, workspace):
    workspace.store("t", lambda: pairs(spark, (1, "first")))
    resumed = Workspace(spark, workspace.folder, workspace.run_id)
    assert rows(resumed.store("t", lambda: pytest.fail("built twice"))) == [
        (1, "first")
    ]
    Workspace(spark, workspace.folder).store("t", lambda: pairs(spark, (1, "second")))
    assert rows(workspace.read("t")) == [(1, "second")]


def test_reading_missing_table_raises_file_not_found(workspace):
    with pytest.raises(FileNotFoundError, match="no table"):
        workspace.read("absent")


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_file_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_file_path(materialize(spark.range(3)))
    with scratch_scope():
        scoped_files = [
            get_file_path(df)
            for df in run_concurrently(spark, [lambda: materialize(spark.range(3))] * 2)
        ]
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and unscoped_file.is_relative_to(
        urlparse(get_checkpoint_dir(spark)).path
    )


def test_cluster_requires_checkpoint_dir():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster)
