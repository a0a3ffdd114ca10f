"""An incremental batch shuffles only the affected rows, not the whole stored table."""

import pytest
from pyspark.sql import functions as F

from ebbline.functions.identity import pseudonymize
from ebbline.jobs import incremental
from ebbline.schemas import TABLES
from ebbline.streaming.activity import track_churn_events
from tests import support

RIDERS, WEEKS = 600, 40


@pytest.fixture
def history(spark, as_on_a_cluster, monkeypatch):
    monkeypatch.setattr(incremental, "MAX_NAMED_KEYS", 0)
    key_exprs = (
        f"id div {WEEKS} as rider_id",
        "2019 as year",
        f"int(id % {WEEKS} + 1) as week",
    )
    defaults = support.week(0, 0, 0)
    fields = TABLES["rider_weeks"][3:]
    values = {
        field.name: F.lit(defaults[field.name]).cast(field.dataType) for field in fields
    }
    return (
        spark.range(0, RIDERS * WEEKS, 1, 2).selectExpr(*key_exprs).withColumns(values)
    )


def test_merge_files_does_not_shuffle_unchanged_rows(
    spark, workspace, tmp_path, history
):
    store = incremental.ActivityStore(workspace)
    export_path = tmp_path / "export.csv"
    store.upsert(history, "stored")
    export_path.write_text(
        "rider_id,year,week\n"
        + "".join(f"7,2019,{week}\n" for week in range(1, WEEKS + 2))
    )
    with support.stage_counts(spark, "shuffleWriteRecords") as shuffle_counts:
        actions = support.rows(
            store.merge_files(str(export_path), "exports").groupBy("action").count()
        )
    assert actions == [
        ("inserted", 1),
        ("kept", (RIDERS - 1) * WEEKS),
        ("updated", WEEKS),
    ]
    assert sum(shuffle_counts) < RIDERS * WEEKS / 4


def test_late_rows_in_every_week_do_not_shuffle_stored_panel(spark, workspace, history):
    store = incremental.LabelStore(workspace, support.lookup(spark, *range(RIDERS)))
    store.apply(history, "history")
    inactive_values = {
        "completed_deliveries": F.expr("0L"),
        "exported_at": F.expr("exported_at + interval 1 day"),
    }
    with support.stage_counts(spark, "shuffleWriteRecords") as shuffle_counts:
        store.apply(
            history.where("rider_id = week").withColumns(inactive_values), "late"
        )
    changes = support.rows(
        incremental.label_changes(store.last_changes()), "week", "change"
    )
    assert (
        changes == [(week, "deleted") for week in range(1, WEEKS)]
        and sum(shuffle_counts) < RIDERS * WEEKS / 4
    )


def test_initial_load_deduplicates_and_joins_lookup_in_one_shuffle(
    spark, workspace, history
):
    store = incremental.LabelStore(workspace, support.lookup(spark, *range(RIDERS)))
    with support.stage_counts(spark, "shuffleWriteRecords") as shuffle_counts:
        store.apply(history, "history")
    # Four shuffles: one to deduplicate row versions, one to compute labels, and one to partition each output table.
    assert sum(count > RIDERS * WEEKS / 2 for count in shuffle_counts) == 4
    assert store.table.read().count() == RIDERS * (WEEKS - 1)


def test_initial_churn_events_reuse_label_shuffle(spark, workspace, history):
    stream = track_churn_events(
        history, support.lookup(spark, *range(RIDERS)), workspace
    )
    with support.stage_counts(spark, "shuffleWriteRecords") as shuffle_counts:
        stream.apply(history.where("week not between 11 and 15"), "history")
    assert support.rows(stream.table.read(), "week", "gap_weeks") == [(10, 6)] * RIDERS
    assert sum(count > RIDERS * WEEKS / 2 for count in shuffle_counts) == 3


def test_rekeying_after_shuffle_gives_same_buckets_and_sort_order(
    spark, workspace, history
):
    layout = ["rider_id", "year", "week"], ["year", "week", "rider_id"]
    rekeyed_before = workspace.table("early", *layout)
    rekeyed_after = workspace.table("late", *layout)
    rekeyed_before.replace(
        history.withColumn("rider_id", pseudonymize(F.col("rider_id"))), "all"
    )
    rekeyed_after.replace_rekeyed(history, "all", pseudonymize)

    def read_in_file_order(table) -> list:
        return [
            row
            for path in sorted(table.read().inputFiles())
            for row in spark.read.parquet(path).collect()
        ]

    assert read_in_file_order(rekeyed_after) == read_in_file_order(rekeyed_before)
