"""Incremental and streaming tables must match the batch result, regardless of batching or where a job crashes."""

import os
import random
import re
from contextlib import contextmanager
from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ebbline.jobs import incremental
from ebbline.jobs.incremental import ActivityStore, LabelStore, label_changes
from ebbline.operators import labels
from ebbline.plans import backtests, files_sql, inputs, panels_sql, streams_sql
from ebbline.schemas import TABLES
from ebbline.sources.tables import read_table
from ebbline.storage.table import Table
from ebbline.streaming import activity
from ebbline.streaming.runner import parquet_stream
from ebbline.streaming.scores import monitor_scores
from tests.awkward_tables import write_edge_case_tables
from tests.support import (
    arrow_table,
    assert_same_table,
    configured,
    executed_plans,
    lookup,
    rows,
    run_sql,
    stage_counts,
    table,
    week,
    write_tables,
)


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopping_after_each_write():
    original_write = Table._write

    def write_and_crash(*args):
        original_write(*args)
        raise SimulatedCrash("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "_write", write_and_crash)
        yield


def restart_until_done(job) -> int:
    """Retry a job to completion, simulating a crash after every table write, and return the number of crashes."""
    with stopping_after_each_write():
        for crash_count in range(10):
            try:
                job()
                return crash_count
            except (SimulatedCrash, StreamingQueryException) as error:
                assert "stopped by the test" in str(error)
    pytest.fail("the job keeps repeating a write")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=2)


def upserts(spark, source, data_dir, workspace):
    return activity.upsert_activity(source, workspace)


def weekly_totals(spark, source, data_dir, workspace):
    return activity.aggregate_weekly_activity(source, workspace)


def churn_events(spark, source, data_dir, workspace):
    return activity.track_churn_events(
        source, read_table(spark, data_dir, "rider_first_orders"), workspace
    )


def score_counts(spark, source, data_dir, workspace):
    return monitor_scores(
        source, backtests.youden_threshold(spark, data_dir), workspace
    )


@pytest.mark.parametrize(
    "make_stream, name, sql",
    [
        pytest.param(
            upserts, "rider_weeks", streams_sql.CURRENT_VERSIONS, id="upserts"
        ),
        pytest.param(
            weekly_totals,
            "rider_weeks",
            streams_sql.WEEKLY_ACTIVITY,
            id="weekly_totals",
        ),
        pytest.param(
            churn_events, "rider_weeks", streams_sql.CHURN_EVENTS, id="churn_events"
        ),
        pytest.param(
            score_counts, "scored_weeks", streams_sql.SCORE_COUNTS, id="score_counts"
        ),
    ],
)
def test_stream_matches_batch_with_out_of_order_rows_and_restarts(
    spark, data_dir, workspace, tmp_path, make_stream, name, sql
):
    all_rows = pq.read_table(f"{data_dir}/{name}.parquet")
    shuffled_indices = random.Random(1).sample(range(len(all_rows)), len(all_rows))
    (inbox := tmp_path / "inbox").mkdir()
    stream = make_stream(
        spark,
        parquet_stream(spark, str(inbox), TABLES[name], files_per_batch=1),
        data_dir,
        workspace,
    )
    for part in (0, 1):
        pq.write_table(
            all_rows.take(shuffled_indices[part::3]), inbox / f"{part}.parquet"
        )
    stream.drain()
    pq.write_table(all_rows.take(shuffled_indices[2::3]), inbox / "2.parquet")
    assert restart_until_done(stream.drain) > 0
    assert_same_table(stream.table.read().drop("n_values"), run_sql(sql, data_dir))


def test_inactivity_emits_churn_event_and_late_row_retracts_it(
    spark, workspace, tmp_path
):
    def process_batch(*batch):
        pq.write_table(
            arrow_table("rider_weeks", batch),
            inbox / f"{len(os.listdir(inbox))}.parquet",
        )
        return rows(stream.drain(), "week", "returned_on", "gap_weeks")

    (inbox := tmp_path / "inbox").mkdir()
    source = parquet_stream(spark, str(inbox), TABLES["rider_weeks"])
    stream = activity.track_churn_events(source, lookup(spark, 1, 2), workspace)
    assert process_batch(week(1, 2021, 1), week(2, 2021, 4), week(2, 2021, 5)) == []
    assert process_batch(week(2, 2021, 8)) == [(1, None, None)]
    assert process_batch(week(1, 2021, 7)) == [(1, date(2021, 2, 14), 6)]
    assert process_batch(week(1, 2021, 4)) == []


def test_interrupted_label_refresh_matches_full_recompute(spark, data_dir, workspace):
    weeks_df = read_table(spark, data_dir, "rider_weeks")
    store = LabelStore(workspace, read_table(spark, data_dir, "rider_first_orders"))
    store.apply(weeks_df.where("exported_at < '2021-03-01'"), "early")
    assert (
        restart_until_done(
            lambda: store.apply(weeks_df.where("exported_at >= '2021-03-01'"), "late")
        )
        == 4
    )
    assert_same_table(store.table.read(), run_sql(panels_sql.LABELLED_PANEL, data_dir))
    store.apply(weeks_df, "everything_again")
    assert store.last_changes().isEmpty()


def test_moving_horizon_back_relabels_other_riders(spark, workspace):
    store = LabelStore(workspace, lookup(spark, 1, 2, 3))
    store.apply(
        table(
            spark,
            "rider_weeks",
            [week(1, 2021, 1), week(2, 2021, 20), week(3, 2021, 21)],
        ),
        "first",
    )
    restated_row = week(
        2, 2021, 20, completed_deliveries=0, exported_at=datetime(2024, 1, 1)
    )
    store.apply(table(spark, "rider_weeks", [restated_row]), "second")
    assert rows(
        label_changes(store.last_changes()), "week", "change", "old_label", "new_label"
    ) == [
        (1, "relabelled", 1, 0),
        (20, "deleted", 0, None),
    ]


def test_merge_is_restartable_and_idempotent(spark, data_dir, workspace):
    input_dir = inputs.extract_archive(spark, data_dir, "activity_files")
    store = ActivityStore(workspace)
    store.upsert(read_table(spark, data_dir, "rider_weeks"), "stored")
    assert restart_until_done(lambda: store.merge_files(input_dir, "delivery")) == 3
    expected = run_sql(files_sql.MERGED_ACTIVITY, data_dir)
    assert_same_table(store.merge_files(input_dir, "delivery"), expected)
    assert workspace.read("unidentified_rows").count() > 0
    rerun_df = store.merge_files(input_dir, "same_files_again")
    assert rows(rerun_df.select("action").distinct()) == [("kept",)]
    assert_same_table(rerun_df.drop("action"), expected.drop_columns("action"))


def test_batch_reads_and_relabels_only_affected_riders(spark, workspace):
    last_weeks = {1: 20, 2: 19, 3: 17, 4: 16, 5: 15, 6: 3}
    relabelled_counts = []

    def record_rider_count(labelled_df):
        relabelled_counts.append(labelled_df.select("rider_key").distinct().count())
        return labelled_df

    store = LabelStore(workspace, lookup(spark, *last_weeks), view=record_rider_count)
    history = [
        week(rider, 2021, n)
        for rider, last_week in last_weeks.items()
        for n in range(1, last_week + 1)
    ]
    store.apply(table(spark, "rider_weeks", history), "history")
    with executed_plans(spark) as plans:
        store.apply(table(spark, "rider_weeks", [week(6, 2021, 5)]), "late")
    assert rows(label_changes(store.last_changes()), "week", "change") == [
        (3, "relabelled"),
        (5, "inserted"),
    ]
    scans = re.findall(
        r"Location: .*labelled_panel(?:_versions)?/000001-full.*\n(.*)",
        "\n".join(plans),
    )
    assert len(scans) >= 3 and all(
        "EqualTo(rider_key," in pushed_filters for pushed_filters in scans
    )

    # Week 20 is now complete, which affects rider 1, and rider 4 has been inactive for four weeks.
    store.apply(table(spark, "rider_weeks", [week(2, 2021, 21)]), "next")
    assert rows(label_changes(store.last_changes()), "week", "change") == [
        (16, "relabelled"),
        (20, "inserted"),
    ]
    assert relabelled_counts == [6, 1, 2]


def test_churn_events_match_full_recompute_after_each_random_batch(
    spark, workspace, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_NAMED_KEYS", 30)
    rng = random.Random(3)
    riders = range(25)
    all_rows = []
    store = LabelStore(
        workspace,
        lookup(spark, *riders),
        view=partial(labels.churn_events, entity="rider_key"),
    )
    calendar = [(2020, week_num) for week_num in range(44, 54)] + [
        (2021, week_num) for week_num in range(1, 20)
    ]
    for batch_id, (size, weeks) in enumerate(
        [(0, 1), (60, 10), (15, 11), (40, 12), (3, 20), (120, 20), (20, 29)]
    ):
        overrides = {"exported_at": datetime(2023, 1, 1 + batch_id)}
        batch = [
            week(
                rng.choice(riders),
                *period,
                completed_deliveries=rng.choice([0, 5, 9]),
                **overrides,
            )
            for period in [calendar[weeks - 1], *rng.choices(calendar[:weeks], k=size)][
                :size
            ]
        ]
        store.apply(table(spark, "rider_weeks", batch), f"d{batch_id}")
        all_rows += batch
        tables_dir = write_tables(
            tmp_path,
            rider_weeks=all_rows,
            rider_first_orders=[{"rider_id": n} for n in riders],
        )
        assert_same_table(
            store.table.read(), run_sql(streams_sql.CHURN_EVENTS, tables_dir)
        )


def test_rows_read_per_weekly_batch_do_not_grow_with_history(
    spark, workspace, monkeypatch
):
    def build_rider_weeks(first_year: int, condition: str):
        """Build filtered weekly activity for 1,500 riders, with every tenth rider churning after week 36 of 2019."""
        period_exprs = (
            f"int({first_year} + id div 1500 div 50) as year",
            "int(id div 1500 % 50 + 1) as week",
        )
        grid_df = spark.range(1500 * 50 * (2020 - first_year)).selectExpr(
            "id % 1500 as rider_id", *period_exprs
        )
        active_df = grid_df.where(condition).where(
            "rider_id % 10 > 0 or year * 100 + week <= 201936"
        )
        defaults = week(0, 0, 0)
        fields = TABLES["rider_weeks"][3:]
        return active_df.withColumns(
            {
                field.name: F.lit(defaults[field.name]).cast(field.dataType)
                for field in fields
            }
        )

    def count_rows_read(first_year: int) -> int:
        store = LabelStore(
            workspace.child(str(first_year)), lookup(spark, *range(1500))
        )
        store.apply(
            build_rider_weeks(first_year, "year * 100 + week <= 201940"), "history"
        )
        with stage_counts(spark, "inputRecords") as counts:
            store.apply(build_rider_weeks(2019, "week = 41"), "weekly")
        changes_df = (
            label_changes(store.last_changes()).groupBy("week", "change").count()
        )
        assert rows(changes_df) == [(36, "relabelled", 150), (40, "inserted", 1350)]
        return sum(counts)

    # Shrink the Parquet pages to simulate the default page size on tables with 50 times as many riders.
    monkeypatch.setattr("ebbline.storage.table.PAGE_ROWS", 20)
    with configured(spark, {"parquet.page.size.row.check.min": "20"}):
        assert count_rows_read(2016) < 1.05 * count_rows_read(2019)
