"""Each task sorts a bounded number of rows, regardless of input size."""

import re

import pytest
from pyspark.sql import functions as F

from ebbline.jobs.design import store_design
from ebbline.jobs.panel import Activity, add_panel_features
from ebbline.operators import cleaning
from ebbline.operators.loading import pseudonymize_riders
from ebbline.storage.scratch import materialize
from tests.support import assert_same_table, configured, lookup, rows, table, week


@pytest.fixture(scope="module")
def activity(spark) -> Activity:
    """Build two versions of each week for 200 riders. The lookup omits ten riders and duplicates the rest."""
    weeks = [
        week(
            rider,
            2021,
            week_number,
            completed_deliveries=rider % 7 + week_number + version,
        )
        for rider in range(200)
        for week_number in range(1, 10 + rider % 23)
        for version in range(2)
    ]
    weeks_df = materialize(table(spark, "rider_weeks", [*weeks, week(None, 2021, 1)]))
    return Activity(weeks_df, lookup(spark, *range(10, 200), *range(10, 200)))


@pytest.mark.parametrize(
    "threshold", ["-1", "10m"], ids=["shuffled_lookup", "broadcast_lookup"]
)
@pytest.mark.parametrize(
    "rows_per_rider", [cleaning.MAX_ROWS_PER_RIDER, 1], ids=["usual", "crowded"]
)
def test_large_input_uses_more_partitions_with_same_history(
    spark, activity, monkeypatch, threshold, rows_per_rider
):
    expected = rows(activity.for_training())
    monkeypatch.setattr(cleaning, "MAX_SORTED_ROWS", 500, raising=False)
    monkeypatch.setattr(cleaning, "MAX_ROWS_PER_RIDER", rows_per_rider)
    with configured(
        spark,
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.autoBroadcastJoinThreshold": threshold,
        },
    ):
        history_df = activity.for_training()
        plan = history_df._jdf.queryExecution().executedPlan().toString()
        partition_sizes_df = (
            history_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        assert rows(history_df) == expected and max(
            rows(partition_sizes_df, "count")
        ) <= (500,)
    weeks_shuffle_key, *other_shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((rider_id#\w+), \d+\)", plan
    )
    assert weeks_shuffle_key not in other_shuffle_keys


def test_large_input_gives_same_design_matrices_from_bounded_files(
    spark, activity, workspace, monkeypatch
):
    def build_features():
        return add_panel_features(pseudonymize_riders(activity.for_training()))[0]

    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        baseline_df = build_features()
        monkeypatch.setattr(cleaning, "MAX_SORTED_ROWS", 1000, raising=False)
        bounded_df = build_features()
        assert len(bounded_df.inputFiles()) > bounded_df.count() / 1000
        before, after = (
            store_design(df, workspace.child(name))
            for name, df in [("a", baseline_df), ("b", bounded_df)]
        )
    assert before.rows.count() > 1000
    assert_same_table(after.rows, before.rows)
