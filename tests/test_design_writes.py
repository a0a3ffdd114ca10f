"""Tests for the sorts and writes performed while building the design matrices."""

import random
import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from ebbline.jobs.design import SPLITS, Design, store_design
from ebbline.jobs.panel import Activity, add_panel_features
from ebbline.operators.loading import pseudonymize_riders
from ebbline.schemas import ROW_KEY, VARIATION_FEATURES
from ebbline.settings import PanelRules
from ebbline.storage.scratch import materialize
from tests.support import NAN, executed_plans, lookup, rows, table, week


@pytest.fixture(scope="module")
def activity(spark) -> Activity:
    """Generate random rider weeks with gaps and with measures whose ratios are undefined or overflow."""
    rng = random.Random(5)
    weeks = [
        week(
            rider,
            2021,
            week_number,
            completed_deliveries=rng.randrange(90),
            working_hours=rng.randrange(2000) / 100,
            utr=(
                rng.choice([None, NAN, 0.0, 5e-324])
                if rng.random() < 0.02
                else rng.randrange(2000) / 1000
            ),
        )
        for rider in range(800)
        for week_number in rng.sample(range(1, 21 + rider % 30), 15 + rider % 30)
    ]
    weeks_df = materialize(table(spark, "rider_weeks", weeks))
    return Activity(
        weeks_df, lookup(spark, *range(800)), PanelRules(undefined_variation=-7.0)
    )


@pytest.fixture(scope="module")
def features(activity):
    return add_panel_features(pseudonymize_riders(activity.for_training()))[0]


def test_training_panel_omits_ratios_on_write_and_recomputes_them_exactly(
    activity, features
):
    def get_size_bytes(panel_df) -> int:
        return sum(
            Path(urlparse(uri).path).stat().st_size for uri in panel_df.inputFiles()
        )

    history_df = pseudonymize_riders(activity.with_history())
    assert rows(features, *ROW_KEY, *VARIATION_FEATURES) == rows(
        history_df, *ROW_KEY, *VARIATION_FEATURES
    )
    assert get_size_bytes(features) < 0.7 * get_size_bytes(
        add_panel_features(history_df)[0]
    )


def test_design_matrices_are_partitioned_by_split_without_sorting(
    spark, features, workspace
):
    with executed_plans(spark) as plans:
        design = store_design(features, workspace)
    write_plans = "\n".join(plan for plan in plans if "/matrices/" in plan)
    assert "pca_1" in write_plans and not re.search(
        r"\) Sort.*\nInput .*pca_1", write_plans
    )
    assert {Path(uri).parent.name for uri in design.rows.inputFiles()} == {
        "split=train",
        "split=test",
    }
    assert rows(design.rows.groupBy("split").count()) == rows(
        design.summary, "split", "n_rows"
    )
    assert rows(Design.load(workspace).rows) == rows(design.rows)


def test_partitioned_write_commits_only_after_last_partition_even_if_empty(
    spark, workspace
):
    target = workspace.table("sides")
    target.replace(
        spark.range(2).withColumn("split", F.lit("train")), "first", ["split"], SPLITS
    )
    failing = spark.range(4).selectExpr(
        "if(id < 3, id, raise_error('stop')) id", "if(id < 3, 'train', 'test') split"
    )
    with pytest.raises(Exception, match="stop"):
        target.replace(failing, "second", ["split"], SPLITS)
    assert target.last_tag() == "first"
    assert rows(workspace.read("sides")) == [(0, "train"), (1, "train")]
