"""Building the design matrices shuffles only the rows included in them."""

import pytest
from pyspark.sql import functions as F

from ebbline.jobs.design import store_design
from ebbline.operators.sieve import join_prefiltered
from ebbline.schemas import CATEGORIES, NUMERIC_FEATURES
from ebbline.storage.scratch import materialize
from tests.support import configured, rows, stage_counts


def test_riders_dropped_by_balancing_are_not_shuffled(spark, workspace):
    weeks_df = spark.range(0, 40_000, 1, 2).selectExpr(
        "string(id div 50) as rider_key",
        "2021 as year",
        "int(id % 50 + 1) as week",
        "int(id < 2000 and id % 50 <= id div 50) as label",
    )
    features_df = materialize(
        weeks_df.withColumns(dict.fromkeys([*CATEGORIES, *NUMERIC_FEATURES], F.lit(1)))
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with stage_counts(spark, "shuffleWriteRecords") as shuffle_counts:
            design = store_design(features_df, workspace)
    assert design.rows.count() == 32 * 50 and sum(shuffle_counts) < 10_000


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_prefiltered_join_matches_plain_join_with_null_and_duplicate_keys(spark, how):
    left_df = spark.range(300).selectExpr(
        "nullif(id % 40, 3) as a", "int(nullif(id % 3, 0)) as b", "id"
    )
    keys_df = spark.range(90).selectExpr(
        "int(nullif(id % 15, 3)) as a", "nullif(id % 3, 0) as b"
    )
    assert rows(join_prefiltered(left_df, keys_df, ["a", "b"], how)) == rows(
        left_df.join(keys_df, ["a", "b"], how)
    )
