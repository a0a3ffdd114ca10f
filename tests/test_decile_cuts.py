"""The decile boundary table grows with cities and weeks, so only steps that read a decile fetch it."""

import pytest

from ebbline.jobs.panel import with_peer_decile
from ebbline.operators.churn_tables import count_classes
from ebbline.operators.joins import join_lookup, join_null_safe
from ebbline.storage.scratch import materialize
from tests.support import rows, stage_counts


def test_count_classes_result_size_does_not_grow_with_city_count(spark):
    def measure_result_size(num_cities: int) -> int:
        weeks_df = spark.range(0, 20_000, 1, 2).selectExpr(
            "int(id % 4 = 0) as label",
            "2021 as year",
            "int(id div 1000 + 1) as week",
            f"id % {num_cities} as city_id",
            "pmod(xxhash64(id), 200) as completed_deliveries",
        )
        features_df = with_peer_decile(materialize(weeks_df))
        with stage_counts(spark, "resultSize") as result_sizes:
            counts = rows(count_classes(features_df))
        assert counts == [(5000, 15_000)]
        return sum(result_sizes)

    assert measure_result_size(1000) < 1.25 * measure_result_size(1)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_unique_lookup_join_matches_null_safe_join_with_null_and_duplicate_keys(
    spark, at_both_scales, how
):
    left = spark.range(120).selectExpr(
        "nullif(id % 5, 1) as a", "string(nullif(id % 3, 1)) as b", "id"
    )
    lookup = spark.range(12).selectExpr(
        "nullif(id % 4, 1) as a", "string(nullif(id % 3, 1)) as b", "array(id) as cuts"
    )
    assert rows(join_lookup(left, lookup, ["a", "b"], how, unique=True)) == rows(
        join_null_safe(left, lookup, ["a", "b"], how)
    )
