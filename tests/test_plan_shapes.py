"""Test the physical plan properties that determine how queries scale."""

import re
from itertools import pairwise

import pytest

from ebbline.plans import backtests, exploration, panels, quality, survival
from tests.support import executed_plans


@pytest.fixture
def plan_of(spark, medium_tables, as_on_a_cluster, capsys):
    def explain(query) -> str:
        query(spark, medium_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan: str) -> list[str]:
    return [
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan)
    ]


@pytest.mark.parametrize(
    "query",
    [
        panels.weekly_variation,
        panels.rolling_mean_deliveries,
        exploration.rider_lifetimes,
    ],
)
def test_feature_pipeline_shuffles_activity_and_lookup_once_each(plan_of, query):
    assert extract_shuffle_keys(plan_of(query)) == ["rider_id", "rider_id"]


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert (
        "ReadSchema: struct<year:int,week:int,completed_deliveries:bigint>"
        in plan_of(quality.weekly_mean_deliveries)
    )
    pushed_filters = re.search("PushedFilters: .*", plan_of(backtests.baseline_hazard))[
        0
    ]
    assert (
        "EqualTo(split,train)" in pushed_filters
        and "LessThan(risk,Infinity)" in pushed_filters
    )


@pytest.mark.parametrize(
    "query",
    [
        backtests.roc_curve,
        backtests.concordance_index,
        backtests.dynamic_auc,
        panels.peer_deciles,
        survival.apply_hazard_models,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition_shuffle(plan_of, query):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython|SinglePartition",
        plan_of(query),
    )


@pytest.mark.parametrize(
    "query",
    [
        backtests.roc_curve,
        backtests.dynamic_auc,
        panels.feature_panel,
        survival.hazard_model_backtest,
    ],
)
def test_intermediate_plans_aggregate_before_single_partition_shuffle(
    spark, small_tables, as_on_a_cluster, query
):
    with executed_plans(spark) as plans:
        query(spark, small_tables).write.format("noop").mode("append").save()
    assert len(plans) > 1
    for plan in plans:
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
        # A formatted plan lists each operator immediately after its child.
        for child, operator in pairwise(re.split(r"\n\n(?=\(\d+\) )", plan)):
            assert "Arguments: SinglePartition" not in operator or re.search(
                r"partial_|Keys \[1]: \[_block", child
            )


def test_concordance_shuffles_input_once_without_intermediate_writes(
    spark, small_tables
):
    with executed_plans(spark) as plans:
        concordance_df = backtests.concordance_index(spark, small_tables)
    arrow_subplan = (
        concordance_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("+- MapInArrow")[1]
    )
    assert not plans and arrow_subplan.count("Exchange") == 1
