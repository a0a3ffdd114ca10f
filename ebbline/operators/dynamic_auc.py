"""Cumulative/dynamic AUC with inverse probability of censoring weights (Uno et al. 2007).

At each week, cases are the test set riders who have churned by then, and controls are those still active.
Cases are weighted by the inverse of their probability of being uncensored, estimated on the training set.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.calendar import duration_to_grid_index, grid_index_to_week
from ebbline.operators.concordance import rounded_risk
from ebbline.operators.curves import (
    filter_finite_risks,
    build_split_life_table,
    window_up_to_duration,
)
from ebbline.operators.joins import join_lookup, join_null_safe
from ebbline.operators.pair_blocks import (
    build_blocks_with_summary,
    is_summary,
    summarize_groups,
)
from ebbline.operators.ranking import BLOCK_COLUMN
from ebbline.storage.scratch import materialize


def compute_dynamic_auc(
    risks_df: DataFrame, by: Sequence[str], weeks: range
) -> DataFrame:
    """Compute weekly `cases`, `controls`, `auc` and `survival_drop` for each group with test set riders.

    `risks_df` must have `split`, `duration`, `event` and `risk`. The AUC is null without cases or controls, or if a
    case had zero probability of being observed. `survival_drop` is the decrease in the test set's Kaplan-Meier curve.
    """
    scored_df = filter_finite_risks(risks_df)
    durations_df = materialize(_summarize_test_durations(scored_df, by, weeks))
    slot_totals_df = durations_df.groupBy(*by, "slot").agg(
        F.sum("riders").alias("riders"),
        F.sum("events").alias("events"),
        F.expr("sum(events * case_weight) as weight"),
        F.expr("count_if(events > 0 and case_weight is null) as unobservable"),
        F.sum("survival_drop").alias("survival_drop"),
    )
    cumulative_window = Window.partitionBy(*by).orderBy("slot")
    controls = F.sum("riders").over(Window.partitionBy(*by)) - F.sum("riders").over(
        cumulative_window
    )
    auc = F.try_divide("wins", F.sum("weight").over(cumulative_window) * controls)
    return (
        join_null_safe(
            _sum_concordant_weights(scored_df, durations_df, by, weeks),
            slot_totals_df,
            [*by, "slot"],
            "left",
        )
        .fillna(
            0, subset=["riders", "events", "weight", "unobservable", "survival_drop"]
        )
        .select(
            *by,
            grid_index_to_week(F.col("slot"), weeks).alias("week"),
            F.sum("events").over(cumulative_window).alias("cases"),
            controls.alias("controls"),
            F.when(F.sum("unobservable").over(cumulative_window) == 0, auc).alias(
                "auc"
            ),
            "survival_drop",
        )
        .where(F.col("week") <= weeks[-1])
    )


def compute_mean_dynamic_auc(weekly_auc_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Average the non-null weekly AUCs from `compute_dynamic_auc`, weighted by the drop in test set survival."""
    return weekly_auc_df.groupBy(*by).agg(
        F.expr("int(count(auc)) as weeks_used"),
        F.expr(
            "try_divide(sum(auc * survival_drop), sum(if(auc is null, 0, survival_drop))) as mean_auc"
        ),
    )


def _summarize_test_durations(
    scored_df: DataFrame, by: Sequence[str], weeks: range
) -> DataFrame:
    """Compute the week slot, rider and event counts, case weight and survival drop per group and test set duration."""
    previous_survival = F.lag("test_survival", 1, 1.0).over(window_up_to_duration(by))
    return (
        build_split_life_table(scored_df, by)
        .select(
            *by,
            "duration",
            duration_to_grid_index(F.col("duration"), weeks).alias("slot"),
            "riders",
            "events",
            F.try_divide(F.lit(1), "uncensored").alias("case_weight"),
            (previous_survival - F.col("test_survival")).alias("survival_drop"),
        )
        .where("riders > 0")
    )


def _sum_concordant_weights(
    scored_df: DataFrame, durations_df: DataFrame, by: Sequence[str], weeks: range
) -> DataFrame:
    """Sum the weights of concordant case-control pairs per group and slot, including the slot after the last week."""
    weights_df = durations_df.select(*by, "duration", "slot", "case_weight")
    cells_df = (
        join_lookup(scored_df.where("split = 'test'"), weights_df, [*by, "duration"])
        .groupBy(*by, rounded_risk().alias("risk"), "slot")
        .agg(
            F.count("*").alias("riders"),
            F.expr("coalesce(sum(if(event, case_weight, 0)), 0) as weight"),
        )
    )
    slots = np.arange(len(weeks) + 1, dtype=np.int32)

    def sum_block_weights(block: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        unique_risks, rank = np.unique(block["risk"], return_inverse=True)
        # Summary cells with the same risk come from the same block, where their pairs are already counted.
        tie_penalty = 1.0 if is_summary(block) else 0.5
        cases = np.zeros(len(unique_risks))
        controls = np.bincount(rank, block["riders"])
        concordant_weights = np.zeros(len(slots))
        for slot in np.unique(block["slot"]):
            in_slot = block["slot"] == slot
            cases[rank[in_slot]] += block["weight"][in_slot]
            controls[rank[in_slot]] -= block["riders"][in_slot]
            concordant_weights[slot:] = cases @ (
                np.cumsum(controls) - tie_penalty * controls
            )
        return {"slot": slots, "wins": concordant_weights}

    blocks_df = build_blocks_with_summary(
        cells_df, by, "risk", "slot", ["riders", "weight"]
    )
    block_totals_df = summarize_groups(
        blocks_df, [*by, BLOCK_COLUMN], sum_block_weights, "slot int, wins double"
    )
    return block_totals_df.groupBy(*by, "slot").agg(F.sum("wins").alias("wins"))
