"""Retention, Kaplan-Meier and Cox survival curves, from rows with a `duration` in weeks and an `event`.

Each computation first aggregates to one row per group and duration. Subsequent window partitions are
therefore bounded by the number of weeks, regardless of how many riders a group has.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ebbline.functions.calendar import duration_to_grid_index, grid_index_to_week
from ebbline.functions.numeric import Z_95, is_finite
from ebbline.operators.joins import join_lookup
from ebbline.session import get_shuffle_partitions
from ebbline.storage.scratch import materialize

SPLIT_CURVES = ("uncensored", "train_survival", "test_survival")


def filter_finite_risks(risks_df: DataFrame) -> DataFrame:
    """Keep rows whose `risk` is finite."""
    return risks_df.where(is_finite("risk"))


def window_up_to_duration(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by).orderBy("duration")


def window_from_duration(by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*by).orderBy(F.desc("duration"))


def build_life_table(
    df: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute `riders`, `events`, `at_risk` and any `extra_aggs` per group and duration."""
    counts_df = df.groupBy(*by, "duration").agg(
        F.count("*").alias("riders"), F.count_if("event").alias("events"), *extra_aggs
    )
    return counts_df.withColumn(
        "at_risk", F.sum("riders").over(window_from_duration(by))
    )


def build_split_life_table(riders_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute test set `riders` and `events` and the Kaplan-Meier `SPLIT_CURVES` per group and duration.

    `uncensored` is the probability of remaining uncensored through that duration, estimated on the training set.
    """
    counts_df = riders_df.groupBy(*by, "duration").agg(
        F.expr("count_if(split = 'train') as train_riders"),
        F.expr("count_if(split = 'train' and event) as train_events"),
        F.expr("count_if(split = 'test') as riders"),
        F.expr("count_if(split = 'test' and event) as events"),
    )
    train_at_risk, test_at_risk = (
        F.sum(name).over(window_from_duration(by))
        for name in ("train_riders", "riders")
    )
    censoring_rate = F.try_divide(
        F.col("train_riders") - F.col("train_events"),
        train_at_risk - F.col("train_events"),
    )
    churn_rates = F.try_divide("train_events", train_at_risk), F.try_divide(
        "events", test_at_risk
    )
    rates = dict(zip(SPLIT_CURVES, (censoring_rate, *churn_rates), strict=True))
    survival_exprs = {
        name: F.product(1 - F.coalesce(name, F.lit(0))).over(window_up_to_duration(by))
        for name in rates
    }
    return (
        counts_df.withColumns(rates)
        .withColumns(survival_exprs)
        .drop("train_riders", "train_events")
    )


def compute_retention_curve(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the share of each group that reaches each duration, ignoring censoring."""
    counts_df = df.groupBy(*by, "duration").agg(F.count("*").alias("riders"))
    retained = F.sum("riders").over(window_from_duration(by))
    total_riders = F.sum("riders").over(Window.partitionBy(*by))
    return counts_df.withColumns(
        {"retained": retained, "retention": retained / total_riders}
    )


def fit_kaplan_meier(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit the product-limit survival curve with a 95% log-log Greenwood confidence interval (Kaplan and Meier 1958)."""
    cumulative_window = window_up_to_duration(by)
    survival = F.product(F.expr("1 - events / at_risk")).over(cumulative_window)
    variance = F.sum(
        F.expr("try_divide(events, double(at_risk) * (at_risk - events))")
    ).over(cumulative_window)
    half_width_sql = f"{Z_95}D * sqrt(variance) / abs(ln(survival))"
    return (
        build_life_table(df, by)
        .withColumns({"survival": survival, "variance": variance})
        .selectExpr(
            *by,
            "duration",
            "at_risk",
            "events",
            "riders - events as censored",
            "survival",
            f"if(survival in (0, 1), survival, pow(survival, exp({half_width_sql}))) as lower_95",
            f"if(survival in (0, 1), survival, pow(survival, exp(-{half_width_sql}))) as upper_95",
        )
    )


def estimate_baseline_hazard(train_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate the Breslow cumulative baseline hazard (at `risk` = 0) from the training set's risk scores."""
    hazard_increment = F.expr(
        "if(events = 0, 0, coalesce(try_divide(events, risk_sum), double('inf')))"
    )
    return (
        build_life_table(
            filter_finite_risks(train_df), by, F.sum(F.exp("risk")).alias("hazards")
        )
        .select(
            *by,
            "duration",
            "at_risk",
            "events",
            F.sum("hazards").over(window_from_duration(by)).alias("risk_sum"),
        )
        .withColumn(
            "cumulative_hazard", F.sum(hazard_increment).over(window_up_to_duration(by))
        )
        .withColumn("baseline_survival", F.exp(-F.col("cumulative_hazard")))
    )


def survival_curves(
    risks_df: DataFrame,
    baseline_df: DataFrame,
    by: Sequence[str],
    key_col: str,
    weeks: range,
) -> DataFrame:
    """Predict each rider's survival probability at each of `weeks` from their group's `estimate_baseline_hazard` output.

    Each group's step function is packed into one array, so the join is per rider rather than per rider and week.
    """
    steps_df = baseline_df.groupBy(
        *by, duration_to_grid_index(F.col("duration"), weeks).alias("slot")
    ).agg(F.max("cumulative_hazard").alias("hazard"))
    cumulative_hazard_sql = (
        "coalesce(array_max(filter(steps, step -> step.slot <= index).hazard), 0)"
    )
    hazards_df = (
        steps_df.groupBy(*by)
        .agg(F.collect_list(F.struct("slot", "hazard")).alias("steps"))
        .where("size(steps) > 0")
        .selectExpr(
            *by,
            f"transform(sequence(0, {len(weeks) - 1}), index -> {cumulative_hazard_sql}) as hazards",
        )
    )
    # Each rider explodes into one row per week, so use more partitions than the input size alone requires.
    repartitioned_df = filter_finite_risks(risks_df).repartition(
        get_shuffle_partitions(risks_df.sparkSession), key_col
    )
    return (
        join_lookup(repartitioned_df, materialize(hazards_df), by)
        .select(*by, key_col, F.exp("risk").alias("relative"), "hazards")
        .select(
            *by, key_col, "relative", F.posexplode("hazards").alias("slot", "hazard")
        )
        .select(
            *by,
            key_col,
            grid_index_to_week(F.col("slot"), weeks).alias("week"),
            F.expr("exp(-nanvl(hazard * relative, hazard)) as survival"),
        )
    )


def predict_conditional_survival(
    riders_df: DataFrame, baseline_df: DataFrame, weeks_ahead: Sequence[int]
) -> DataFrame:
    """Add the `survival` probability for each of `weeks_ahead`, conditional on the rider's `tenure` and `risk`.

    `baseline_df` is a single curve from `estimate_baseline_hazard`. Survival is null beyond its longest duration.
    """
    # Build one array of the cumulative hazard before each week. Its size is bounded by the number of weeks.
    steps = sorted(baseline_df.select("duration", "cumulative_hazard").collect())
    step_lengths = np.diff([-1, *(duration for duration, _ in steps)])
    cumulative_hazards = F.lit(
        np.repeat([0.0, *(hazard for _, hazard in steps)][:-1], step_lengths)
    )
    start_hazard = F.get(cumulative_hazards, F.col("tenure"))
    end_hazard = F.get(cumulative_hazards, F.col("tenure") + F.col("weeks_ahead"))
    is_unchanged = (start_hazard == end_hazard) & F.isnotnull("risk")
    survival = F.when(is_unchanged, 1.0).otherwise(
        F.exp((start_hazard - end_hazard) * F.exp("risk"))
    )
    return riders_df.withColumn(
        "weeks_ahead", F.explode(F.lit(list(weeks_ahead)))
    ).withColumn("survival", survival)
