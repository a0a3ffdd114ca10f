"""Survival forecast evaluation: calibration and the Brier score under censoring (Graf et al. 1999)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.operators import curves
from ebbline.operators.joins import join_null_safe
from ebbline.storage.scratch import materialize


def forecast_accuracy(risks: DataFrame, by: Sequence[str], weeks: range) -> DataFrame:
    """Evaluate the test riders' Cox survival curves per week, for each group with both train and test riders.

    `risks` has `split`, `duration`, `event` and `risk`. `predicted` is the mean survival of the test `riders`, and
    `observed` is their Kaplan-Meier estimate. `brier` is their mean squared error with inverse probability of
    censoring weighting (IPCW). `baseline_brier` uses the train riders' Kaplan-Meier estimate as every prediction,
    and `skill` is the model's relative error reduction against that baseline. All three are null if any known
    outcome has zero probability of being uncensored.
    """
    finite_risks = curves.filter_finite_risks(risks)
    life_table = materialize(curves.build_split_life_table(finite_risks, by))
    # Riders with the same outcome and risk share a curve.
    profile_counts = (
        finite_risks.where("split = 'test'")
        .groupBy(*by, "duration", "event", "risk")
        .count()
    )
    profiles = profile_counts.withColumn(
        "kind", F.struct("duration", "event", "risk", "count")
    )
    baseline = curves.estimate_baseline_hazard(
        finite_risks.where("split = 'train'"), by
    )
    forecasts = curves.survival_curves(profiles, baseline, by, "kind", weeks).select(
        "*", "kind.*"
    )

    # An outcome is known at churn, or at the forecast week if the rider survives it. Censored riders add no error.
    outcome = F.expr("case when duration > week then 1 when event then 0 end as stayed")
    known_at = F.expr(
        "case when duration > week then week when event then duration end as known_at"
    )
    errors = (
        forecasts.select("*", outcome, known_at)
        .groupBy(*by, "week", "stayed", "known_at")
        .agg(
            F.sum("count").alias("riders"),
            F.expr("sum(count * survival) as predicted"),
            F.expr("sum(count * (stayed - survival) * (stayed - survival)) as error"),
        )
    )

    # The curves are non-increasing, so the value at a given week is the minimum up to that week.
    curve_aggs = [
        F.expr(f"min(if(duration <= week, {name}, 1)) as {name}")
        for name in curves.SPLIT_CURVES
    ]
    weekly = (
        life_table.withColumn("week", F.explode(F.lit(list(weeks))))
        .groupBy(*by, "week")
        .agg(*curve_aggs)
    )
    censoring = life_table.selectExpr(
        *by, "duration as known_at", "uncensored as uncensored_at_churn"
    )
    weighted = join_null_safe(
        join_null_safe(errors, censoring, [*by, "known_at"], "left"),
        weekly,
        [*by, "week"],
    )
    p_uncensored = (
        "case stayed when 1 then uncensored when 0 then uncensored_at_churn end"
    )

    def build_brier_sql(error: str) -> str:
        return f"if(count_if({p_uncensored} = 0) = 0, coalesce(sum(try_divide({error}, {p_uncensored})), 0) / sum(riders), null)"

    scores = weighted.groupBy(*by, "week").agg(
        F.sum("riders").alias("riders"),
        F.expr("sum(predicted) / sum(riders) as predicted"),
        F.max("test_survival").alias("observed"),
        F.expr(build_brier_sql("error")).alias("brier"),
        F.expr(build_brier_sql("riders * pow(stayed - train_survival, 2)")).alias(
            "baseline_brier"
        ),
    )
    return scores.withColumn("skill", 1 - F.try_divide("brier", "baseline_brier"))
