"""Survival table with one row per rider: observed duration, churn event and early-tenure covariates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.numeric import round_half_up, sum_of_squares
from ebbline.operators.quantiles import with_quantile_bucket
from ebbline.schemas import COVARIATES, MEASURES
from ebbline.settings import SurvivalSettings


def aggregate_outcomes_and_covariates(
    panel: DataFrame, entity: str, settings: SurvivalSettings, *extra_aggs: Column
) -> DataFrame:
    """Compute each entity's `duration`, `event`, covariates and any `extra_aggs` in a single aggregation.

    The duration is the highest tenure reached, not the time to the first churn.
    """
    agg_funcs = {
        name: "avg" if name in settings.averaged else "sum"
        for name in COVARIATES
        if name in MEASURES
    }
    early_tenure_aggs = [
        F.expr(
            f"{agg_func}(if(tenure <= {settings.early_tenure:d}, {name}, null)) as {name}"
        )
        for name, agg_func in agg_funcs.items()
    ]
    effort = sum_of_squares("completed_deliveries", "working_hours")
    return (
        panel.groupBy(entity)
        .agg(
            F.max("tenure").alias("duration"),
            (F.max("label") == 1).alias("event"),
            *early_tenure_aggs,
            *extra_aggs,
        )
        .withColumns(
            {
                "sqr_orders_working_hours": effort,
                "log_sqr_orders_working_hours": F.ln(effort),
            }
        )
    )


def trim_longest_durations(survival_df: DataFrame, weeks: int) -> DataFrame:
    """Drop riders within `weeks` of the maximum duration, as most were already active before the data begins."""
    max_duration = survival_df.agg(F.max("duration")).first()[0]
    return survival_df.where(F.col("duration") < F.lit(max_duration) - weeks)


def with_effort_segment(survival_df: DataFrame) -> DataFrame:
    """Add early-tenure `effort` and its quartile `segment`: 25, 50, 75 or 100, with inclusive upper bounds."""
    effort_df = survival_df.withColumn(
        "effort", round_half_up("sqr_orders_working_hours", 6)
    )
    return with_quantile_bucket(effort_df, "effort", 4, "segment").withColumn(
        "segment", F.col("segment") * 25
    )
