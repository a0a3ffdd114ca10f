"""Churn labels from gaps in activity, for riders or any other entity.

The input has one row per entity and active week, dated by `week_start`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.calendar import truncate_to_sunday, weeks_between
from ebbline.schemas import PERIOD


def next_active_week(entity: str, order: Sequence[str] = PERIOD) -> Column:
    """Return the start of the entity's next active week, or null on its last row."""
    return F.lead("week_start").over(Window.partitionBy(entity).orderBy(*order))


def label_churn(
    activity: DataFrame,
    entity: str,
    gap_weeks: int,
    order: Sequence[str] = PERIOD,
    horizon: date | None = None,
) -> DataFrame:
    """Add `label`: 1 if the entity's next active week is more than `gap_weeks` later, else 0.

    An entity's last row is churn if `horizon` (default: the latest week in the data) is at least `gap_weeks` later.
    Closer to the horizon the outcome is censored and the label is 0. An entity can churn multiple times.
    """
    last_week = (
        F.lit(horizon.isoformat()).cast("date")
        if horizon
        else activity.select(F.max("week_start")).scalar()
    )
    exceeds_gap = (
        F.datediff(next_active_week(entity, order), "week_start") > 7 * gap_weeks
    )
    gap_elapsed_by_horizon = F.datediff(last_week, "week_start") >= 7 * gap_weeks
    return activity.withColumn(
        "label", F.coalesce(exceeds_gap, gap_elapsed_by_horizon).cast("int")
    )


def with_churn_condition(labelled: DataFrame) -> DataFrame:
    """Add `churn_condition`: the label as a string, either `churn` or `no_churn`."""
    return labelled.withColumn(
        "churn_condition", F.when(F.col("label") == 1, "churn").otherwise("no_churn")
    )


def churn_events(labelled: DataFrame, entity: str) -> DataFrame:
    """Return the churn rows, with the entity's reactivation week, if any, and the gap in weeks."""
    gap = weeks_between("returned_on", "week_start")
    return (
        labelled.withColumn("returned_on", next_active_week(entity))
        .where("label = 1")
        .select(entity, *PERIOD, "week_start", "returned_on", gap.alias("gap_weeks"))
    )


def compute_gap_distribution(
    activity: DataFrame, entity: str, gap_weeks: int
) -> DataFrame:
    """Return one row per gap length, with its frequency, distinct rider count and the share of longer gaps."""
    gap = weeks_between(next_active_week(entity), "week_start")
    gap_counts = (
        activity.select(entity, gap.alias("gap_weeks"))
        .where("gap_weeks is not null")
        .groupBy("gap_weeks")
        .agg(F.count("*").alias("gaps"), F.count_distinct(entity).alias("riders"))
    )
    # There is one row per gap length, so the unpartitioned window is bounded by the number of calendar weeks.
    longer_gap_count = F.sum("gaps").over(Window.orderBy(F.desc("gap_weeks"))) - F.col(
        "gaps"
    )
    return gap_counts.withColumns(
        {
            "share_longer": longer_gap_count / F.sum("gaps").over(Window.partitionBy()),
            "is_churn": F.col("gap_weeks") > gap_weeks,
        }
    )


def aggregate_events_by_week(
    events: DataFrame, entity: str, time_col: str
) -> DataFrame:
    """Aggregate an event log to one row per entity and active week, excluding the incomplete latest week."""
    weekly = events.dropna(subset=[entity, time_col]).select(
        entity, truncate_to_sunday(F.to_date(time_col)).alias("week_start")
    )
    return weekly.where(
        F.col("week_start") < weekly.select(F.max("week_start")).scalar()
    ).distinct()
