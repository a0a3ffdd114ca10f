"""Deduplication and upsert detection for rider-week records received more than once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.calendar import period_number
from ebbline.schemas import CATEGORIES, MEASURES, PERIOD

# The latest export takes precedence. Other columns break ties, extras last, so results are independent of arrival order.
PRECEDENCE = ("exported_at", *MEASURES, "batch_number", "city_id", "country_code")
VALUE_COLUMNS = (*CATEGORIES, *MEASURES, "exported_at")


def _version_struct(extras: Sequence[str] = ()) -> Column:
    return F.struct(*PRECEDENCE, *extras)


def latest_versions(
    rider_weeks: DataFrame, entity: str = "rider_id", extras: Sequence[str] = ()
) -> DataFrame:
    """Return the full latest record per rider and week. Partial aggregation collapses duplicates before the shuffle."""
    latest_df = rider_weeks.groupBy(entity, *PERIOD).agg(
        F.max(_version_struct(extras)).alias("winner")
    )
    return latest_df.select(
        entity, *PERIOD, *[f"winner.{name}" for name in (*VALUE_COLUMNS, *extras)]
    )


def latest_versions_by_rider(
    rider_weeks: DataFrame, extras: Sequence[str] = ()
) -> DataFrame:
    """Like `latest_versions`, but partitioned by rider and sorted by week. Assumes no heavily skewed riders."""
    precedence_window = Window.partitionBy("rider_id").orderBy(
        *PERIOD, *map(F.desc, (*PRECEDENCE, *extras))
    )
    lagged_df = rider_weeks.withColumn(
        "_previous", F.lag(period_number(), 1, -1).over(precedence_window)
    )
    return lagged_df.where(F.col("_previous") != period_number()).drop("_previous")


def find_upserts(
    incoming_df: DataFrame, existing_df: DataFrame, entity: str = "rider_id"
) -> DataFrame:
    """Return incoming rows that are new or supersede an existing row, with `action` set to 'inserted' or 'updated'.

    For updates, `replaced` holds the previous values. Both inputs must have one row per rider and week.
    """
    join_keys = [entity, *PERIOD]
    is_matched = F.col("replaced").isNotNull()
    return (
        incoming_df.join(
            existing_df.select(*join_keys, _version_struct().alias("replaced")),
            join_keys,
            "left",
        )
        .where(~is_matched | (_version_struct() > F.col("replaced")))
        .select(
            *join_keys,
            *VALUE_COLUMNS,
            F.when(is_matched, "updated").otherwise("inserted").alias("action"),
            "replaced",
        )
    )
