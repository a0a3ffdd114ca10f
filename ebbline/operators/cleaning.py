"""Clean and deduplicate raw weekly exports into one dated row per rider and active week."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.calendar import period_number, start_of_week, week_start
from ebbline.operators.extras import get_extra_features, with_extra_features
from ebbline.operators.loading import (
    count_lookup_copies,
    nullify_non_finite,
    filter_listed_riders,
)
from ebbline.operators.versions import latest_versions, latest_versions_by_rider
from ebbline.schemas import CATEGORIES, MEASURES, PERIOD
from ebbline.session import get_core_count, get_shuffle_partitions
from ebbline.settings import PanelRules

# Skew threshold. A rider's history only approaches this size if it contains duplicate weeks.
MAX_ROWS_PER_RIDER = 2000
# Approximate limit on rows sorted per task. At about 150 MB, the sort does not spill to disk.
MAX_SORTED_ROWS = 1_000_000


def is_full_week(rules: PanelRules) -> Column:
    """Return a predicate that excludes week 0 and other partial weeks at year boundaries."""
    exclusions = "".join(
        f" and not (year = {year:d} and week = {week:d})"
        for year, week in rules.stub_weeks
    )
    return F.expr(f"week >= 1 and week <= 53{exclusions}")


def is_active() -> Column:
    return F.expr("completed_deliveries > 0")


def has_tier() -> Column:
    return F.isnotnull("batch_number")


def is_warm_up(rules: PanelRules) -> Column:
    year, week = rules.warm_up_end
    return F.expr(f"year = {year:d} and week < {week:d}")


@dataclass(frozen=True)
class FeedOutline:
    """Raw feed statistics needed before cleaning, computed in one pass over five columns."""

    # The `period_number` of the last week with a rider in the lookup table. That week is still incomplete.
    latest_period: int | None
    # The latest week start after cleaning, if it can be determined without deduplicating.
    evident_horizon: date | None
    # Whether the feed is skewed, meaning some rider has too many rows for one task.
    crowded: bool
    # The number of rows with a rider ID and a full week.
    rows: int

    @classmethod
    def measure(
        cls, weeks: DataFrame, lookup: DataFrame, rules: PanelRules
    ) -> "FeedOutline":
        # Encode each row as twice its period, plus 1 if cleaning would drop it. A rider's maximum is even only if
        # their last week passes the filters regardless of which version deduplication keeps.
        period_code = period_number() * 2 + F.when(
            is_active() & has_tier(), 0
        ).otherwise(1)
        stats_by_code = (
            weeks.where(is_full_week(rules))
            .where("rider_id is not null")
            .withColumn("mark", period_code)
            .groupBy("rider_id")
            .agg(F.expr("max(mark) as mark"), F.expr("count(*) as rows"))
            .join(count_lookup_copies(lookup), "rider_id", "left")
            .groupBy(F.expr("if(copies is null, 0, mark)"))
            .agg(F.max("rows"), F.sum("rows"))
            .collect()
        )
        max_rows_by_code = {code: max_rows for code, max_rows, _ in stats_by_code}
        total_rows = sum(total for *_, total in stats_by_code)
        latest_period = max(max_rows_by_code, default=0) // 2
        horizon = (
            start_of_week(*divmod(latest_period - 1, 100))
            if 2 * (latest_period - 1) in max_rows_by_code
            else None
        )
        return cls(
            latest_period or None,
            horizon,
            max(max_rows_by_code.values(), default=0) > MAX_ROWS_PER_RIDER,
            total_rows,
        )

    def latest_versions(
        self, weeks: DataFrame, extras: Sequence[str] = ()
    ) -> DataFrame:
        """Return the latest row per rider and week, using partitions small enough to sort in memory."""
        reduced_df = latest_versions(weeks, extras=extras) if self.crowded else weeks
        # Apply the window even to pre-aggregated rows. Otherwise a downstream join may replace their shuffle with its own.
        return latest_versions_by_rider(self._in_bounded_tasks(reduced_df), extras)

    def _in_bounded_tasks(self, weeks: DataFrame) -> DataFrame:
        """Repartition large feeds, since Spark coalesces a window's small shuffle partitions but never splits large ones."""
        num_partitions = math.ceil(self.rows / MAX_SORTED_ROWS)
        num_cores = get_core_count(weeks.sparkSession)
        if num_partitions <= get_shuffle_partitions(weeks.sparkSession):
            return weeks
        return weeks.repartition(
            num_cores * math.ceil(num_partitions / num_cores), "rider_id"
        )


def clean_active_weeks(
    versions_df: DataFrame, rules: PanelRules, entity: str = "rider_id"
) -> DataFrame:
    """Keep rows with deliveries and a tier, add `week_start`, merge tiers and fill nulls with zero."""
    week_start_col = week_start().alias("week_start")
    numeric_cols = (*MEASURES, *get_extra_features(versions_df))
    return (
        versions_df.where(is_active() & has_tier())
        .select(entity, *PERIOD, week_start_col, *CATEGORIES, *numeric_cols)
        .replace(dict(rules.merged_tiers), subset="batch_number")
        .fillna({"country_code": "0", **dict.fromkeys(["city_id", *numeric_cols], 0)})
    )


def clean_activity(
    weeks: DataFrame,
    lookup: DataFrame,
    rules: PanelRules = PanelRules(),
    feed_stats: FeedOutline | None = None,
) -> DataFrame:
    """Return the latest version of each active, complete week for every rider in the lookup table.

    The rows are shuffled once, by rider. The lookup join, deduplication, and the downstream labels and
    history features all reuse that partitioning. If duplicates skew the feed, an aggregation removes
    them first, leaving each rider with at most one row per calendar week.
    """
    feed_stats = feed_stats or FeedOutline.measure(weeks, lookup, rules)
    is_complete = is_full_week(rules) & (
        period_number() < F.lit(feed_stats.latest_period)
    )
    complete_df = (
        with_extra_features(weeks, rules.extra_columns)
        .where(is_complete)
        .where("rider_id is not null")
    )
    deduplicated_df = feed_stats.latest_versions(
        nullify_non_finite(complete_df), get_extra_features(complete_df)
    )
    return filter_listed_riders(clean_active_weeks(deduplicated_df, rules), lookup)
