"""Data quality audits of the raw activity and lookup tables: duplicate keys, dropped rows and join fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.calendar import period_number, week_start
from ebbline.operators.cleaning import (
    FeedOutline,
    has_tier,
    is_active,
    is_full_week,
    is_warm_up,
)
from ebbline.operators.loading import count_lookup_copies, nullify_non_finite
from ebbline.operators.versions import PRECEDENCE
from ebbline.schemas import CATEGORIES, MEASURES, PERIOD
from ebbline.settings import PanelRules

_KEY = ("rider_id", *PERIOD)


def find_duplicate_keys(weeks_df: DataFrame) -> DataFrame:
    """Return one row per duplicated rider-week, with counts of its distinct versions and exports."""
    non_null_df = weeks_df.where("rider_id is not null")
    duplicate_keys_df = non_null_df.groupBy(*_KEY).count().where("count > 1")
    # Collapse exact duplicates first, and run the two distinct counts only on the few duplicate keys.
    row_counts_df = (
        nullify_non_finite(non_null_df)
        .groupBy(*_KEY, *CATEGORIES, *MEASURES, "exported_at")
        .count()
    )
    return (
        row_counts_df.join(duplicate_keys_df, list(_KEY), "left_semi")
        .groupBy(*_KEY)
        .agg(
            F.sum("count").alias("n_rows"),
            F.count_distinct(F.struct(*CATEGORIES, *MEASURES)).alias("versions"),
            F.count_distinct("exported_at").alias("exports"),
            F.min("exported_at").alias("first_exported_at"),
            F.max("exported_at").alias("last_exported_at"),
        )
    )


def audit_lookup_coverage(
    weeks_df: DataFrame, lookup_df: DataFrame, rules: PanelRules = PanelRules()
) -> DataFrame:
    """For each rider in either table, report the lookup join status and days from first activity to `first_order`."""
    active_week_start = F.when(is_active() & is_full_week(rules), week_start())
    activity_stats_df = (
        weeks_df.where("rider_id is not null")
        .groupBy("rider_id")
        .agg(
            F.count("*").alias("activity_rows"),
            F.min(active_week_start).alias("first_active"),
        )
    )
    lookup_stats_df = (
        lookup_df.where("rider_id is not null")
        .groupBy("rider_id")
        .agg(
            F.count("*").alias("lookup_rows"), F.min("first_order").alias("first_order")
        )
    )
    status = (
        F.when(F.col("lookup_rows") == 0, "no_lookup")
        .when(F.col("activity_rows") == 0, "no_activity")
        .when(F.col("lookup_rows") > 1, "multiplied")
        .otherwise("matched")
    )
    return (
        activity_stats_df.join(lookup_stats_df, "rider_id", "full")
        .fillna(0, subset=["activity_rows", "lookup_rows"])
        .select(
            "rider_id",
            "activity_rows",
            "lookup_rows",
            (F.col("activity_rows") * F.col("lookup_rows")).alias("loaded_rows"),
            status.alias("status"),
            "first_order",
            "first_active",
            F.datediff("first_order", "first_active").alias("days_off"),
        )
    )


def compute_cleaning_funnel(
    weeks_df: DataFrame, lookup_df: DataFrame, rules: PanelRules = PanelRules()
) -> DataFrame:
    """Count the rows and riders remaining after each cleaning rule. All steps are counted in the same pass."""
    filters = {
        "loaded": F.lit(True),
        "stub_weeks": is_full_week(rules),
        "latest_week": period_number()
        < F.lit(FeedOutline.measure(weeks_df, lookup_df, rules).latest_period),
        "repeated_keys": F.lit(True),
        "inactive": is_active(),
        "no_batch": has_tier(),
        "warm_up": ~is_warm_up(rules),
    }
    # Before deduplication, a rider-week counts as source rows times lookup rows. From this step on, it counts once.
    dedup_step = list(filters).index("repeated_keys")
    cumulative_filter = F.lit(True)
    rider_aggs = []
    step_exprs = []
    for step, (rule, condition) in enumerate(filters.items()):
        cumulative_filter &= condition
        row_count, fan_out = (
            (F.col("sent"), "copies") if step < dedup_step else (F.lit(1), "1")
        )
        rider_aggs.append(F.sum(F.when(cumulative_filter, row_count)).alias(rule))
        step_exprs.append(
            f"struct('{rule}' as rule, coalesce(sum({rule} * {fan_out}), 0) as rows, count({rule}) as riders)"
        )
    return (
        nullify_non_finite(weeks_df)
        .groupBy(*_KEY)
        .agg(F.count("*").alias("sent"), F.max(F.struct(*PRECEDENCE)).alias("winner"))
        .select(*_KEY, "sent", "winner.*")
        .groupBy("rider_id")
        .agg(*rider_aggs)
        .join(count_lookup_copies(lookup_df), "rider_id")
        .selectExpr(f"array({', '.join(step_exprs)}) as steps")
        .select("steps", F.posexplode("steps").alias("step", "left"))
        .selectExpr(
            "step",
            "left.rule",
            "left.rows as rows_left",
            "left.riders as riders_left",
            "steps[greatest(step - 1, 0)].rows - left.rows as rows_dropped",
        )
    )
