"""Churn counts, proportions and odds, aggregated by week, by rider or by arbitrary columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.calendar import period_number
from ebbline.schemas import PERIOD


def _class_count_exprs() -> list[Column]:
    return [
        F.expr("count_if(label = 1) as churn_rows"),
        F.expr("count_if(label = 0) as no_churn_rows"),
    ]


def count_classes(labelled_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count `churn_rows` and `no_churn_rows` per group."""
    return labelled_df.groupBy(*by).agg(*_class_count_exprs())


def with_class_shares(counts_df: DataFrame) -> DataFrame:
    """Add each class's share of the rows to the output of `count_classes`."""
    total_rows = F.col("churn_rows") + F.col("no_churn_rows")
    return counts_df.withColumns(
        {
            f"{name}_share": F.try_divide(f"{name}_rows", total_rows)
            for name in ("churn", "no_churn")
        }
    )


def with_churn_odds(counts_df: DataFrame, undefined: float | None = None) -> DataFrame:
    """Add `churn_odds` to `count_classes` output: churn / non-churn rows, or `undefined` if all rows are churn."""
    return counts_df.withColumn(
        "churn_odds",
        F.coalesce(F.try_divide("churn_rows", "no_churn_rows"), F.lit(undefined)),
    )


def compute_odds_by_period(
    labelled_df: DataFrame, period_cols: Sequence[str] = PERIOD
) -> DataFrame:
    """Compute the churn odds for each period that contains both classes."""
    return with_churn_odds(
        count_classes(labelled_df, period_cols).where(
            "churn_rows > 0 and no_churn_rows > 0"
        )
    )


def compute_odds_by_tenure(panel_df: DataFrame, limit: int = 130) -> DataFrame:
    """Compute the churn share and odds for each of the `limit` smallest tenures."""
    counts_df = count_classes(panel_df, ["tenure"]).orderBy("tenure").limit(limit)
    return with_churn_odds(with_class_shares(counts_df)).drop("no_churn_share")


def compute_shares_by_section(
    labelled_df: DataFrame, sections: Mapping[str, Column]
) -> DataFrame:
    """Compute class counts and shares for several breakdowns in one pass, with one row per `section` and `level`."""
    levels = [
        F.struct(F.lit(name).alias("section"), level.alias("level"))
        for name, level in sections.items()
    ]
    return with_class_shares(
        count_classes(
            labelled_df.select(F.inline(F.array(*levels)), "label"),
            ["section", "level"],
        )
    )


def compute_entity_odds(labelled_df: DataFrame, entity: str) -> DataFrame:
    """Compute class counts and churn odds per entity. The odds default to 1 if all its rows are churn."""
    return with_churn_odds(count_classes(labelled_df, [entity]), undefined=1.0)


def with_entity_odds(labelled_df: DataFrame, entity: str, output_col: str) -> DataFrame:
    """Add the odds defined by `compute_entity_odds` to each row. Input already partitioned by entity is not shuffled."""
    entity_window = Window.partitionBy(entity)
    count_exprs = {
        "churn_rows": F.expr("count_if(label = 1)"),
        "no_churn_rows": F.expr("count_if(label = 0)"),
    }
    counts_df = labelled_df.withColumns(
        {name: expr.over(entity_window) for name, expr in count_exprs.items()}
    )
    return with_churn_odds(counts_df, undefined=1.0).select(
        *labelled_df.columns, F.col("churn_odds").alias(output_col)
    )


def summarize_lifetimes(panel_df: DataFrame, entity: str) -> DataFrame:
    """Summarize each entity's first and last week, maximum tenure, class counts, reactivations and churn odds."""
    ends_in_churn = F.max_by("label", period_number())
    summary_df = panel_df.groupBy(entity).agg(
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
        F.max("tenure").alias("max_tenure"),
        *_class_count_exprs(),
        (F.sum("label") - ends_in_churn).alias("comebacks"),
        (F.max("label") == 1).alias("ever_churned"),
    )
    return with_churn_odds(summary_df, undefined=1.0)
