"""Exact binary classification metrics for rows with a `score` and a 0/1 `label`.

Rows with any other label or without a finite score are ignored. Rows are aggregated by score before
ranking, so ties reduce the cost.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.numeric import (
    WIDE_INTEGER,
    fill_non_finite,
    is_finite,
    logarithmic_bin,
)
from ebbline.operators.joins import join_lookup, join_null_safe
from ebbline.operators.ranking import with_running_totals
from ebbline.storage.scratch import materialize

# The (label, predicted) pair for each confusion matrix cell.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

_CLASSES = ["positives", "negatives"]


def filter_evaluable_rows(scored_df: DataFrame) -> DataFrame:
    """Keep rows with a 0/1 label and a finite score."""
    return scored_df.where(F.col("label").isin(0, 1) & is_finite("score"))


def _class_count_exprs() -> list[Column]:
    return [
        F.expr("count_if(label = 1) as positives"),
        F.expr("count_if(label = 0) as negatives"),
    ]


def rank_scores(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rank each group's distinct scores in descending order, with per-class counts, running totals and totals."""
    counts = (
        filter_evaluable_rows(scored_df)
        .groupBy(*by, "score")
        .agg(*_class_count_exprs())
    )
    return with_running_totals(counts, by, [F.desc("score")], _CLASSES)


def roc_curve(ranked_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one ROC point per distinct score in `rank_scores` output, predicting positive at or above it."""
    return ranked_df.selectExpr(
        *by,
        "score as threshold",
        "running_positives as tp",
        "running_negatives as fp",
        "try_divide(running_positives, total_positives) as tpr",
        "try_divide(running_negatives, total_negatives) as fpr",
    )


def _auc_exprs() -> list[Column]:
    u_statistic = "sum(negatives * (running_positives - positives / 2))"
    return [
        *[F.sum(name).alias(name) for name in _CLASSES],
        F.expr(
            f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives)) as auc"
        ),
    ]


def roc_auc(ranked_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's ROC AUC from `rank_scores` output. Tied positive-negative pairs count as 0.5."""
    return ranked_df.groupBy(*by).agg(*_auc_exprs())


def compute_calibration_and_auc(ranked_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's row count, churn rate, mean score and AUC from `rank_scores` output."""
    score_sum = F.expr("sum(score * (positives + negatives)) as score_sum")
    return (
        ranked_df.groupBy(*by)
        .agg(*_auc_exprs(), score_sum)
        .withColumn("n_rows", F.col("positives") + F.col("negatives"))
        .selectExpr(
            *by,
            "n_rows",
            "positives / n_rows as churn_share",
            "score_sum / n_rows as mean_score",
            "auc",
        )
    )


def with_auc_gain(auc_df: DataFrame, baseline: str, by: Sequence[str]) -> DataFrame:
    """Add `auc_gain`: each row's AUC minus that of the `baseline` model in the same group."""
    baseline_df = auc_df.where(F.col("model") == baseline).select(
        *by, F.col("auc").alias("_baseline")
    )
    joined_df = join_null_safe(auc_df, baseline_df, by, "left")
    return joined_df.withColumn("auc_gain", F.col("auc") - F.col("_baseline")).drop(
        "_baseline"
    )


def find_youden_threshold(ranked_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find the score in `rank_scores` output that maximizes Youden's J (tpr - fpr), taking the highest on ties.

    Rates are compared using exact integer arithmetic. Groups missing either class are omitted.
    """
    scaled_youden = (
        f"cast(running_positives as {WIDE_INTEGER}) * total_negatives"
        f" - cast(running_negatives as {WIDE_INTEGER}) * total_positives"
    )
    rates = "running_positives / total_positives as tpr, running_negatives / total_negatives as fpr"
    return (
        # The optimal threshold is always the score of a positive row.
        ranked_df.where("positives > 0 and total_negatives > 0")
        .groupBy(*by)
        .agg(F.expr(f"max(struct({scaled_youden}, score, {rates})) as best"))
        .where("best is not null")
        .selectExpr(
            *by,
            "best.score as threshold",
            "best.tpr",
            "best.fpr",
            "best.tpr - best.fpr as youden",
        )
    )


def with_prediction(
    scored_df: DataFrame, threshold: Column, inclusive: bool = False
) -> DataFrame:
    """Add the 0/1 class `predicted`. Non-finite scores become null and get a null prediction.

    A score equal to the threshold is class 0, unless `inclusive`, which matches how thresholds are chosen.
    """
    score = F.col("score")
    is_positive = score >= threshold if inclusive else score > threshold
    return scored_df.withColumn("score", fill_non_finite("score")).withColumn(
        "predicted", is_positive.cast("int")
    )


def apply_thresholds(
    scored_df: DataFrame,
    thresholds: DataFrame,
    by: Sequence[str],
    inclusive: bool = False,
) -> DataFrame:
    """Left join each group's `threshold` and add the resulting `predicted` class."""
    joined_df = join_lookup(
        scored_df, materialize(thresholds.select(*by, "threshold")), by, "left"
    )
    return with_prediction(joined_df, F.col("threshold"), inclusive)


def confusion_cell(name: str) -> Column:
    """Build the aggregate expression for `tn`, `fp`, `fn` or `tp` from `label` and `predicted`."""
    label, predicted = CONFUSION_CELLS[name]
    return F.expr(f"count_if(label = {label} and predicted = {predicted}) as {name}")


def confusion_matrix(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's confusion matrix, row count, accuracy and churn rate."""
    return (
        predictions.where("label in (0, 1) and predicted is not null")
        .groupBy(*by)
        .agg(*map(confusion_cell, CONFUSION_CELLS), F.count("*").alias("n_rows"))
        .selectExpr(
            "*",
            "try_divide(tn + tp, n_rows) as accuracy",
            "try_divide(fn + tp, n_rows) as churn_share",
        )
    )


def approx_roc_auc(
    scored_df: DataFrame, by: Sequence[str], tolerance: float = 0.002
) -> DataFrame:
    """Approximate `roc_auc` to within `tolerance`, usually in one pass that shuffles only a histogram.

    Error comes only from pairs that share a bin with multiple distinct scores, at most 0.5 per pair.
    Groups whose error bound exceeds the tolerance fall back to the exact computation.
    """
    bins = (
        filter_evaluable_rows(scored_df)
        .groupBy(*by, logarithmic_bin("score", 256).alias("bin"))
        .agg(*_class_count_exprs(), F.expr("min(score) < max(score) as mixed"))
    )
    # The number of bins per group is bounded by the range of a double, regardless of row count.
    running_positives = F.sum("positives").over(
        Window.partitionBy(*by).orderBy(F.desc("bin"))
    )
    error_bound = "sum(if(mixed, positives / 2 * negatives, 0))"
    within_tolerance = F.expr(
        f"coalesce({error_bound} <= double({tolerance}) * sum(positives) * sum(negatives), true) as close"
    )
    estimates = materialize(
        bins.withColumn("running_positives", running_positives)
        .groupBy(*by)
        .agg(*_auc_exprs(), within_tolerance)
    )
    accepted_estimates = estimates.where("close").drop("close")
    fallback_groups = estimates.where("not close").select(*by, "close")
    if fallback_groups.isEmpty():
        return accepted_estimates
    return accepted_estimates.unionByName(
        roc_auc(rank_scores(join_lookup(scored_df, fallback_groups, by), by), by)
    )
