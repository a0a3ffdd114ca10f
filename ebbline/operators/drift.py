"""Exact feature drift metrics between a reference (old) and a current (new) dataset, in one pass over each.

Both are aggregated to counts per feature and value. Running totals of these counts give each value's bin, its CDF
difference and whether it is outside the reference range, so bin edges never need to be joined to the input rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.numeric import round_half_up
from ebbline.operators.joins import union_by_name
from ebbline.operators.ranking import with_running_totals
from ebbline.session import run_concurrently, create_local_df

BINS = 10
# Numeric values are rounded to this many decimals before counting.
DECIMALS = 6
# Lower bound on a bin's share of rows, which keeps the PSI finite.
MIN_SHARE = 0.0001


def feature_drift(
    old_df: DataFrame,
    new_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Compute `old_rows`, `new_rows` and three drift metrics per `feature`. Metrics are null if either input is empty.

    - `psi`: the population stability index, over reference deciles (numeric) or levels (categorical).
    - `ks`: the Kolmogorov-Smirnov statistic (maximum difference between the CDFs), for numeric features only.
    - `unseen_rows`: the number of new rows outside the reference range or levels.

    Both inputs should be cheap to rescan. Null is treated as its own level, or as the lowest numeric value.
    """
    spark = old_df.sparkSession
    old_rows, new_rows = run_concurrently(spark, [old_df.count, new_df.count])
    row_counts = [
        (feature, old_rows, new_rows) for feature in (*numeric_cols, *categorical_cols)
    ]
    report_df = create_local_df(
        spark, row_counts, "feature string, old_rows bigint, new_rows bigint"
    )
    if not (old_rows and new_rows and row_counts):
        return report_df.selectExpr(
            "*",
            "double(null) as psi",
            "double(null) as ks",
            "bigint(null) as unseen_rows",
        )

    bin_dfs = []
    if numeric_cols:
        bin_dfs.append(
            _compute_deciles(
                _count_feature_values(
                    old_df,
                    new_df,
                    numeric_cols,
                    "double",
                    round_half_up("value", DECIMALS),
                )
            )
        )
    if categorical_cols:
        levels_df = _count_feature_values(
            old_df, new_df, categorical_cols, "string", F.col("value")
        )
        bin_dfs.append(
            levels_df.selectExpr(
                "feature",
                "old",
                "new",
                "double(null) as gap",
                "if(old = 0, new, 0) as unseen",
            )
        )
    p, q = (
        F.greatest(F.col(name) / total, F.lit(MIN_SHARE))
        for name, total in (("old", old_rows), ("new", new_rows))
    )
    psi = F.sum((q - p) * F.log(q / p)).alias("psi")
    metrics = psi, F.max("gap").alias("ks"), F.sum("unseen").alias("unseen_rows")
    return report_df.join(
        union_by_name(*bin_dfs).groupBy("feature").agg(*metrics), "feature"
    )


def _count_feature_values(
    old_df: DataFrame,
    new_df: DataFrame,
    feature_cols: Sequence[str],
    data_type: str,
    value_expr: Column,
) -> DataFrame:
    """Count `old` and `new` rows per `feature` and `value`, after casting to `data_type` and applying `value_expr`.

    The expression is applied after unpivoting. Repeating it per feature generates code too large for the JVM to compile.
    """
    values = F.posexplode(
        F.array(*[F.col(name).cast(data_type) for name in feature_cols])
    ).alias("index", "value")
    combined_df = old_df.select(values, F.lit(True).alias("is_old")).union(
        new_df.select(values, F.lit(False))
    )
    count_exprs = F.expr("count_if(is_old) as old"), F.expr(
        "count_if(not is_old) as new"
    )
    counts_df = (
        combined_df.withColumn("value", value_expr)
        .groupBy("index", "value")
        .agg(*count_exprs)
    )
    return counts_df.select(
        F.lit(list(feature_cols))[F.col("index")].alias("feature"),
        "value",
        "old",
        "new",
    )


def _compute_deciles(counts_df: DataFrame) -> DataFrame:
    """Aggregate value counts by reference decile.

    Bin edge k is the old value at rank ceil(k n / BINS). A value is above that edge if it exceeds that many old rows.
    """
    cumulative_df = with_running_totals(
        counts_df, ["feature"], ["value"], ["old", "new"]
    )
    bin_index = F.expr(
        f"least((running_old - old) * {BINS} div total_old, {BINS - 1}) as bin"
    )
    return cumulative_df.groupBy("feature", bin_index).agg(
        F.sum("old").alias("old"),
        F.sum("new").alias("new"),
        F.expr("max(abs(running_old / total_old - running_new / total_new)) as gap"),
        F.expr(
            "sum(if(running_old = 0 or running_old - old = total_old, new, 0)) as unseen"
        ),
    )
