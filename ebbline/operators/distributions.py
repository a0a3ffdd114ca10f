"""Aggregations for box plots, histograms, density curves and scatter plots.

The first three are computed from `value_counts`, so the input rows are scanned only once.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.operators.joins import join_lookup, join_null_safe
from ebbline.operators.quantiles import quantiles_from_counts, value_counts
from ebbline.storage.scratch import materialize

WHISKER_IQR_MULTIPLIER = 1.5
# The density grid extends this many bandwidths beyond the data.
GRID_MARGIN = 3
# Beyond this many bandwidths a Gaussian kernel is exactly 0 in double precision.
KERNEL_CUTOFF = 39


def compute_box_stats(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Compute each group's exact quartiles, whiskers (the extreme values within the fences) and outlier count."""
    counts_df = materialize(value_counts(df, value_col, by))
    quartiles_df = materialize(
        quantiles_from_counts(
            counts_df, value_col, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by
        )
    )
    fence_offset = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    within_fences = F.col(value_col).between(
        F.round(F.col("q1") - fence_offset, 6), F.round(F.col("q3") + fence_offset, 6)
    )
    return (
        join_lookup(counts_df, quartiles_df, by)
        .withColumn("inside", within_fences)
        .groupBy(*by, F.col("n_values").alias("n_rows"), "q1", "median", "q3")
        .agg(
            F.least(
                F.min(F.when(F.col("inside"), F.col(value_col))), F.col("q1")
            ).alias("whisker_low"),
            F.greatest(
                F.max(F.when(F.col("inside"), F.col(value_col))), F.col("q3")
            ).alias("whisker_high"),
            F.expr("sum(if(inside, 0, rows)) as outliers"),
        )
    )


def compute_histogram(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    num_bins: int,
    median_col: str | None = None,
) -> DataFrame:
    """Compute counts and densities for equal-width bins over each group's range, including empty bins.

    The last bin includes its upper edge, and a zero-width range is padded by 0.5 on each side. If `median_col`
    is given, a column of that name holds the group's median.
    """
    counts_df = materialize(value_counts(df, value_col, by))
    margin = F.when(F.min(value_col) == F.max(value_col), 0.5).otherwise(0.0)
    ranges_df = materialize(
        counts_df.groupBy(*by).agg(
            (F.min(value_col) - margin).alias("low"),
            (F.max(value_col) - F.min(value_col) + 2 * margin).alias("span"),
            F.sum("rows").alias("group_rows"),
        )
    )
    # Multiply before dividing to keep the bin index exact for integer values.
    bin_index = F.floor((F.col(value_col) - F.col("low")) * num_bins / F.col("span"))
    bin_counts_df = (
        join_lookup(counts_df, ranges_df, by)
        .groupBy(*by, F.least(bin_index, F.lit(num_bins - 1)).cast("int").alias("bin"))
        .agg(F.sum("rows").alias("n_rows"))
    )
    all_bins_df = ranges_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1)))
    )
    histogram_df = join_null_safe(
        all_bins_df, bin_counts_df, [*by, "bin"], "left"
    ).selectExpr(
        *by,
        "bin",
        f"low + span * bin / {num_bins} as bin_low",
        f"low + span * (bin + 1) / {num_bins} as bin_high",
        "coalesce(n_rows, 0) as n_rows",
        f"low + span * (bin + 0.5D) / {num_bins} as center",
        f"coalesce(n_rows, 0) / (group_rows * span / {num_bins}) as density",
    )
    if median_col is None:
        return histogram_df
    return join_null_safe(
        histogram_df,
        quantiles_from_counts(counts_df, value_col, {median_col: 0.5}, by).drop(
            "n_values"
        ),
        by,
    )


def mirror_histogram(histogram_df: DataFrame, should_flip: Column) -> DataFrame:
    """Add `plot_center` and `plot_density` to `compute_histogram` output, negating both where `should_flip` is true."""
    plot_cols = {
        f"plot_{name}": F.when(should_flip, 0 - F.col(name)).otherwise(F.col(name))
        for name in ("center", "density")
    }
    return histogram_df.withColumns(plot_cols)


def estimate_kernel_density(
    df: DataFrame, value_col: str, by: Sequence[str], num_points: int = 200
) -> DataFrame:
    """Estimate each group's Gaussian kernel density on an evenly spaced grid, using Scott's rule for the bandwidth.

    Every value contributes to every grid point where its kernel is nonzero. The bandwidth shrinks as the row count
    grows, so each value affects fewer points at scale. Groups with only one distinct value are omitted.
    """
    counts_df = materialize(value_counts(df, value_col, by))
    bandwidth = F.stddev_samp(value_col) * F.pow(F.count(value_col), -0.2)
    grids_df = materialize(
        df.groupBy(*by)
        .agg(
            F.count(value_col).alias("n"),
            bandwidth.alias("bandwidth"),
            F.min(value_col).alias("low"),
            F.max(value_col).alias("high"),
        )
        .where("low < high and bandwidth > 0")
        .selectExpr(
            *by,
            "n",
            "bandwidth",
            f"low - {GRID_MARGIN} * bandwidth as start",
            f"(high - low + {2 * GRID_MARGIN} * bandwidth) / {num_points - 1} as step",
            f"{KERNEL_CUTOFF} * bandwidth as reach",
        )
    )
    x = F.col("start") + F.col("point") * F.col("step")
    offset = F.col(value_col) - F.col("start")
    nearby_points = F.sequence(
        F.greatest(F.floor((offset - F.col("reach")) / F.col("step")), F.lit(0)).cast(
            "int"
        ),
        F.least(
            F.ceil((offset + F.col("reach")) / F.col("step")), F.lit(num_points - 1)
        ).cast("int"),
    )
    distance = (x - F.col(value_col)) / F.col("bandwidth")
    kernel_sums_df = (
        join_lookup(counts_df, grids_df, by)
        .withColumn("point", F.explode(nearby_points))
        .groupBy(*by, "point")
        .agg(F.sum(F.col("rows") * F.exp(-0.5 * distance * distance)).alias("mass"))
    )
    all_points_df = grids_df.withColumn(
        "point", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
    )
    density = F.coalesce("mass", F.lit(0)) / (
        F.col("n") * F.col("bandwidth") * math.sqrt(2 * math.pi)
    )
    return join_null_safe(all_points_df, kernel_sums_df, [*by, "point"], "left").select(
        *by, "point", x.alias("x"), density.alias("density"), "bandwidth"
    )


def compute_scatter_grid(
    df: DataFrame,
    column_pairs: Mapping[str, tuple[str, str]],
    by: Sequence[str],
    cell_size: float = 1.0,
) -> DataFrame:
    """Count rows per square grid cell for each named (x, y) column pair. Empty cells are omitted."""
    cell_exprs = [
        f"struct('{name}' as pair, floor(`{x}` / {cell_size}D) as x_cell, floor(`{y}` / {cell_size}D) as y_cell)"
        for name, (x, y) in column_pairs.items()
    ]
    return (
        df.selectExpr(*by, f"inline(array({', '.join(cell_exprs)}))")
        .groupBy("pair", *by, "x_cell", "y_cell")
        .agg(F.count("*").alias("n_rows"))
    )
