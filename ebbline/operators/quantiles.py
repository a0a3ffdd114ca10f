"""Exact quantiles and quantile buckets.

Spark's `percentile` holds all of a group's distinct values in one task. These operators count each value
first, which also removes skew from frequent values, and then rank the counts using `with_running_totals`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ebbline.functions.numeric import to_exact_fraction
from ebbline.operators.joins import join_lookup
from ebbline.operators.ranking import with_running_totals
from ebbline.storage.scratch import materialize


def value_counts(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Count the rows per group and non-null value, as `rows`."""
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("rows"))
    )


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each group's `n_values` and, per named probability p, the quantile interpolated at p * (n - 1)."""
    return quantiles_from_counts(
        value_counts(df, value_col, by), value_col, probabilities, by
    )


def quantiles_from_counts(
    counts: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `exact_quantiles` from the output of `value_counts`."""
    quantiles = quantile_aggregates(value_col, probabilities)
    return _group_with_running_totals(counts, value_col, by).agg(
        F.sum("rows").alias("n_values"), *quantiles
    )


def quantile_aggregates(
    value_col: str, probabilities: Mapping[str, float]
) -> list[Column]:
    """Build quantile aggregates for `value_counts` output that has `with_running_totals` applied to `rows`."""
    quantiles = []
    for name, probability in probabilities.items():
        lower, upper, fraction = _neighbours(value_col, probability)
        interpolated = f"{lower} + (double({upper}) - {lower}) * {fraction}"
        quantiles.append(
            F.expr(f"if({upper} = {lower}, {lower}, {interpolated}) as `{name}`")
        )
    return quantiles


def with_quantile_bucket(
    df: DataFrame,
    value_col: str,
    num_buckets: int,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a bucket number: the smallest k for which the group's quantile k / num_buckets is at least the row's value.

    Unlike `ntile`, this gives equal values the same bucket. No value lies between a quantile and its lower
    neighbour, so that neighbour is used as the bucket boundary, which avoids rounding errors.
    """
    bounds_sql = ", ".join(
        _neighbours(value_col, k / num_buckets)[0] for k in range(1, num_buckets)
    )
    bounds = _group_with_running_totals(
        value_counts(df, value_col, by), value_col, by
    ).agg(F.expr(f"array({bounds_sql}) as _cuts"))
    return _with_bucket(df, value_col, bounds, num_buckets, output_col, by)


def with_approx_quantile_bucket(
    df: DataFrame,
    value_col: str,
    num_buckets: int,
    output_col: str,
    by: Sequence[str] = (),
    accuracy: int = 1000,
) -> DataFrame:
    """Approximate `with_quantile_bucket` using sketch-based boundaries with a rank error of at most n / accuracy."""
    probabilities = [k / num_buckets for k in range(1, num_buckets)]
    bounds = df.groupBy(*by).agg(
        F.percentile_approx(value_col, probabilities, accuracy).alias("_cuts")
    )
    return _with_bucket(df, value_col, bounds, num_buckets, output_col, by)


def _group_with_running_totals(
    counts: DataFrame, value_col: str, by: Sequence[str]
) -> GroupedData:
    return with_running_totals(counts, by, [value_col], ["rows"]).groupBy(*by)


def _neighbours(value_col: str, probability: float) -> tuple[str, str, str]:
    """Return SQL aggregates for a quantile's lower and upper neighbours and the interpolation fraction between them.

    Positions are scaled by the probability's denominator so that they are integers.
    """
    numerator, denominator = to_exact_fraction(probability).as_integer_ratio()
    position = f"(total_rows - 1) * {numerator}"
    return (
        f"min(if(running_rows * {denominator} > {position}, `{value_col}`, null))",
        f"min(if((running_rows - 1) * {denominator} >= {position}, `{value_col}`, null))",
        f"(max({position}) % {denominator} / {denominator})",
    )


def _with_bucket(
    df: DataFrame,
    value_col: str,
    bounds: DataFrame,
    num_buckets: int,
    output_col: str,
    by: Sequence[str],
) -> DataFrame:
    if num_buckets < 2:
        return df.withColumn(output_col, F.lit(1))
    # Scalar columns and one `case` keep the generated code short. The JVM won't JIT-compile methods over 8,000 bytes.
    bound_cols = {f"_cut{k}": F.col("_cuts")[k - 1] for k in range(1, num_buckets)}
    when_clauses = " ".join(
        f"when `{value_col}` <= _cut{k} then {k}" for k in range(1, num_buckets)
    )
    bucket_sql = f"case {when_clauses} when `{value_col}` > _cut{num_buckets - 1} then {num_buckets} end"
    joined = join_lookup(
        df,
        materialize(bounds.withColumns(bound_cols).drop("_cuts")),
        by,
        "left",
        unique=True,
    )
    return joined.withColumn(output_col, F.expr(bucket_sql)).drop(*bound_cols)
