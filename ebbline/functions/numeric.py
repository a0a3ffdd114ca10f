"""Numeric column expressions."""

from collections.abc import Iterable
from fractions import Fraction
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard normal critical value for two-sided 95% confidence intervals.
Z_95 = 1.959964

# Wide enough for the product of two row counts, which can overflow 64 bits.
WIDE_INTEGER = "decimal(38,0)"


def _is_finite_sql(column: str) -> str:
    """Build a SQL predicate that matches finite values.

    Spark orders NaN above infinity, so two comparisons suffice, and both are pushed down to Parquet scans.
    """
    return f"(`{column}` > double('-inf') and `{column}` < double('inf'))"


def is_finite(column: str) -> Column:
    """Return true for finite values, false for NaN and +/-infinity, and null for null."""
    return F.expr(_is_finite_sql(column))


def fill_non_finite(column: str, fill_value: float | None = None) -> Column:
    """Replace null, NaN and infinite values with `fill_value`."""
    fill_sql = "null" if fill_value is None else f"double('{fill_value}')"
    return F.expr(f"if({_is_finite_sql(column)}, `{column}`, {fill_sql})")


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of one or more columns."""
    return reduce(add, columns)


def sum_of_squares(*columns: str) -> Column:
    """Return the row-wise sum of squares, computed as a double to avoid integer overflow."""
    return F.expr(" + ".join(f"double(`{name}`) * `{name}`" for name in columns))


def linear_score(
    columns: Iterable[str], weights: Iterable[float], centers: Iterable[float]
) -> Column:
    """Return the sum of weight * (value - center) over the columns."""
    terms = [
        f"double('{weight}') * (`{name}` - double('{center}'))"
        for name, weight, center in zip(columns, weights, centers, strict=True)
        if weight != 0
    ]
    return F.expr(" + ".join(terms) or "0D")


def to_exact_fraction(share: float) -> Fraction:
    """Convert a share such as 0.3 to an exact fraction, so that ranks can be compared without rounding error."""
    fraction = Fraction(share).limit_denominator(1_000_000)
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie from 0 to 1, not at {share}")
    return fraction


def round_half_up(column: str, decimals: int) -> Column:
    """Round a double with ties away from zero, avoiding the slow string conversion in Spark's `round`."""
    scaled_sql = f"(`{column}` * 1e{decimals})"
    rounded_sql = f"if(abs({scaled_sql} - rint({scaled_sql})) = 0.5D, {scaled_sql} + signum({scaled_sql}) / 2, rint({scaled_sql}))"
    return F.expr(
        f"if(abs({scaled_sql}) < {2**53}, {rounded_sql} / 1e{decimals}, `{column}`)"
    )


def logarithmic_bin(column: str, bins_per_octave: int) -> Column:
    """Return a signed log-scale bin index that is non-decreasing in the value. Bins are narrower near zero."""
    # log2 of the smallest positive double is -1074, so the offset of 1100 keeps every magnitude positive.
    magnitude_sql = f"floor((log2(abs(`{column}`)) + 1100) * {bins_per_octave})"
    return F.expr(f"coalesce(signum(`{column}`) * {magnitude_sql}, 0)")
