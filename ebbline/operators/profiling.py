"""Column-level data profiling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.operators.joins import union_by_name
from ebbline.operators.loading import nullify_non_finite
from ebbline.operators.quantiles import quantile_aggregates
from ebbline.operators.ranking import with_running_totals
from ebbline.schemas import PERIOD
from ebbline.session import create_local_df


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], name_col: str, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` to long format, with the column name in `name_col` and its `value` cast to double."""
    cast_df = df.selectExpr(
        *id_cols, *[f"double(`{column}`) as `{column}`" for column in columns]
    )
    return cast_df.unpivot(list(id_cols), list(columns), name_col, "value")


def _with_placeholder_rows(
    df: DataFrame, columns: Sequence[str], name_col: str
) -> DataFrame:
    """Add a null row per column to the output of `unpivot_columns`, so that an empty table is still profiled."""
    return union_by_name(
        df,
        create_local_df(
            df.sparkSession, [(column,) for column in columns], f"{name_col} string"
        ),
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's counts, mean, sample standard deviation, min, max and exact quartiles in one pass."""
    unpivoted = unpivot_columns(df, columns, "column_name").withColumn(
        "is_row", F.lit(True)
    )
    counts = (
        _with_placeholder_rows(unpivoted, columns, "column_name")
        .groupBy("column_name", "value")
        .agg(F.count("is_row").alias("n_rows"), F.count("value").alias("rows"))
        .withColumn("mass", F.col("value") * F.col("rows"))
    )
    sum_squared_deviations = "sum(rows * pow(value - if(rows = total_rows, value, total_mass / total_rows), 2))"
    return (
        with_running_totals(counts, ["column_name"], ["value"], ["rows", "mass"])
        .groupBy("column_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("rows").alias("n_values"),
            F.expr("try_divide(sum(mass), sum(rows)) as mean"),
            F.expr(f"sqrt(try_divide({sum_squared_deviations}, sum(rows) - 1)) as std"),
            *quantile_aggregates(
                "value",
                {"minimum": 0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "maximum": 1},
            ),
        )
    )


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count the null, NaN and infinite values per column, ranked from most to fewest missing."""
    count_exprs = [
        f"struct(count(`{name}`) - count(*) as shortfall, '{name}' as name)"
        for name in df.columns
    ]
    return (
        nullify_non_finite(df)
        .selectExpr(
            "count(*) as n_rows",
            f"sort_array(array({', '.join(count_exprs)})) as records",
        )
        .select("n_rows", F.posexplode("records"))
        .selectExpr(
            "col.name as column_name",
            "-col.shortfall as missing",
            "try_divide(-col.shortfall, n_rows) as missing_share",
            "pos + 1 as position",
        )
    )


def compute_weekly_mean(df: DataFrame, measure: str, output_col: str) -> DataFrame:
    """Compute the row count, and the non-null count and mean of `measure`, per year and week."""
    return df.groupBy(*PERIOD).agg(
        F.count("*").alias("n_rows"),
        F.count(measure).alias("n_values"),
        F.avg(measure).alias(output_col),
    )


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], percents: Sequence[int], accuracy: int = 2500
) -> DataFrame:
    """Estimate percentiles of each column's finite values in one pass, with a rank error of at most n / accuracy."""
    probabilities = [percent / 100 for percent in percents]
    return (
        _with_placeholder_rows(
            unpivot_columns(nullify_non_finite(df), columns, "measure"),
            columns,
            "measure",
        )
        .groupBy("measure")
        .agg(
            F.count("value").alias("n_values"),
            F.percentile_approx("value", probabilities, accuracy).alias("values"),
        )
        .select("*", F.posexplode(F.lit(list(percents))).alias("index", "percent"))
        .select(
            "measure",
            "percent",
            "n_values",
            F.get("values", F.col("index")).alias("estimate"),
        )
    )


def approx_distinct(
    df: DataFrame, key: str, by: Sequence[str], count_col: str, distinct_col: str
) -> DataFrame:
    """Compute each group's exact row count and a HyperLogLog estimate of its distinct keys (about 1% error)."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(key, 14))
    return df.groupBy(*by).agg(
        F.count("*").alias(count_col), estimate.alias(distinct_col)
    )
