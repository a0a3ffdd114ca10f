"""Operators for joining activity to the rider lookup and pseudonymizing rider IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.functions.identity import pseudonymize
from ebbline.functions.numeric import fill_non_finite
from ebbline.operators.joins import COPIES_PER_STEP, join_lookup, repeat_rows
from ebbline.storage.scratch import materialize


def get_columns_of_type(df: DataFrame, *types: str) -> list[str]:
    """Return the names of the columns that have one of the given SQL types."""
    return [name for name, dtype in df.dtypes if dtype in types]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return df.withColumns(
        {
            name: fill_non_finite(name)
            for name in get_columns_of_type(df, "double", "float")
        }
    )


def pseudonymize_riders(df: DataFrame, salt: str = "") -> DataFrame:
    """Replace `rider_id` with its hash, `rider_key`."""
    other_cols = [name for name in df.columns if name != "rider_id"]
    return df.select(
        pseudonymize(F.col("rider_id"), salt).alias("rider_key"), *other_cols
    )


def filter_listed_riders(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Keep rows whose rider is in the lookup. Intended for input that is already aggregated, and so not skewed."""
    # Spark would push a semi-join below any `repartition` by rider, which would shuffle the rows twice.
    return df.join(lookup.select("rider_id").distinct(), "rider_id")


def count_lookup_copies(lookup: DataFrame) -> DataFrame:
    """Count the lookup rows per non-null `rider_id`, as `copies`."""
    return (
        lookup.where("rider_id is not null")
        .groupBy("rider_id")
        .agg(F.count("*").alias("copies"))
    )


def match_lookup(activity: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return one activity row per matching lookup row: unmatched riders are dropped and duplicate keys fan out."""
    counts = materialize(count_lookup_copies(lookup))
    high_fanout = not counts.where(F.col("copies") > COPIES_PER_STEP).isEmpty()
    return repeat_rows(
        join_lookup(nullify_non_finite(activity), counts, ["rider_id"]),
        "copies",
        spread=high_fanout,
    )
