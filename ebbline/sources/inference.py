"""Schema inference for CSV files without a declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ebbline.functions.csv_text import (
    field_at,
    has_open_quote,
    parse_value,
    split_fields,
)
from ebbline.operators.joins import join_lookup
from ebbline.sources.csv_folder import CsvLayout
from ebbline.sources.text_files import TextFiles

# In order of precedence: a column is assigned the first type that matches its values.
CANDIDATE_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "string": StringType(),
}
# Exceeding this many distinct column names across all files usually means the headers are missing.
MAX_COLUMNS = 10_000


def profile_csv_columns(
    spark: SparkSession, path: str, tolerance: float = 0.01
) -> DataFrame:
    """Return the file count, value count, inferred type and type mismatch count for each column in any header.

    Scans all well-formed lines. A type matches if the fraction of values that fail to parse is at most `tolerance`,
    so a few malformed fields do not turn a numeric column into a string. Any fractional value rules out bigint.
    """
    files = TextFiles.below(spark, path)
    headers_df = files.first_lines().select("_uri", "_header")
    type_counts_df = (
        join_lookup(files.lines(), headers_df, ["_uri"])
        .where(~has_open_quote("_line"))
        .where("_line != _header")
        .select(
            split_fields("_header").alias("names"),
            split_fields("_line").alias("fields"),
        )
        .selectExpr(
            "fields",
            "posexplode(if(size(names) = size(fields), names, null)) as (place, column_name)",
        )
        .select("column_name", field_at("fields", "place").alias("text"))
        .groupBy("column_name")
        .agg(
            *[
                F.count(parse_value("text", dtype)).alias(f"as_{name}")
                for name, dtype in CANDIDATE_TYPES.items()
            ]
        )
    )
    min_matches_sql = f"greatest(1, as_string * (1 - double({tolerance})))"
    type_sql = f"""
        case when as_double >= {min_matches_sql} then if(as_bigint = as_double, 'bigint', 'double')
             when as_date >= {min_matches_sql} then 'date' else 'string' end"""
    cases_sql = " ".join(f"when '{name}' then as_{name}" for name in CANDIDATE_TYPES)
    return (
        headers_df.select(
            F.explode(F.array_distinct(split_fields("_header"))).alias("column_name")
        )
        .groupBy("column_name")
        .agg(F.count("*").alias("files"))
        .join(type_counts_df, "column_name", "left")
        .fillna(0)
        .withColumn("type", F.expr(type_sql))
        .selectExpr(
            "column_name",
            "files",
            "as_string as n_values",
            "type",
            f"as_string - case type {cases_sql} end as misfits",
        )
    )


def infer_layout(spark: SparkSession, path: str, tolerance: float = 0.01) -> CsvLayout:
    """Infer a layout for `read_csv_folder` that includes every column in the files, sorted by name."""
    columns = sorted(
        profile_csv_columns(spark, path, tolerance)
        .select("column_name", "type")
        .head(MAX_COLUMNS + 1)
    )
    if len(columns) > MAX_COLUMNS:
        raise ValueError(f"the files below {path} name over {MAX_COLUMNS} columns")
    return CsvLayout(
        StructType(
            [
                StructField(name, CANDIDATE_TYPES[dtype])
                for name, dtype in columns
                if name
            ]
        )
    )
