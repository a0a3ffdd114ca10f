"""Read Parquet input tables and validate them against their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbline.schemas import TABLES

# Maps each declared type to the source types that can be cast to it losslessly.
_COMPATIBLE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
    "timestamp_ntz": {"date", "timestamp"},
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Validate `df` against `schema`, then select the declared columns in order and cast them to their types."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in schema:
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name)
        if actual is None:
            errors.append(f"{field.name} is missing")
        elif actual != expected and actual not in _COMPATIBLE_TYPES.get(expected, ()):
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    casts = {
        field.name: F.col(field.name).cast(field.dataType)
        for field in schema
        if actual_types[field.name] != field.dataType.simpleString()
    }
    return df.select(*schema.names).withColumns(casts)


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read and validate `<data_dir>/<table_name>.parquet`, which may be a single file or a directory."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, table_name)),
        TABLES[table_name],
        table_name,
    )
