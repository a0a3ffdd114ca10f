"""Joins and unions that tolerate skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from ebbline.session import get_shuffle_partitions

BROADCAST_SETTING = "spark.ebbline.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
COPIES_PER_STEP = 1024


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
    unique: bool = False,
) -> DataFrame:
    """Perform a null-safe inner or left join to a lookup table with few rows per key.

    Unless `lookup_bytes` gives an upper bound on its size, the lookup is measured, so it should be cheap to read
    twice. A small lookup is broadcast. Otherwise both sides are shuffled, with hot keys salted across many tasks.
    If a small lookup has `unique` keys, Spark can prune a left join when its columns are unused downstream.
    """
    if not on:
        return join_null_safe(df, lookup, on, how)
    broadcast_threshold = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    if (
        measure_size_bytes(lookup) if lookup_bytes is None else lookup_bytes
    ) <= broadcast_threshold:
        return (
            _join_on_unique_key(df, lookup, on, how)
            if unique
            else join_null_safe(df, F.broadcast(lookup), on, how)
        )
    return _salted_join(df, lookup, on, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join in which null keys match. Without join keys, `right` must have at most one row."""
    if not on:
        joined = left.withColumn("_row", right.select(F.struct("*")).scalar())
        matched = joined if how == "left" else joined.where(F.col("_row").isNotNull())
        return matched.select(*left.columns, "_row.*")
    aliases = {name: f"_right_{name}" for name in on}
    condition = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size in bytes of a table of numbers, strings, and arrays or structs of numbers."""
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(f"coalesce(array_size(`{field.name}`), 0) * 8L")
        elif isinstance(field.dataType, StructType):
            size_exprs.append(f"{8 * len(field.dataType)}")
    row_sizes = df.selectExpr(f"{' + '.join(size_exprs)} as size")
    if df.isLocal():
        return sum(row.size for row in row_sizes.collect())
    return row_sizes.agg(F.sum("size")).first()[0] or 0


def _join_on_unique_key(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Broadcast join on a struct of the keys, which makes plain equality null-safe.

    Spark prunes an unused left join only if its condition is a plain equality on a grouping key.
    """
    value_aggs = [
        F.first(name).alias(name) for name in lookup.columns if name not in on
    ]
    keyed = (
        lookup.withColumn("_lookup_key", F.struct(*on))
        .groupBy("_lookup_key")
        .agg(*value_aggs)
    )
    return df.join(F.broadcast(keyed), F.struct(*on) == F.col("_lookup_key"), how).drop(
        "_lookup_key"
    )


def _salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    key_counts = df.groupBy(*on).agg(F.count("*").alias("_rows"))
    rows_per_partition = key_counts.select(F.sum("_rows") / num_partitions).scalar()
    # Fewer than `num_partitions` keys can exceed the average partition size, so the hot keys are safe to collect.
    salt_counts = key_counts.select(
        *on, F.ceil(F.col("_rows") / rows_per_partition).cast("int").alias("_salts")
    )
    hot_keys = F.broadcast(
        spark.createDataFrame(
            salt_counts.where("_salts > 1").toArrow(), salt_counts.schema
        )
    )

    # Salt by input partition ID, which separates exact duplicates and is stable across task retries.
    num_salts = F.coalesce("_salts", F.lit(1))
    left = join_null_safe(df, hot_keys, on, "left").withColumn(
        "_salt", F.spark_partition_id() % num_salts
    )
    right = join_null_safe(lookup, hot_keys, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_null_safe(
        left.drop("_salts"), right.drop("_salts"), [*on, "_salt"], how
    ).drop("_salt")


def repeat_rows(df: DataFrame, count_col: str, spread: bool = False) -> DataFrame:
    """Repeat each row by the count in `count_col`, exploding in two steps to keep the arrays small.

    With `spread`, a shuffle between the steps distributes the copies of one row across many tasks.
    """
    chunk_offsets = F.expr(f"explode(sequence(0, {count_col} - 1, {COPIES_PER_STEP}))")
    chunks = df.where(F.col(count_col) > 0).withColumn("_start", chunk_offsets)
    if spread:
        chunks = chunks.withColumn("_origin", F.spark_partition_id())
        chunks = chunks.repartition(
            get_shuffle_partitions(df.sparkSession), *chunks.columns
        ).drop("_origin")
    explode_expr = F.expr(
        f"explode(array_repeat(0, int(least({count_col} - _start, {COPIES_PER_STEP}))))"
    )
    return chunks.withColumn("_copy", explode_expr).drop(count_col, "_start", "_copy")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
