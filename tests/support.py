"""Helpers for building small inputs and comparing results."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from itertools import takewhile
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ebbline.operators.joins import BROADCAST_SETTING
from ebbline.schemas import TABLES

NAN, INF = float("nan"), float("inf")

# Force cluster-scale query plans on small inputs by disabling partition coalescing and broadcast joins.
CLUSTER_PLAN_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_SETTING: "0",
}

_DEFAULT_WEEK_VALUES = {
    "country_code": "xa",
    "city_id": 1,
    "batch_number": 1,
    "completed_deliveries": 10,
    "cancelled_deliveries": 0,
    "working_hours": 5.0,
    "utr": 2.0,
    "avg_distance_pickup_to_vendor_m": 1000.0,
    "stacked_orders": 1,
    "rider_delivery_time": 20.0,
    "late_shift_ratio": 0.0,
    "exported_at": datetime(2023, 1, 1),
}


def week(rider_id: int | None, year: int, week_number: int, **values) -> dict:
    """Build a `rider_weeks` row, using defaults for unspecified columns."""
    return {
        "rider_id": rider_id,
        "year": year,
        "week": week_number,
        **_DEFAULT_WEEK_VALUES,
        **values,
    }


def arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))


def table(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(arrow_table(table_name, rows), TABLES[table_name])


def lookup(spark: SparkSession, *rider_ids: int) -> DataFrame:
    return table(
        spark, "rider_first_orders", [{"rider_id": rider_id} for rider_id in rider_ids]
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet and return the directory path. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting a subset of columns."""
    records = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def run_queries(
    spark: SparkSession, queries: Iterable[Callable], data_dir: str
) -> dict[Callable, Future]:
    """Return a completed future per query. Small queries spend most of their time waiting, so they run concurrently."""
    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(lambda query: query(spark, data_dir).toArrow(), query)
            for query in queries
        }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_table(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared within `tolerance`."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ], f"{actual.schema}\nis not\n{expected.schema}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    order = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda field: field.type == pa.float64())
    ]
    for name, left, right in zip(
        actual.column_names,
        actual.sort_by(order).columns,
        expected.sort_by(order).columns,
    ):
        if left.type == pa.float64():
            assert left.is_null().equals(right.is_null()), f"the nulls of {name} differ"
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), tolerance, tolerance, err_msg=name
            )
        else:
            assert left.equals(right), (
                name,
                next(pair for pair in zip(left, right) if pair[0] != pair[1]),
            )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with every physical plan run in the block, including intermediate tables."""

    def iter_executions() -> Iterator:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        newest_first = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .reverseIterator()
        )
        while newest_first.hasNext():
            yield newest_first.next()

    baseline_id = next((execution.executionId() for execution in iter_executions()), -1)
    plans = []
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield plans
    new_executions = takewhile(
        lambda execution: execution.executionId() > baseline_id, iter_executions()
    )
    plans += reversed(
        [execution.physicalPlanDescription() for execution in new_executions]
    )


@contextmanager
def stage_counts(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    """Yield a list populated on exit with a metric, such as `inputRecords`, for each stage run in the block."""
    context = spark._jsc.sc()

    def run_marker_stage() -> int:
        spark.range(1).collect()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().jobsList(None).head().stageIds().head()

    baseline_id, counts = run_marker_stage(), []
    yield counts
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(baseline_id + 1, run_marker_stage()),
    )
    counts += [
        getattr(context.statusStore().lastStageAttempt(stage_id), metric)()
        for stage_id in stage_ids
    ]
