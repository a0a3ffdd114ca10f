import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ebbline.operators import ranking
from ebbline.session import session_builder
from ebbline.storage.workspace import OUTPUT_DIR_KEY, Workspace
from tests.support import CLUSTER_PLAN_CONF, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(OUTPUT_DIR_KEY, str(tmp_path_factory.mktemp("output")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def as_on_a_cluster(spark, monkeypatch) -> Iterator[None]:
    monkeypatch.setattr(ranking, "MIN_BLOCK_ROWS", 1)
    with configured(spark, CLUSTER_PLAN_CONF):
        yield


@pytest.fixture(params=["one_block", "many_blocks"])
def at_both_scales(request) -> None:
    if request.param == "many_blocks":
        request.getfixturevalue("as_on_a_cluster")
