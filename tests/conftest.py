import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from feedgauge.session import build_session
from tests.builders import DataFrameBuilder
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
    }
    # Allow one retry per task, to mimic task retries on a cluster.
    with build_session("local[*, 2]", settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        session._jvm.java.lang.System.setProperty(
            "derby.stream.error.file", str(base_dir / "derby.log")
        )
        yield session


@pytest.fixture(scope="session")
def build(spark: SparkSession) -> DataFrameBuilder:
    return DataFrameBuilder(spark)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))
