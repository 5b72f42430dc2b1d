from __future__ import annotations

from collections.abc import Iterator

import pytest
from awkward import generate_edge_case_tables
from pyspark.sql import SparkSession
from support import settings_of, write_dataset

from tillhouse.sources.stores import ParquetStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        # The tables are tiny, so query planning and compilation dominate the runtime.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark) -> Iterator[SparkSession]:
    """Yield a session with automatic broadcast joins disabled, so hot keys get salted."""
    with settings_of(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield spark


@pytest.fixture
def store(spark, tmp_path) -> ParquetStore:
    return ParquetStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})
