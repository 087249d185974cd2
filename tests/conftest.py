"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from gridtide.operators.distribution import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY
from gridtide.schemas import INPUT_TABLES
from gridtide.session import get_session
from gridtide.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.compare import get_physical_plan
from tests.samples import CATALOG, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # This time zone has a DST gap on 30 March 2025, which must not shift any reading's timestamp.
            "spark.sql.session.timeZone": "Europe/Lisbon",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write each edge-case table as five files so that it is read in multiple splits, like a large table."""
    data_dir = tmp_path_factory.mktemp("awkward")
    tables = generate_edge_case_tables(seed=1)
    for split in range(5):
        write_tables(
            data_dir, **{name: rows[split::5] for name, rows in tables.items()}
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    tables = {table: [] for table in INPUT_TABLES} | {"feed_catalog": CATALOG}
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(settings) -> None:
    """Disable broadcast joins and lower the skew threshold so that many keys are treated as hot keys."""
    settings({BROADCAST_BYTES_KEY: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    settings(
        {GROUP_ROWS_KEY: "20", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )


@pytest.fixture
def plans(spark, monkeypatch, settings) -> list[str]:
    """Capture the physical plan of every write and checkpoint, since a job's result no longer includes them."""
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    captured_plans = []

    def patch_method(cls: type, method: str, get_df) -> None:
        original = getattr(cls, method)

        def wrapper(self, *args, **kwargs):
            captured_plans.append(get_physical_plan(get_df(self)))
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method, wrapper)

    patch_method(type(spark.range(0)), "checkpoint", lambda df: df)
    for method in ("save", "parquet", "json"):
        patch_method(DataFrameWriter, method, lambda writer: writer._df)
    return captured_plans
