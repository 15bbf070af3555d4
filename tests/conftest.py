from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from scorewatch.session import build_session
from scorewatch.sources.warehouse import Warehouse
from tests import awkward
from tests.support import append_parquet_file, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "3g",
        # Tests run thousands of tiny jobs, so the optimising JIT compiler isn't worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with a fractional-hour UTC offset and DST to expose any reliance on local time.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("scorewatch tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    warehouse_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_warehouse(warehouse_dir)
    return str(warehouse_dir)


@pytest.fixture(scope="session")
def idle_dir(tmp_path_factory) -> str:
    """Create a warehouse with models and jobs but no purchases, requests or predictions."""
    warehouse_dir = tmp_path_factory.mktemp("idle")
    populated_tables = ("experiments", "training_runs", "saved_models", "scoring_jobs")
    for name, records in awkward.tables().items():
        append_parquet_file(
            warehouse_dir, name, records if name in populated_tables else []
        )
    return str(warehouse_dir)


@pytest.fixture(scope="session")
def awkward_data(spark, awkward_dir) -> Warehouse:
    return Warehouse(spark, awkward_dir)


@pytest.fixture(scope="session", params=["small_dir", "awkward_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "store"))


@pytest.fixture
def workspace(store, monkeypatch) -> Warehouse:
    """Redirect writes from the built-in queries to ``store`` for the duration of a test."""
    monkeypatch.setattr(
        "scorewatch.sources.scratch.new_folder", lambda spark: store.root
    )
    return store


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-table code paths: multiple range partitions and no size-based broadcast joins."""
    monkeypatch.setattr("scorewatch.operators.joins.MAX_BROADCAST_BYTES", -1)
    spark_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, spark_conf):
        yield
