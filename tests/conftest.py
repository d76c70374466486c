"""Shared fixtures: a local Spark session and the datasets used to test the jobs."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from shelfgraph.algorithms import similarity
from shelfgraph.operators import ordered, recommendations, skew
from shelfgraph.session import build_session
from tests.support import oddities
from tests.support.dataset import Dataset

EDGE_CASE_DATASET = "odd"

# Make Spark plan small inputs like large tables, and use a session time zone far from UTC.
STRESS_SPARK_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        action="append",
        help=f"test the jobs on this folder of TEST_DATA_DIR, on a full path, or on '{EDGE_CASE_DATASET}' rows",
    )


def pytest_generate_tests(metafunc):
    if "dataset_name" in metafunc.fixturenames:
        names = metafunc.config.getoption("dataset") or ["sf0.01", EDGE_CASE_DATASET]
        metafunc.parametrize("dataset_name", names)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "shelfgraph-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def strained(spark, monkeypatch):
    """Force small inputs through large-scale code paths: hot keys, many blocks, shuffle joins."""
    monkeypatch.setattr(skew, "HOT_ROWS", 5)
    monkeypatch.setattr(ordered, "BLOCK_BITS", 2)
    monkeypatch.setattr(similarity, "BUSY_MEMBER_ROWS", 2)
    monkeypatch.setattr(recommendations, "LONG_LIST", 3)
    original_conf = {name: spark.conf.get(name) for name in STRESS_SPARK_CONF}
    for name, value in STRESS_SPARK_CONF.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def written_plans(monkeypatch, capsys) -> list[str]:
    """Capture the physical plan of each Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        plans.append(capsys.readouterr().out)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> Dataset:
    return Dataset.write(tmp_path_factory.mktemp("odd"), oddities.tables())


@pytest.fixture
def data(request, dataset_name) -> Dataset:
    """Return the parametrized dataset. The edge-case dataset also enables the stress settings."""
    if dataset_name != EDGE_CASE_DATASET:
        return Dataset(request.getfixturevalue("data_root") / dataset_name)
    request.getfixturevalue("strained")
    return request.getfixturevalue("odd_data")
