"""Shared fixtures: a local SparkSession and the test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import samples
from tests.support import NO_OPTIMIZATIONS_CONF, settings
from tillstar.sources import exports

JAVA_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Allow one retry per task to mimic task retries on a cluster.
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # Reduce compilation overhead, which dominates when running thousands of tiny jobs.
        .config("spark.driver.extraJavaOptions", JAVA_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "10000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop(data_root) -> str:
    """Return the path to a dataset covering three years of a retail chain."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    data_dir = samples.write_corpus(
        tmp_path_factory.mktemp("awkward"), [*samples.TEXTS, "é" * 50] * 2
    )
    return samples.write_tables(data_dir, samples.generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return samples.write_tables(
        samples.write_corpus(tmp_path_factory.mktemp("empty"), []), {}
    )


@pytest.fixture
def no_shortcuts(spark):
    """Disable small-table optimizations so queries are planned as they would be for large tables."""
    with settings(spark, NO_OPTIMIZATIONS_CONF):
        yield


@pytest.fixture
def large_files(spark, no_shortcuts, monkeypatch):
    """Simulate large exports by reading many small byte ranges that start inside headers, records and characters."""
    monkeypatch.setattr(exports, "RANGE_BYTES", 401)


@pytest.fixture(params=["shop", "awkward", "empty"])
def tables(request) -> str:
    """Parametrize over all datasets, disabling small-table optimizations for the edge-case dataset."""
    if request.param == "awkward":
        request.getfixturevalue("no_shortcuts")
    return request.getfixturevalue(request.param)
