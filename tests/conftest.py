"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import csv
import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession

from orderloom.operators.joins import HOT_KEY_ROWS_SETTING
from orderloom.sources.schemas import INPUT_SCHEMAS, SCHEMAS
from tests.awkward_tables import generate_edge_case_tables
from tests.support import settings, write_raw


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Create a session in a time zone with DST, since results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The settings below only reduce per-query overhead, as the tests run many short queries.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Simulate large data: no auto-broadcast, no partition coalescing and low skew thresholds."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def with_hot_keys(spark: SparkSession, as_on_a_cluster: None) -> Iterator[None]:
    """Extend `as_on_a_cluster` to treat any key with three or more rows as a hot key."""
    with settings(spark, {HOT_KEY_ROWS_SETTING: 3}):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic exports with about 2,600 orders."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Return the directory of realistic exports with about 26,000 orders."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write edge-case exports and return their directory."""
    folder = tmp_path_factory.mktemp("awkward")
    for name, records in generate_edge_case_tables(seed=1).items():
        write_raw(folder / f"{name}.parquet", name, records)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty exports and return their directory."""
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_raw(folder / f"{name}.parquet", name, [])
    return str(folder)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["sample", "large"])
def realistic_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and large realistic datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


class InputDataset(NamedTuple):
    """Directories containing the same rows as CSV inputs and as Parquet exports."""

    csv_dir: str
    data_dir: str


@pytest.fixture(scope="session")
def landed(tmp_path_factory: pytest.TempPathFactory) -> InputDataset:
    """Write edge-case data as CSV (without Spark) and Parquet. Empty strings become null."""
    csv_dir = tmp_path_factory.mktemp("csv")
    data_dir = tmp_path_factory.mktemp("parquet")
    for name, raw_records in generate_edge_case_tables(seed=2).items():
        records = [
            {key: value for key, value in row.items() if value != ""}
            for row in raw_records
        ]
        write_raw(data_dir / f"{name}.parquet", name, records)
        if name in INPUT_SCHEMAS:
            with open(
                csv_dir / f"{name}.csv", "w", encoding="utf-8", newline=""
            ) as file:
                writer = csv.DictWriter(file, SCHEMAS[name].names)
                writer.writeheader()
                for row in records:
                    writer.writerow(
                        {k: "NaN" if str(v) == "nan" else v for k, v in row.items()}
                    )
    return InputDataset(str(csv_dir), str(data_dir))
