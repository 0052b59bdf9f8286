"""Fixtures for the shared Spark session and the data directories used by query tests."""

import os
from pathlib import Path

import pytest

from staplestat.session import (
    MAX_GROUP_ROWS,
    MAX_SYNOPSIS_BYTES,
    MAX_WHOLE_FILE_BYTES,
    build_session,
)
from tests import awkward_tables
from tests.helpers import NO_BROADCASTS, settings, write_tables

# Thresholds low enough that a few hundred rows trigger the query plans intended for very large inputs.
LOW_LIMITS = {
    **NO_BROADCASTS,
    MAX_GROUP_ROWS: 20,
    MAX_SYNOPSIS_BYTES: 0,
    MAX_WHOLE_FILE_BYTES: 20,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        "local[*]",
        {
            # Generated code rarely runs long enough in tests to justify the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.driver.memory": "6g",
            "spark.log.level": "OFF",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.build_all_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(awkward_tables.build_all_tables(), []),
    )


@pytest.fixture
def low_limits(spark):
    with settings(spark, LOW_LIMITS):
        yield


@pytest.fixture(params=["default limits", "low limits"])
def either_plan(request):
    """Run a test once with unsplit groups and broadcast joins, and once with sliced groups and shuffle joins."""
    if request.param == "low limits":
        request.getfixturevalue("low_limits")


@pytest.fixture(params=["sample", "awkward", "awkward-sliced", "empty"])
def data_dir(request):
    dataset_name, _, sliced = request.param.partition("-")
    if sliced:
        request.getfixturevalue("low_limits")
    return request.getfixturevalue(f"{dataset_name}_dir")
