"""Shared test fixtures. ``TEST_DATA_DIR`` points to the folder containing the test datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_tables


@pytest.fixture(scope="session")
def spark():
    """A local SparkSession with a time zone far from UTC, so that time zone dependencies show up as wrong dates."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_dataset_path(name: str) -> str:
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(folder, name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    """A dataset of about 1,300 reviews."""
    return _get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """A dataset of about 13,000 reviews, enough to train a model."""
    return _get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """A small dataset with nulls, duplicates, hot keys and boundary values, at a path containing a space."""
    return odd_tables.write_all_tables(
        tmp_path_factory.mktemp("odd tables"), odd_tables.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A dataset in which every table is empty."""
    return odd_tables.write_all_tables(tmp_path_factory.mktemp("empty"), {})
