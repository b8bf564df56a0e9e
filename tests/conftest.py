"""Shared SparkSession and test data fixtures."""

import os
from collections.abc import Iterator
from functools import partial

import pytest
from pyspark.sql import SparkSession

from tallyworks.session import build_session
from tallyworks.sources.tables import literal_table
from tests.rough_tables import write_dirty_copy
from tests.support import LARGE_DATA_SETTINGS, settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local SparkSession with four cores and one retry per failed task."""
    session = build_session(
        "tests",
        "local[4, 2]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(literal_table, spark)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory) -> str:
    """Copy the small dataset, adding nulls, infinities, duplicates and skewed keys."""
    output_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(small_dir, output_dir)
    return str(output_dir)


@pytest.fixture(params=["small", "large"])
def any_size(request, spark) -> Iterator[None]:
    """Run a test twice: with default settings and with those that force large-data code paths."""
    with settings(spark, LARGE_DATA_SETTINGS if request.param == "large" else {}):
        yield
