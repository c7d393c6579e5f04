"""Shared fixtures: one local Spark session and the bundled table folders.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from shelfstat.sources.schema import TABLE_NAMES, TABLE_SCHEMAS
from shelfstat.sources.tables import StoreTables, read_tables


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("shelfstat-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfstat-ckpt-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def sf001(spark):
    return read_tables(spark, data_dir("sf0.01"))


@pytest.fixture(scope="session")
def odd(spark):
    return read_tables(spark, data_dir("odd"))


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture()
def store(spark):
    """Tables of the rows given by column name; the other columns are null."""

    def make(**rows):
        def frame(name):
            schema = TABLE_SCHEMAS[name]
            return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows.get(name, [])], schema)

        return StoreTables(**{name: frame(name) for name in TABLE_NAMES})

    return make
