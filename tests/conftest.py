"""Shared fixtures for the Spark session and test datasets."""

import os
from functools import cache

import pytest

from tests.support.brute_force import Study
from tests.support.odd_tables import write_edge_case_tables
from tierfit.plans.training import train_tiers
from tierfit.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Allow one retry per task, since tasks are also retried on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Tests read scan and shuffle metrics from the event log.
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.sql.maxMetadataStringLength": "400",
            # Small tables must still span several Arrow batches and several shuffle partitions.
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def large_batches(spark):
    """Temporarily use the default Arrow batch size, for tests with many rows."""
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    original_batch_size = spark.conf.get(config_key)
    spark.conf.set(config_key, 10_000)
    yield
    spark.conf.set(config_key, original_batch_size)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def odd_store(spark, odd_dir, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("store"))
    train_tiers(spark, odd_dir, store_dir)
    return store_dir


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def study_of():
    return cache(Study)


@pytest.fixture
def study(study_of, data_dir):
    return study_of(data_dir)
