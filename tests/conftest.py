from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from casesift.session import STARTUP_SETTINGS
from tests.odd_tables import generate_edge_case_tables
from tests.support import create_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        **STARTUP_SETTINGS,
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Keep the working directory off the workers' sys.path, so task code must be shipped to executors.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        # Deliberately far from UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # local[threads,maxFailures]: allow a failed task to be retried, as on a cluster.
    session = (
        SparkSession.builder.master("local[8,2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides Spark SQL settings."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def cluster_plans(settings):
    """Disable automatic broadcast joins and partition coalescing so small inputs are planned like large ones."""
    with settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        }
    ):
        yield


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Create a data directory with nulls, duplicates, skewed keys and malformed text."""
    return create_data_dir(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create a data directory with empty tables."""
    return create_data_dir(tmp_path_factory.mktemp("empty"))
