"""Shared pytest fixtures for the Spark session and test data folders."""

import pytest

from recfeat.session import build_session
from recfeat.settings import HOT_GROUP_ROWS, SEARCH_BLOCK_VECTORS
from tests.learnable_tables import write_learnable_tables
from tests.odd_tables import write_edge_case_tables
from tests.support import get_sample_data_dir


def pytest_addoption(parser):
    parser.addoption(
        "--learn-from",
        metavar="SCALE",
        help="train the models on these sample tables, such as sf0.01",
    )


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The suite runs thousands of tiny queries, so share generated code and keep plan descriptions cheap.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory):
    """Return a data folder of edge cases: nulls, duplicates, hot keys and malformed values."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def learnable(spark, request, tmp_path_factory):
    """Return a folder of training data with a learnable signal."""
    if scale := request.config.getoption("--learn-from", None):
        return get_sample_data_dir(scale)
    data_dir = tmp_path_factory.mktemp("learnable")
    write_learnable_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a session setting for the duration of the test."""
    original_values = {}

    def set_conf(key, value):
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def on_clusters(spark, configure, monkeypatch):
    """Return a function that runs a computation with 1 and 8 simulated task slots and returns both results."""

    def run_at_each_parallelism(compute):
        results = []
        for slots in 1, 8:
            monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", slots)
            configure("spark.sql.shuffle.partitions", slots)
            results.append(compute())
        return results

    return run_at_each_parallelism


@pytest.fixture
def as_if_large(configure):
    """Lower thresholds to force the large-table code paths: slicing, salting, blocking and no auto-broadcast."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(HOT_GROUP_ROWS.key, 50)
    configure(SEARCH_BLOCK_VECTORS.key, 40)
