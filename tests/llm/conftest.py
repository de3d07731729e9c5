"""Spark configuration fixtures for the corpus tests."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure):
    """Reduce parallelism, since the operators run many stages and the test tables are tiny."""
    configure("spark.sql.shuffle.partitions", 3)
    configure("spark.sql.leafNodeDefaultParallelism", 3)


@pytest.fixture
def as_if_large(as_if_large, configure):
    """Also disable AQE partition coalescing, so that sorted rows span multiple range partitions."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
