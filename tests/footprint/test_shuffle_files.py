"""Materializing a DataFrame removes its upstream shuffle files."""

import time
from pathlib import Path

import pytest

from recfeat import workspace


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).rglob("shuffle_*.data")
    }


@pytest.mark.parametrize(
    "store", [workspace.checkpoint, lambda df: workspace.materialize(df, "numbers")]
)
def test_shuffle_files_are_removed_after_materialization(spark, store):
    existing_files = list_shuffle_files(spark)
    materialized_df = store(spark.range(1000).repartition(3))
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - existing_files
    assert materialized_df.count() == 1000


def test_default_setting_applies_until_last_overlapping_context_exits(spark):
    first, second = (
        workspace.default_settings(spark, {"test.overlap": "on"}) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("test.overlap", None) == "on"
    assert spark.conf.get("test.overlap", None) is None
