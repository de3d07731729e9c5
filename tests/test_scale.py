"""Scalability tests for large and skewed data: partition balance, shuffle counts and column pruning."""

import re
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recfeat import workspace
from recfeat.operators.identity import COPIES_PER_TASK_ROW, ROW_ID, number_duplicates
from recfeat.operators.joins import join_lookup_tables
from recfeat.plans import encoding, features, vectors
from tests.support import get_sample_data_dir

ROWS = 300_000


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(df):
    return re.findall(r"Exchange hashpartitioning\((\w+)", get_physical_plan(df))


def get_max_group_size(df, *group_cols):
    return df.groupBy(*group_cols).count().agg(F.max("count")).first()[0]


def test_checkpointed_groups_are_not_shuffled_or_sorted_again(spark):
    left_df = spark.range(100).selectExpr("id", "int(id % 5) AS shard")
    right_df = spark.range(10).selectExpr("int(id % 5) AS host")
    cogrouped = workspace.checkpoint_groups(left_df, "shard", 5).cogroup(
        workspace.numbered_groups(right_df, "host", 5)
    )
    sizes_df = cogrouped.applyInArrow(
        lambda left, right: pa.table({"n": [len(left) * len(right)]}), "n bigint"
    )
    assert [
        get_physical_plan(sizes_df).count(operator)
        for operator in ("Exchange ", "Sort ")
    ] == [1, 1]
    assert [row.n for row in sizes_df.collect()] == [40] * 5
    assert spark.conf.get(workspace.ADAPTIVE_SETTING) == "true"


def test_skewed_join_key_is_spread_across_partitions(spark, as_if_large, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    facts_df = spark.range(ROWS).selectExpr("id", "if(id % 3 = 0, 0, id % 1000) AS key")
    joined_df = join_lookup_tables(
        facts_df, "key", spark.range(900).selectExpr("id AS key", "-id AS value")
    )
    assert joined_df.filter("value <=> if(key < 900, -key, NULL)").count() == ROWS
    assert (
        get_max_group_size(
            joined_df.select(F.spark_partition_id().alias("task"), "value"), "task"
        )
        < ROWS / 4
    )


def test_duplicates_are_numbered_without_gaps(spark):
    duplicate_count = 2 * COPIES_PER_TASK_ROW + 5
    numbered_df = number_duplicates(
        spark.range(duplicate_count + 2).selectExpr(
            f"id >= {duplicate_count} AS is_rare"
        )
    )
    summary_df = numbered_df.groupBy("is_rare").agg(
        F.count("*"), F.count_distinct(ROW_ID), F.max(ROW_ID) + 1
    )
    assert sorted(summary_df.collect()) == [
        (False, duplicate_count, duplicate_count, duplicate_count),
        (True, 2, 2, 2),
    ]


def test_training_samples_shuffle_ratings_once_and_use_one_window(spark):
    samples_df = features.training_samples(spark, get_sample_data_dir("sf0.001"))
    assert sorted(get_shuffle_keys(samples_df)) == ["movie_id", "user_id"]
    assert (
        get_physical_plan(samples_df).count("+- Window ")
        == get_physical_plan(samples_df).count("+- Sort ")
        == 1
    )


def test_latest_ratings_limit_is_applied_before_shuffle(spark):
    serving_df = features.user_serving_features(spark, get_sample_data_dir("sf0.001"))
    assert get_shuffle_keys(serving_df) == ["user_id"]
    assert re.search(r"WindowGroupLimit .* Partial", get_physical_plan(serving_df))


@pytest.mark.parametrize(
    "query",
    [features.training_samples, vectors.fm_second_order, vectors.user_taste_vectors],
)
def test_unbounded_tables_are_not_broadcast_above_threshold(spark, configure, query):
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    assert "Broadcast" not in get_physical_plan(
        query(spark, get_sample_data_dir("sf0.001"))
    )


def test_encoding_prunes_columns_and_avoids_shuffles_and_python_udfs(spark):
    plan = get_physical_plan(
        encoding.crossed_movie_feature(spark, get_sample_data_dir("sf0.001"))
    )
    assert (
        "ReadSchema: struct<sample_id:bigint,movie_id:bigint,user_rated_movie1:bigint>"
        in plan
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_scratch_tables_use_checkpoint_dir_and_cleanup_preserves_other_files(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "test.shared.folder")
    configure("test.shared.folder", tmp_path)
    (tmp_path / "other.parquet").touch()
    assert (
        workspace.materialize(spark.range(3), "numbers")
        .inputFiles()[0]
        .startswith(tmp_path.as_uri())
    )
    workspace.remove_scratch_folders(spark)
    assert list(tmp_path.rglob("*.parquet")) == [tmp_path / "other.parquet"]


def test_scratch_tables_are_removed_on_context_exit(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "test.shared.folder")
    configure("test.shared.folder", tmp_path)
    with workspace.Scratch(spark) as scratch:
        result_df = workspace.materialize(
            scratch.table(spark.range(3), "step"), "result"
        )
    assert [folder.name.split("-")[0] for folder in tmp_path.glob("*/*")] == [
        "result"
    ] and result_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_concurrent_steps_all_finish_before_an_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        workspace.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
