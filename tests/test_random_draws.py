"""Tests for the distributions and determinism of splits, batching, negative sampling and hashed feature crosses."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from recfeat.columns import RECENT_LIKES
from recfeat.operators import encoding, splits
from recfeat.plans import encoding as encoding_queries
from recfeat.plans import splits as queries
from recfeat.sources.csv_files import read_ratings
from recfeat.sources.tables import read_table, write_table
from tests.support import (
    assert_binomial,
    assert_matches_sql,
    assert_rows,
    table,
    collect_tuples,
)


def test_random_split_preserves_rows_and_assigns_duplicates_independently(
    spark, odd_tables, tmp_path
):
    split_df = queries.ratings_random_split(spark, odd_tables, str(tmp_path))
    assert_rows(
        split_df.drop("split"), collect_tuples(read_table(spark, odd_tables, "ratings"))
    )
    assert_rows(
        queries.ratings_random_split(spark, odd_tables, str(tmp_path)),
        collect_tuples(split_df),
    )
    for df in split_df, split_df.filter("movie_id = 7"):
        assert_binomial(df.filter("split = 'train'").count(), df.count(), 0.8)
    for split in "train", "test":
        assert_rows(
            read_ratings(spark, f"{tmp_path}/{split}"),
            collect_tuples(splits.filter_by_split(split_df, split).drop("split")),
        )


def test_random_split_is_stable_after_repartitioning_input_files(
    spark, odd_tables, tmp_path
):
    read_table(spark, odd_tables, "ratings").repartition(3).write.parquet(
        f"{tmp_path}/ratings.parquet"
    )
    before, after = (
        queries.ratings_random_split(spark, data_dir)
        for data_dir in (odd_tables, str(tmp_path))
    )
    assert_rows(after, collect_tuples(before))


def test_random_split_by_content_depends_on_seed_not_partitioning(spark, tmp_path):
    df = spark.range(2000).selectExpr("id % 500 AS value")
    baseline = Counter(collect_tuples(splits.random_split(df)))
    rewritten = write_table(df.repartition(3), str(tmp_path))
    assert (
        Counter(collect_tuples(splits.random_split(rewritten, by_content=True)))
        == baseline
    )
    assert Counter(collect_tuples(splits.random_split(df, seed=1))) != baseline


@pytest.mark.parametrize(
    "times",
    [
        [],
        [None],
        [5],
        [1, 2, 3, 4, 5],
        [7] * 9 + [8],
        [-(2**63), 0, 1, 2**63 - 2, 2**63 - 1],
        range(0, 10**9, 999_983),
    ],
    ids=["empty", "untimed", "one", "five", "ties", "whole range", "many"],
)
def test_time_cutoffs(spark, times):
    ratings = table(spark, "ratings", [(1, 1, 1.0, time) for time in times])
    timestamps = sorted(time for time in times if time is not None)
    exact_cutoff = timestamps[-(-4 * len(timestamps) // 5) - 1] if timestamps else None
    assert splits.exact_quantile(ratings, "rated_at", 0.8) == exact_cutoff

    count, cutoff, n_train, n_test = splits.build_time_cutoff_report(ratings).first()
    assert cutoff in (timestamps or [None])
    assert (count, n_train, n_test) == (
        len(timestamps),
        sum(time <= cutoff for time in timestamps),
        count - n_train,
    )
    assert (
        n_train >= 0.75 * count
        and sum(time < cutoff for time in timestamps) <= 0.85 * count
    )


def test_assigns_full_batches_and_leaves_remainder_unassigned(spark):
    df = spark.range(1036).selectExpr(
        "id", "if(id < 11, 'few', if(id < 35, 'even', 'many')) AS split"
    )
    assignments = collect_tuples(splits.assign_full_batches(df, "id", "split", 12))
    full_batches = {("even", batch): 12 for batch in range(2)} | {
        ("many", batch): 12 for batch in range(83)
    }
    assert Counter(row[1:] for row in assignments) == full_batches | {
        ("few", None): 11,
        ("many", None): 5,
    }
    batched = np.array(
        [
            (key, batch)
            for key, split, batch in assignments
            if split == "many" and batch is not None
        ]
    )
    assert abs(np.corrcoef(batched.T)[0, 1]) < 5 / math.sqrt(1001)
    assert_rows(
        splits.assign_full_batches(df.repartition(5), "id", "split", 12), assignments
    )


def test_epochs_are_independent_permutations(spark):
    shuffled = splits.assign_epoch_batches(
        spark.range(1000), "id", epochs=3, batch_size=128
    )
    _, _, positions, batches = np.array(sorted(collect_tuples(shuffled))).T.reshape(
        4, 3, 1000
    )
    assert (np.sort(positions) == np.arange(1000)).all() and (
        batches == positions // 128
    ).all()
    correlations = np.corrcoef([*positions, np.arange(1000)]) - np.eye(4)
    assert np.abs(correlations).max() < 5 / math.sqrt(1000)


def test_negative_samples_are_uniform_and_exclude_positive(spark):
    history = dict(zip(RECENT_LIKES[1:], [None, 500, 1000, 4000]))
    df = (
        spark.range(30_000)
        .toDF("sample_id")
        .withColumns({n: F.lit(v).cast("bigint") for n, v in history.items()})
    )
    sampled = sorted(collect_tuples(encoding.sample_negative_history(df)))
    assert (
        sorted(collect_tuples(encoding.sample_negative_history(df.repartition(3))))
        == sampled
    )
    negatives = np.array(sampled).T[5:]
    for negative_ids, positive_id in zip(negatives, history.values()):
        allowed = set(range(1001)) - {positive_id or 0}
        assert set(negative_ids) == allowed
        assert abs(
            negative_ids.mean() - np.mean(list(allowed))
        ) < 5 * negative_ids.std() / math.sqrt(len(negative_ids))
    assert (negatives[1:] == negatives[:-1]).mean() < 0.003


def test_hashed_cross_is_well_distributed_and_order_sensitive(spark):
    df = spark.range(20_000).selectExpr(
        "id sample_id", "id % 100 movie_id", "id div 100 % 100 user_rated_movie1"
    )
    crossed = {row[1:] for row in collect_tuples(encoding.hash_movie_cross(df))}
    buckets = {(movie_id, liked_id): bucket for movie_id, liked_id, bucket in crossed}
    assert len(crossed) == len(buckets) == 10_000 and set(buckets.values()) <= set(
        range(10_000)
    )
    assert len(set(buckets.values())) > 0.9 * 10_000 * (1 - 0.9999**10_000)
    assert (
        sum(bucket == buckets[b, a] for (a, b), bucket in buckets.items() if a != b)
        < 20
    )


@pytest.mark.parametrize(
    "query, columns, source",
    [
        (queries.sample_whole_batches, "sample_id, split, label", "ranking_samples"),
        (
            queries.rating_time_cutoff,
            "timed_count",
            "(SELECT count(rated_at) AS timed_count FROM ratings)",
        ),
        (encoding_queries.crossed_movie_feature, "sample_id", "ranking_samples"),
        (encoding_queries.negative_history_samples, "sample_id", "ranking_samples"),
        (
            queries.digit_shuffled_batches,
            "epoch, image_id",
            "(SELECT unnest([0, 1, 2, 3, 4]) AS epoch, image_id FROM digit_images WHERE split = 'train')",
        ),
    ],
)
def test_queries_cover_all_rows_and_are_deterministic(
    spark, odd_tables, query, columns, source
):
    result = query(spark, odd_tables)
    assert_matches_sql(
        result.select(columns.split(", ")),
        odd_tables,
        f"SELECT {columns} FROM {source}",
    )
    assert_rows(query(spark, odd_tables), collect_tuples(result))
