"""Tests that user-movie pair deduplication shares the first join's shuffle and sort, with no further sort."""

import pytest
from pyspark.sql import functions as F

from recfeat.operators.embeddings import labelled_pairs
from recfeat.operators.joins import SharedShuffle
from recfeat.plans.vectors import user_movie_dot_scores
from recfeat.plans.vectors_sql import USER_MOVIE_DOT_SCORES
from recfeat.settings import HASH_JOIN_BYTES, HOT_GROUP_ROWS
from tests.footprint.support import get_operators_from_scan
from tests.support import assert_matches_sql, assert_rows, write_table

ROWS = 60_000
ONES = [1.0] * 10


@pytest.fixture
def hot_tables(tmp_path):
    """Return a data folder skewed on user 0 and movie 0. A second file repeats some pairs with positive ratings."""
    pairs = [(0, movie_id) for movie_id in range(300)] + [
        (user_id, 0) for user_id in range(300)
    ]
    write_table(tmp_path, "ratings", [(*pair, 1.0, 0) for pair in pairs])
    write_table(tmp_path, "ratings", [(*pair, 5.0, 1) for pair in pairs[::20]], "again")
    write_table(
        tmp_path,
        "user_vectors",
        [(user_id, [user_id / 8] * 10) for user_id in range(2000)],
    )
    write_table(
        tmp_path,
        "movie_vectors",
        [(movie_id, [movie_id + 1.0] * 10) for movie_id in range(20)],
    )
    return str(tmp_path)


@pytest.mark.parametrize("hot_rows", [50, 10**6], ids=["salted", "whole"])
def test_pairs_are_shuffled_once_per_join_and_sorted_once(
    spark, hot_tables, as_if_large, configure, hot_rows
):
    configure(HOT_GROUP_ROWS.key, hot_rows)
    scores = user_movie_dot_scores(spark, hot_tables)
    assert [op for op in get_operators_from_scan(scores) if op != "Join"] == [
        "Exchange",
        "Sort",
        "Window",
        "Exchange",
    ]
    assert_matches_sql(scores, hot_tables, USER_MOVIE_DOT_SCORES)


def test_shuffles_once_when_movie_vectors_are_broadcast(
    spark, hot_tables, as_if_large, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", 5000)
    scores = user_movie_dot_scores(spark, hot_tables)
    assert get_operators_from_scan(scores).count("Exchange") == 1
    assert_matches_sql(scores, hot_tables, USER_MOVIE_DOT_SCORES)


def test_uses_sort_merge_join_when_vectors_exceed_hash_join_limit(
    spark, hot_tables, as_if_large, configure
):
    configure(HASH_JOIN_BYTES.key, 1)
    scores = user_movie_dot_scores(spark, hot_tables)
    assert get_operators_from_scan(scores)[-3:] == ["Exchange", "Sort", "Join"]
    assert_matches_sql(scores, hot_tables, USER_MOVIE_DOT_SCORES)


def test_hot_movie_key_is_spread_across_partitions(spark, as_if_large, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    ratings = spark.range(ROWS).selectExpr(
        "id AS user_id", "if(id % 3 = 0, 0, id) AS movie_id", "4D AS rating"
    )
    pairs = labelled_pairs(ratings, SharedShuffle.plan(ratings, "movie_id", "user_id"))
    partition_sizes = [
        row_count
        for _, row_count in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == ROWS and max(partition_sizes) < ROWS / 4


@pytest.mark.parametrize(
    "user, movie", [("0", "0"), ("id", "NULL")], ids=["one pair", "null movie"]
)
def test_falls_back_to_preaggregation_when_salting_cannot_fix_skew(
    spark, as_if_large, user, movie
):
    key_exprs = [
        f"if(id % 3 = 0, {user}, id) AS user_id",
        f"if(id % 3 = 0, {movie}, id) AS movie_id",
    ]
    assert (
        SharedShuffle.plan(
            spark.range(ROWS).selectExpr(*key_exprs), "movie_id", "user_id"
        )
        is None
    )


@pytest.mark.parametrize("copies", [0, 2, 200])
def test_handles_null_keys_duplicate_ids_and_invalid_vectors(
    spark, tmp_path, as_if_large, copies
):
    ratings = [
        (1, 1, 1.0),
        (1, 1, 4.0),
        (1, 1, None),
        (1, 2, None),
        (2, 1, 5.0),
        (3, 1, 3.0),
        (1, 3, 3.5),
    ]
    ratings += [(None, 1, 4.0), (1, None, 2.0), (None, None, float("nan"))]
    write_table(tmp_path, "ratings", [(*row, None) for row in ratings] * copies)
    write_table(tmp_path, "user_vectors", [(1, ONES), (2, ONES[1:]), (None, ONES)])
    write_table(
        tmp_path,
        "movie_vectors",
        [(1, ONES), (2, ONES), (2, [0.0] * 10), (3, None), (None, ONES)],
    )
    expected = [
        (1, 1, 1, 10.0),
        (1, 2, 0, 10.0),
        (1, 2, 0, 0.0),
        (2, 1, 1, None),
        (3, 1, 0, None),
        (1, 3, 1, None),
    ]
    expected += [(None, 1, 1, None), (1, None, 0, None), (None, None, 1, None)]
    assert_rows(user_movie_dot_scores(spark, str(tmp_path)), expected if copies else [])
