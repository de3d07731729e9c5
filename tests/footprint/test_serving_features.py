"""Recent ratings are shuffled as narrow rows, both into and out of the catalogue join."""

import pytest

from recfeat.plans.features import user_serving_features
from recfeat.settings import HOT_GROUP_ROWS
from tests.footprint.support import get_shuffle_schemas
from tests.support import assert_rows, write_table


def make_feature_row(user_id, stats, liked_movies=(), genres=()):
    return (
        user_id,
        *stats,
        *[*liked_movies, *[None] * 5][:5],
        *[*genres, *[None] * 5][:5],
    )


@pytest.mark.parametrize("hot_rows", [50, 10**6], ids=["salted", "whole"])
def test_shuffles_no_arrays_and_timestamps_only_once(
    spark, odd_tables, as_if_large, configure, hot_rows
):
    configure(HOT_GROUP_ROWS.key, hot_rows)
    _, by_movie, by_user = get_shuffle_schemas(user_serving_features(spark, odd_tables))
    assert {*by_movie.values(), *by_user.values()} <= {
        "int",
        "bigint",
        "double",
        "string",
    }
    assert "rated_at" not in by_movie | by_user


@pytest.mark.parametrize("broadcast_bytes", [-1, 10**7], ids=["shuffled", "broadcast"])
def test_null_keys_duplicate_ids_and_malformed_genres(
    spark, tmp_path, configure, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    catalog = [
        (1, "b|a"),
        (2, "a||c"),
        (3, None),
        (4, ""),
        (5, "x|y"),
        (5, "xy"),
        (None, "z"),
    ]
    write_table(
        tmp_path, "movies", [(movie_id, None, genres) for movie_id, genres in catalog]
    )
    ratings = [
        (1, 1, 4.0, None),
        (1, 2, 4.0, 5),
        (1, 3, 4.0, 5),
        (1, 9, 4.0, 6),
        (1, None, 4.0, 7),
        (1, 4, None, 8),
    ]
    ratings += [
        (2, 1, None, 1),
        (3, 4, 5.0, 1),
        (3, 4, 5.0, 1),
        (3, 1, 2.0, 2),
        (None, 1, 3.5, 1),
    ]
    ratings += [(4, 5, 4.0, 1), (5, 5, 1.0, 1)]
    write_table(tmp_path, "ratings", ratings)
    expected = [
        make_feature_row(1, (6, 4.0, 0.0), [None, 9, 3, 2, 1], ["a", "b", "", "c"]),
        make_feature_row(2, (1, None, None)),
        make_feature_row(3, (3, 4.0, 3**0.5), [4, 4], [""]),
        make_feature_row(4, (2, 4.0, 0.0), [5, 5], ["x", "y", "xy"]),
        make_feature_row(5, (2, 1.0, 0.0)),
        make_feature_row(None, (1, 3.5, None), [1], ["b", "a"]),
    ]
    assert_rows(user_serving_features(spark, str(tmp_path)), expected)


def test_empty_tables(spark, tmp_path, as_if_large):
    write_table(tmp_path, "movies", [])
    write_table(tmp_path, "ratings", [])
    assert_rows(user_serving_features(spark, str(tmp_path)), [])
    write_table(tmp_path, "ratings", [(1, 2, 4.0, 3)], "first")
    assert_rows(
        user_serving_features(spark, str(tmp_path)),
        [make_feature_row(1, (1, 4.0, None), [2])],
    )
