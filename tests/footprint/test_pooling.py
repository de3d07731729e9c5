"""Tests that history pooling shuffles and sorts ratings before joining the movie vectors."""

import pytest

from recfeat.operators.embeddings import pooled_history
from recfeat.settings import HOT_GROUP_ROWS
from recfeat.sources.tables import read_tables
from tests.footprint.support import get_operators_from_scan


@pytest.mark.parametrize("hot_rows", [50, 10**6], ids=["sliced", "whole"])
def test_movie_vectors_are_joined_after_ratings_shuffle(
    spark, odd_tables, as_if_large, configure, hot_rows
):
    configure(HOT_GROUP_ROWS.key, hot_rows)
    pooled_df = pooled_history(
        *read_tables(spark, odd_tables, "ratings", "movie_vectors")
    )
    assert get_operators_from_scan(pooled_df) == ["Exchange", "Sort", "Join", "Window"]


@pytest.mark.parametrize("hot_rows", [50, 10**6], ids=["sliced", "whole"])
def test_broadcast_vectors_are_joined_after_ratings_shuffle(
    spark, odd_tables, configure, hot_rows
):
    configure(HOT_GROUP_ROWS.key, hot_rows)
    pooled_df = pooled_history(
        *read_tables(spark, odd_tables, "ratings", "movie_vectors")
    )
    assert get_operators_from_scan(pooled_df) == ["Exchange", "Sort", "Join", "Window"]


@pytest.mark.parametrize("hot_rows", [50, 10**6], ids=["sliced", "whole"])
def test_movie_lookup_reuses_ratings_exchange(
    spark, odd_tables, as_if_large, configure, hot_rows
):
    configure(HOT_GROUP_ROWS.key, hot_rows)
    pooled_df = pooled_history(
        *read_tables(spark, odd_tables, "ratings", "movie_vectors")
    )
    pooled_df.collect()
    assert "ReusedExchange" in pooled_df._jdf.queryExecution().executedPlan().toString()
