"""Tests that second-order interactions shuffle and sort ratings before joining the embedding vectors."""

from recfeat.operators.embeddings import second_order_interactions
from recfeat.sources.tables import read_tables
from tests.footprint.support import get_operators_from_scan


def test_user_and_movie_vectors_are_joined_after_ratings_shuffle(
    spark, odd_tables, as_if_large
):
    tables = read_tables(spark, odd_tables, "ratings", "user_vectors", "movie_vectors")
    assert get_operators_from_scan(second_order_interactions(*tables)) == [
        "Exchange",
        "Sort",
        "Join",
        "Join",
        "Window",
    ]
