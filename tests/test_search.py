"""Tests that compare single-block and multi-block vector search with brute-force results."""

import math

import numpy as np
import pytest
from recfeat.plans import vectors as queries
from recfeat.settings import SEARCH_BLOCK_VECTORS
from tests.support import assert_rows, table, collect_tuples, write_table

INVALID_VECTOR_ROWS = [
    (-1, None),
    (-2, [1.0] * 9),
    (-3, [math.nan] * 10),
    (-4, [None, *[1.0] * 9]),
]


def make_clustered_vectors(count, seed):
    """Generate clustered vectors, including zero vectors, many duplicates and scalar multiples."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(12, 10))[
        rng.integers(12, size=count)
    ] + 0.4 * rng.normal(size=(count, 10))
    vectors = vectors.astype(np.float32).astype(float)
    vectors[::50], vectors[1::4], vectors[2::40] = 0, vectors[1], 2 * vectors[1]
    return vectors


def as_rows(vectors):
    return [
        (2**33 + index, vector.tolist()) for index, vector in enumerate(vectors)
    ] + INVALID_VECTOR_ROWS


def brute_force_top_k(sort_keys, scores, k):
    """Return each query's top k items by ascending sort key, dropping non-finite keys and breaking ties by lowest index."""
    top_indices = np.argsort(sort_keys, axis=1, kind="stable")[:, :k]
    return [
        (2**33 + query, rank, 2**33 + int(item), float(scores[query, item]))
        for query, items in enumerate(top_indices)
        for rank, item in enumerate(items, 1)
        if np.isfinite(sort_keys[query, item])
    ]


@pytest.fixture(params=[100_000, 150], ids=["one block", "many blocks"])
def blocks(request, configure):
    configure(SEARCH_BLOCK_VECTORS.key, request.param)


def test_similar_movies_match_brute_force(spark, tmp_path, blocks):
    vectors = make_clustered_vectors(2000, 0)
    with np.errstate(invalid="ignore"):
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, np.nan)
    write_table(tmp_path, "movie_vectors", as_rows(vectors))
    assert_rows(
        queries.similar_movies_all(spark, str(tmp_path)),
        brute_force_top_k(-similarities.round(9), similarities, 20),
    )


def test_nearest_movies_have_exact_distances_and_high_recall(spark, tmp_path, blocks):
    vectors = make_clustered_vectors(2000, 1)
    pairwise_distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    np.fill_diagonal(pairwise_distances, np.inf)
    write_table(tmp_path, "movie_vectors", as_rows(vectors))
    actual = sorted(collect_tuples(queries.nearest_movies_all(spark, str(tmp_path))))
    movie_ids, ranks, neighbor_ids, distances = (
        np.reshape(column, (2000, 5)) for column in zip(*actual)
    )
    exact_distances = np.sort(pairwise_distances)[:, :5]
    assert (ranks == [1, 2, 3, 4, 5]).all() and actual == sorted(
        actual, key=lambda row: (row[0], row[3], row[2])
    )
    assert all(len(set(row)) == 5 for row in neighbor_ids)
    assert np.allclose(
        distances,
        pairwise_distances[movie_ids - 2**33, neighbor_ids - 2**33],
        rtol=1e-9,
        atol=0,
    )
    assert (distances <= exact_distances * 1.25 + 1e-6).all()
    assert (distances <= exact_distances[:, -1:] + 1e-9).mean() > 0.95


def test_candidate_recall_returns_top_scoring_unseen_movies(spark, tmp_path, blocks):
    movie_vectors = make_clustered_vectors(1500, 2)
    user_vectors = make_clustered_vectors(200, 3)
    is_seen = np.random.default_rng(4).random((200, 1500)) < 0.05
    is_seen[3], is_seen[4, 7:], is_seen[4, :7], is_seen[6] = True, True, False, False
    user_vectors[7], is_seen[7, 1:1000:4] = movie_vectors[1], True
    ratings = [
        (2**33 + int(user_index), 2**33 + int(movie_index), None, None)
        for user_index, movie_index in np.argwhere(is_seen)
    ]
    write_table(tmp_path, "user_vectors", as_rows(user_vectors))
    write_table(tmp_path, "movie_vectors", as_rows(movie_vectors))
    write_table(tmp_path, "ratings", ratings + ratings[:50] + [(2**33, 5, 1.0, 1)])

    actual = collect_tuples(queries.user_candidate_recall(spark, str(tmp_path)))
    scores = np.where(is_seen, -np.inf, user_vectors @ movie_vectors.T)
    expected = [
        (user_id, rank, score)
        for user_id, rank, _, score in brute_force_top_k(-scores, scores, 20)
    ]
    assert_rows(
        [(user_id, rank, score) for user_id, rank, _, score in actual], expected
    )
    assert all(
        score == pytest.approx(scores[user_id - 2**33, movie_id - 2**33])
        for user_id, _, movie_id, score in actual
    )
    assert len({(user_id, movie_id) for user_id, _, movie_id, _ in actual}) == len(
        actual
    )


def test_lsh_buckets_quantize_projections_onto_unit_vectors(spark, tmp_path):
    vectors = make_clustered_vectors(100, 6)
    write_table(tmp_path, "movie_vectors", as_rows(vectors))
    buckets = collect_tuples(queries.movie_lsh_buckets(spark, str(tmp_path)))
    assert len(buckets) == 300 and len({tuple(row[2]) for row in buckets}) == 3
    for movie_id, _, direction, bucket in buckets:
        assert np.linalg.norm(direction) == pytest.approx(1)
        assert bucket == math.floor(vectors[movie_id - 2**33] @ direction / 0.1)
