"""Test nearest-neighbour search and near-duplicate detection on embeddings against brute force."""

import math
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recfeat.llm import product_quantisation, queries, queries_sql
from recfeat.llm.learned_partitions import (
    PartitionIndexConfig,
    balanced_partition,
    nearest_neighbours,
)
from recfeat.llm.product_quantisation import (
    QuantisationConfig,
    find_near_duplicate_vectors,
)
from tests.llm.support import (
    VECTORS_SCHEMA,
    assert_matches_corpus_sql,
    make_df,
    sample_rows,
    find_connected_components,
)
from tests.support import assert_rows, get_sample_data_dir, collect_tuples

EMBEDDING_DIM = 20
INVALID_VECTORS = [
    None,
    [],
    [0.0] * EMBEDDING_DIM,
    [1.0] * 3,
    *[
        [invalid] + [1.0] * (EMBEDDING_DIM - 1)
        for invalid in (None, math.nan, -math.inf)
    ],
]


def make_df_with_edge_cases(spark, points):
    rows = list(enumerate(points.tolist()))
    edge_cases = [(-i, vector) for i, vector in enumerate(INVALID_VECTORS, 1)] + [
        (None, rows[0][1]),
        rows[0],
        (1, None),
    ]
    return make_df(
        spark, rows + edge_cases, VECTORS_SCHEMA, clashing="cell score copies list rank"
    )


def validate_and_compute_recall(results, points, query_ids, k):
    """Validate the ranks and scores of the search results and return recall@k."""
    exact_scores = points[query_ids].astype(float) @ points.astype(float).T
    exact_scores[np.arange(len(query_ids)), query_ids] = -np.inf
    results = sorted(results)
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    query, rank, neighbour, score = (
        np.reshape(column, (len(query_ids), k)) for column in zip(*results)
    )
    assert (query.T == query_ids).all() and (rank == np.arange(1, k + 1)).all()
    assert all(len(set(row)) == k for row in neighbour)
    assert np.allclose(
        score, np.take_along_axis(exact_scores, neighbour, 1), rtol=1e-12, atol=1e-12
    )
    return (score >= np.sort(exact_scores)[:, -k, None] - 1e-9).mean()


def test_neighbour_recall_on_sample_embeddings(spark):
    _, vectors = zip(*sorted(sample_rows("sf0.1", "embeddings", "vec_id", "embedding")))
    results = collect_tuples(
        queries.embedding_neighbours(spark, get_sample_data_dir("sf0.1"))
    )
    assert (
        validate_and_compute_recall(
            results, np.array(vectors), np.arange(0, len(vectors), 20), 20
        )
        >= 0.9
    )


def test_clustered_search_probes_few_partitions_and_breaks_ties_by_id(spark, capsys):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, EMBEDDING_DIM))[
        rng.integers(40, size=3000)
    ] + 0.3 * rng.normal(size=(3000, EMBEDDING_DIM))
    points[::3] = 1.5 * points[0]
    points = points.astype(np.float32)
    vectors_df = make_df_with_edge_cases(spark, points)
    results = collect_tuples(
        nearest_neighbours(
            vectors_df,
            F.col("vec_id") < 100,
            10,
            plan=PartitionIndexConfig(tile_rows=60),
        )
    )
    assert validate_and_compute_recall(results, points, np.arange(100), 10) >= 0.9
    assert [row[2] for row in sorted(results)[:10]] == list(range(3, 33, 3))
    n_probed, n_partitions = map(
        int, re.search(r"(\d+) of (\d+) partitions", capsys.readouterr().out).groups()
    )
    assert n_probed <= n_partitions / 2


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_vectors_than_requested_neighbours(spark, count):
    rows = [(vec_id, [1.0, 2.0]) for vec_id in range(count)]
    assert nearest_neighbours(
        make_df(spark, rows, VECTORS_SCHEMA), F.lit(True)
    ).count() == count * (count - 1)


def test_partitions_are_balanced_and_cut_few_edges():
    points = np.random.default_rng(0).random((1003, 2))
    knn_graph = np.argsort(np.linalg.norm(points[:, None] - points, axis=2))[:, :16]
    partition_ids = balanced_partition(knn_graph, 3, np.random.default_rng(0))
    assert set(np.bincount(partition_ids)) == {125, 126}
    assert (partition_ids[knn_graph] != partition_ids[:, None]).mean() < 0.25


def make_near_duplicate_vectors():
    """Generate a tight cluster, a loose cluster, exact and scaled duplicates, near-threshold pairs and a chain."""
    rng = np.random.default_rng(1)
    points = rng.normal(size=(1200, EMBEDDING_DIM))
    points[:300] = points[0] + 0.02 * rng.normal(size=(300, EMBEDDING_DIM))
    points[300:450] = points[0] + 0.25 * rng.normal(size=(150, EMBEDDING_DIM))
    points[450:500], points[500:505], points[505:508] = (
        points[1],
        3 * points[301],
        points[1199],
    )
    points[600:800] = points[800:1000] + 0.3 * rng.normal(size=(200, EMBEDDING_DIM))
    angles = np.arange(15)[:, None] * 0.3
    points[510:525] = (
        np.cos(angles) * np.eye(EMBEDDING_DIM)[0]
        + np.sin(angles) * np.eye(EMBEDDING_DIM)[1]
    )
    return rng.permutation(points).astype(np.float32)


def test_near_duplicate_vectors_match_brute_force_at_full_search_radius(
    spark, as_if_large
):
    points = make_near_duplicate_vectors()
    unit_vectors = points.astype(float) / np.linalg.norm(
        points.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(points), dtype=bool
    )
    components = find_connected_components(
        list(range(len(points))), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()), min_id, vec_id == min_id)
        for vec_id, min_id in components.items()
    ]
    expected += [(-i, 0, -i, True) for i in range(1, len(INVALID_VECTORS) + 1)]
    config = QuantisationConfig(reach=1.0, tile_rows=100)
    assert_rows(
        find_near_duplicate_vectors(
            make_df_with_edge_cases(spark, points), plan=config
        ),
        expected,
    )


def test_near_duplicate_vectors_with_production_parameters(spark, tmp_path):
    vectors_df = make_df(
        spark, list(enumerate(make_near_duplicate_vectors().tolist())), VECTORS_SCHEMA
    )
    pq.write_table(vectors_df.toArrow(), tmp_path / "embeddings.parquet")
    result_df = queries.embedding_duplicates(spark, str(tmp_path))
    assert_matches_corpus_sql(
        result_df, str(tmp_path), queries_sql.EMBEDDING_DUPLICATES
    )


def test_finds_duplicate_across_cell_boundary_despite_many_closer_cells(
    spark, monkeypatch
):
    # Each vector has ten nearby centroids and lies 0.15 from the boundary with the other vector's cells.
    points = np.array(
        [
            [math.sqrt(1 - 0.15**2), offset] + [0.0] * (EMBEDDING_DIM - 2)
            for offset in (0.15, -0.15)
        ]
    )
    centroids = np.concatenate(
        [
            point + 0.01 * np.arange(10)[:, None] * np.eye(EMBEDDING_DIM)[2:12]
            for point in points
        ]
    )
    codebooks = [(slice(0, EMBEDDING_DIM), np.zeros((1, EMBEDDING_DIM), np.float32))]
    quantiser_cls = product_quantisation._Quantiser
    monkeypatch.setattr(
        quantiser_cls,
        "fit",
        lambda _, threshold, config: quantiser_cls(
            centroids, codebooks, threshold, config
        ),
    )
    result_df = find_near_duplicate_vectors(
        make_df(spark, list(enumerate(points.tolist())), VECTORS_SCHEMA)
    )
    assert_rows(result_df, [(0, 1, 0, True), (1, 1, 0, False)])


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, [1.0])]], ids=["empty", "unusable", "single"]
)
def test_no_candidate_pairs(spark, rows):
    assert_rows(
        find_near_duplicate_vectors(make_df(spark, rows, VECTORS_SCHEMA)),
        [(vec_id, 0, vec_id, True) for vec_id, _ in rows],
    )
