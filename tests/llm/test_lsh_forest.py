"""Test near-duplicate document detection and connected components against an all-pairs comparison."""

import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from recfeat.llm import lsh_forest, queries, queries_sql
from recfeat.llm.components import MAX_CONTRACTED_EDGES, connected_components
from recfeat.llm.lsh_forest import LSHForestConfig, find_near_duplicates
from recfeat.workspace import Scratch
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_matches_corpus_sql,
    apply_random_edits,
    make_df,
    find_connected_components,
    words,
)
from tests.support import assert_rows, get_sample_data_dir


def brute_force(rows, threshold_pct):
    def get_shingles(text):
        tokens = (text or "").encode().lower().split()
        return {
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }

    shingle_sets = [
        (doc_id, get_shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
    ]
    sizes = dict(sorted((doc_id, len(shingles)) for doc_id, shingles in shingle_sets))
    return [
        (doc_id, sizes[doc_id], min_id, doc_id == min_id)
        for doc_id, min_id in find_connected_components(list(sizes), edges).items()
    ]


def test_edge_case_documents_and_cluster_far_exceeding_region_size(spark, as_if_large):
    rng = random.Random(0)
    original = words(rng, 150)
    boilerplate = words(rng, 60)
    long_doc = words(rng, 60_000)
    unique_tokens = [f"u{i}" for i in range(400)]
    texts = [apply_random_edits(rng, original, rng.randrange(7)) for _ in range(300)]
    texts += [boilerplate + words(rng, 30) for _ in range(100)]
    texts += [
        texts[-1] + ["more"],
        long_doc,
        apply_random_edits(rng, long_doc, 500),
        apply_random_edits(rng, long_doc, 4000),
    ]
    texts += [unique_tokens[start : start + 100] for start in range(100, 300, 6)]
    texts += [
        unique_tokens[:24],
        unique_tokens[:21],
        unique_tokens[30:54],
        unique_tokens[30:50],
    ]
    rng.shuffle(texts)
    rows = [(2**40 + i, " ".join(text)) for i, text in enumerate(texts)]
    rows += [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Two\tWORDS"),
        (6, "two words"),
        (7, "É"),
        (8, "é"),
    ]
    rows += [
        (None, "two words"),
        rows[0],
        (9, "one id"),
        (9, "with two different texts under it"),
        (10, "one id"),
    ]
    docs_df = make_df(
        spark, rows, DOCS_SCHEMA, clashing="component_id n_shingles root other"
    )
    assert_rows(
        find_near_duplicates(docs_df, 0.85, LSHForestConfig(region_size=32)),
        brute_force(rows, 85),
    )


@pytest.mark.parametrize(
    "copies, forest",
    [(400, LSHForestConfig(region_size=8)), (20_000, LSHForestConfig())],
    ids=["small", "large"],
)
def test_clusters_near_duplicates_that_match_only_the_original(spark, copies, forest):
    rng = random.Random(0)

    def make_variant(doc_id, n_edits):
        edit_positions = set(rng.sample(range(5, 495, 5), n_edits))
        return " ".join(
            f"c{doc_id}x{position}" if position in edit_positions else f"w{position}"
            for position in range(500)
        )

    # Synthetic texts. Jaccard similarity to the original is 0.868 after seven word substitutions and 0.834 after nine.
    cluster_rows = [
        (doc_id, make_variant(doc_id, 7 if doc_id else 0))
        for doc_id in range(copies + 1)
    ]
    below_threshold_rows = [
        (doc_id, make_variant(doc_id, 9)) for doc_id in range(-20, 0)
    ]
    expected = [
        (doc_id, 496, min(doc_id, 0), doc_id <= 0)
        for doc_id, _ in cluster_rows + below_threshold_rows
    ]
    assert_rows(
        find_near_duplicates(
            make_df(spark, cluster_rows + below_threshold_rows, DOCS_SCHEMA),
            0.85,
            forest,
        ),
        expected,
    )


def test_empty_input(spark):
    assert find_near_duplicates(make_df(spark, [], DOCS_SCHEMA)).isEmpty()


def test_sample_documents(spark):
    data_dir = get_sample_data_dir("sf0.01")
    assert_matches_corpus_sql(
        queries.document_duplicates(spark, data_dir),
        data_dir,
        queries_sql.DOCUMENT_DUPLICATES,
    )


def test_prefix_depth_adapts_to_region_size():
    block = pa.table(
        {"root": [1] * 2 + [2] * 7, "path": b"aa zz aa ab ac ba bb bc ca".split()}
    )
    pairs = set(
        map(tuple, np.transpose(lsh_forest._prefix_neighbours(block, reach=2)).tolist())
    )
    assert pairs == {
        (1, 0),
        (3, 2),
        (4, 2),
        (4, 3),
        (6, 5),
        (7, 5),
        (7, 6),
        (8, 6),
        (8, 7),
    }


def test_components_of_chain_and_star_exceeding_task_edge_limit(spark, configure):
    configure(MAX_CONTRACTED_EDGES.key, 150)
    edges = [
        *pairwise(range(300)),
        *[(2000, leaf) for leaf in range(1000, 1200)],
        (-7, -7),
        (5000, 5001),
    ]
    random.Random(0).shuffle(edges)
    with Scratch(spark) as scratch:
        result_df = connected_components(
            make_df(spark, edges, "a bigint, b bigint"), scratch
        )
        assert_rows(
            result_df,
            find_connected_components(
                [node for edge in edges for node in edge], edges
            ).items(),
        )
