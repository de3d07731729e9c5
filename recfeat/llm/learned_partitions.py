"""Approximate maximum inner product search (MIPS) over learned partitions (based on Dong et al. 2020).

The k-NN graph of a sample is split into balanced partitions with a small edge cut. A softmax classifier learns to
predict from a normalised vector which partitions contain its neighbours. Each vector is stored in its most probable
partition, and each query is scored exactly against the vectors in its most probable partitions. The number of
partitions to probe is calibrated against brute-force search on a sample of the queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recfeat.arrow import to_list_array, to_numpy
from recfeat.llm.vectors import (
    directions,
    to_embedding_matrix,
    sample_unit_vectors,
    materialize_valid_vectors,
)
from recfeat.operators.clustering import row_chunks
from recfeat.operators.ordering import bounded_sample, top_n_per_group
from recfeat.operators.tiles import CELL, compare_in_tiles
from recfeat.reporting import log
from recfeat.workspace import Scratch, materialize, get_task_slots

POWER_ITERATIONS = 20
REFINEMENTS = 10
ROUTER_STEPS = 60
MIN_SAMPLES_PER_PARTITION = 32


@dataclass(frozen=True)
class PartitionIndexConfig:
    """Index build settings. ``sample_rows`` bounds the sample graph, the only data collected or broadcast."""

    sample_rows: int = 16_384
    graph_neighbours: int = 16
    calibration_queries: int = 400
    tile_rows: int = 2_000
    seed: int = 42

    def levels(self, count: int) -> int:
        """Return the bisection depth that gives about ``sqrt(count) / 4`` partitions, limited by the sample size."""
        num_partitions = min(
            math.sqrt(count) / 4, self.sample_rows / MIN_SAMPLES_PER_PARTITION
        )
        return max(0, round(math.log2(num_partitions)))


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 20,
    recall: float = 0.96,
    plan: PartitionIndexConfig = PartitionIndexConfig(),
) -> DataFrame:
    """Find the top ``k`` other rows by inner product for each row whose ``vec_id`` satisfies ``is_query``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact double-precision ``score``, with ties broken
    by the smaller id. Queries probe enough partitions to reach the target ``recall``, and always enough to return
    ``k`` rows if that many exist. The measured recall is logged.

    Rows dropped by ``materialize_valid_vectors`` are neither queries nor candidates. Identical vectors with different
    ids are separate candidates. Other columns are ignored, and empty input returns an empty result.
    """
    spark = embeddings.sparkSession
    with Scratch(spark) as scratch:
        vectors, count = materialize_valid_vectors(embeddings, scratch)
        queries = vectors.filter(is_query)
        query_count = queries.count()
        if count < 2 or not query_count:
            return spark.range(0).selectExpr(
                "id AS query_id",
                "int(id) AS rank",
                "id AS vec_id",
                "double(id) AS score",
            )
        index = _PartitionIndex(
            vectors, _fit_router(vectors, count, plan), k, plan.tile_rows, scratch
        )
        calibration_queries = bounded_sample(
            queries, "vec_id", plan.calibration_queries, query_count, plan.seed + 1
        )
        neighbours = index.search(queries, index.calibrate(calibration_queries, recall))
        return materialize(
            neighbours.select("query_id", "rank", "vec_id", "score"), "neighbours"
        )


class _PartitionIndex:
    """An index that assigns each vector to the partition that the ``router`` classifier scores highest."""

    def __init__(
        self,
        vectors: DataFrame,
        router: np.ndarray,
        k: int,
        tile_rows: int,
        scratch: Scratch,
    ) -> None:
        def assign_partitions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, logits in _iter_router_logits(batches, router):
                yield batch.append_column(CELL, pa.array(logits.argmax(1)))

        self.router = router
        self.k = k
        self.tile_rows = tile_rows
        self.scratch = scratch
        assignments = vectors.mapInArrow(
            assign_partitions, f"{vectors.schema.toDDL()}, {CELL} bigint"
        )
        self.members = scratch.table(assignments, "partitions")
        sizes = dict(self.members.groupBy(CELL).count().collect())
        self.sizes = np.array(
            [sizes.get(partition_id, 0) for partition_id in range(router.shape[1])]
        )

    def calibrate(self, queries: DataFrame, recall: float) -> int:
        """Search all partitions for ``queries`` and return the number of probes needed to reach ``recall``."""
        probe_hits = dict(
            self.search(queries, len(self.sizes)).groupBy("visit").count().collect()
        )
        recalls = np.cumsum(
            [probe_hits.get(probe, 0) for probe in range(len(self.sizes))]
        ) / sum(probe_hits.values())
        num_probes = int(np.searchsorted(recalls, recall)) + 1
        log(
            f"recall {recalls[num_probes - 1]:.3f} against brute force with {num_probes} of {len(self.sizes)} partitions"
        )
        return num_probes

    def search(self, queries: DataFrame, num_probes: int) -> DataFrame:
        """Return each query's top matches in its ``num_probes`` likeliest partitions; ``visit`` is the probe index."""
        router, sizes, k = self.router, self.sizes, self.k

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, logits in _iter_router_logits(batches, router):
                probe_order = np.argsort(-logits, axis=1, kind="stable")
                preceding_counts = (
                    np.cumsum(sizes[probe_order], axis=1) - sizes[probe_order]
                )
                should_probe = (np.arange(len(sizes)) < num_probes) | (
                    preceding_counts <= k
                )
                offsets = np.r_[0, np.cumsum(should_probe.sum(1))].astype(np.int32)
                yield batch.append_column(
                    "cells",
                    pa.ListArray.from_arrays(offsets, probe_order[should_probe]),
                )

        routed_queries = queries.mapInArrow(
            route_queries, f"{queries.schema.toDDL()}, cells array<bigint>"
        )
        routes = self.scratch.table(routed_queries, "routes")
        tile_matches = compare_in_tiles(
            routes.select(
                "vec_id", "embedding", F.posexplode("cells").alias("visit", CELL)
            ),
            self.members,
            "vec_id",
            lambda query_tile, candidate_tile: _rerank(query_tile, candidate_tile, k),
            "query_id bigint, vec_id bigint, score double, visit int",
            self.tile_rows,
        )
        return top_n_per_group(
            tile_matches, ["query_id"], [F.desc("score"), "vec_id"], k
        )


def _iter_router_logits(
    batches: Iterator[pa.RecordBatch], router: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for chunk in row_chunks(len(batch), max(router.shape)):
            yield batch[chunk], directions(batch[chunk]) @ router[:-1] + router[-1]


def _rerank(query_tile: pa.Table, candidate_tile: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates for each query by exact inner product, excluding self-matches."""
    query_ids = query_tile["vec_id"].to_numpy()
    candidate_ids = candidate_tile["vec_id"].to_numpy()
    queries = to_embedding_matrix(query_tile)
    candidates = to_embedding_matrix(candidate_tile)
    approx_scores = queries @ candidates.T
    not_self = query_ids[:, None] != candidate_ids
    approx_scores[~not_self] = -np.inf
    kth = max(len(candidates) - k, 0)
    tol = (
        1e-12
        * np.linalg.norm(queries, axis=1)
        * np.linalg.norm(candidates, axis=1).max()
    )
    rows, cols = np.nonzero(
        not_self
        & (
            approx_scores
            >= (np.partition(approx_scores, kth, axis=1)[:, kth] - tol)[:, None]
        )
    )
    # Matrix multiplication may round scores of identical vectors differently. Sum in a fixed order so that they tie.
    scores = sum(
        query[rows] * candidate[cols]
        for query, candidate in zip(queries.T, candidates.T)
    )
    order = np.lexsort((candidate_ids[cols], -scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    matches = {
        "query_id": query_ids[rows[top_k]],
        "vec_id": candidate_ids[cols[top_k]],
        "score": scores[top_k],
    }
    return pa.table(matches | {"visit": query_tile["visit"].take(rows[top_k])})


def _fit_router(
    vectors: DataFrame, count: int, plan: PartitionIndexConfig
) -> np.ndarray:
    """Train the softmax router and return its weights: one column per partition, with the biases in the last row."""
    sample = sample_unit_vectors(vectors, count, plan.sample_rows)
    graph = _build_knn_graph(
        vectors.sparkSession, sample, min(plan.graph_neighbours, len(sample))
    )
    levels = plan.levels(count)
    partition_ids = balanced_partition(graph, levels, np.random.default_rng(plan.seed))
    targets = np.zeros((len(sample), 1 << levels), np.float32)
    np.add.at(
        targets,
        (np.arange(len(sample))[:, None], partition_ids[graph]),
        1 / graph.shape[1],
    )

    # Scale to at most unit variance in every direction, so gradient descent is stable with a fixed learning rate.
    mean = sample.mean(0)
    scale = max(np.linalg.norm(sample - mean, 2) / math.sqrt(len(sample)), 1e-6)
    inputs = np.c_[(sample - mean) / scale, np.ones(len(sample))].astype(np.float32)
    weights = np.zeros((inputs.shape[1], 1 << levels), np.float32)
    velocity = np.zeros_like(weights)
    for _ in range(ROUTER_STEPS):
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(1, keepdims=True))
        velocity = 0.9 * velocity + inputs.T @ (
            targets - exp_logits / exp_logits.sum(1, keepdims=True)
        ) / len(sample)
        weights += 2 * velocity
    return np.r_[weights[:-1] / scale, [weights[-1] - mean @ weights[:-1] / scale]]


def _build_knn_graph(
    spark: SparkSession, sample: np.ndarray, degree: int
) -> np.ndarray:
    """Find the ``degree`` nearest neighbours of each row within the bounded sample, computed on the executors."""
    broadcast_sample = spark.sparkContext.broadcast(sample)

    def find_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = broadcast_sample.value
        for batch in batches:
            for chunk in row_chunks(len(batch), len(points)):
                cosines = points[batch["id"][chunk].to_numpy()] @ points.T
                yield batch[chunk].append_column(
                    "near",
                    to_list_array(np.argpartition(cosines, -degree)[:, -degree:]),
                )

    ids = spark.range(len(sample), numPartitions=get_task_slots(spark))
    return np.sort(
        to_numpy(
            ids.mapInArrow(find_neighbours, "id bigint, near array<bigint>")
            .toArrow()
            .sort_by("id")["near"]
        )
    )


def balanced_partition(
    graph: np.ndarray, levels: int, rng: np.random.Generator
) -> np.ndarray:
    """Split a graph, given as adjacency lists, into ``2 ** levels`` partitions whose sizes differ by at most one.

    Uses recursive spectral bisection. Each level splits every partition at the median of its slowest-mixing
    eigenvector, then refines the split at the median of the neighbour votes, which moves nodes to the side that
    holds more of their edges.
    """
    node_count = len(graph)
    sources = np.repeat(np.arange(node_count), graph.shape[1])
    left, right = np.r_[sources, graph.ravel()], np.r_[graph.ravel(), sources]
    partition_ids = np.zeros(node_count, np.int64)

    def partition_means(values: np.ndarray) -> np.ndarray:
        return (
            np.bincount(partition_ids, values)[partition_ids]
            / np.bincount(partition_ids)[partition_ids]
        )

    def neighbour_means(values: np.ndarray) -> np.ndarray:
        return np.bincount(left, values[right], node_count) / np.maximum(
            np.bincount(left, minlength=node_count), 1
        )

    def is_in_upper_half(values: np.ndarray) -> np.ndarray:
        ranks = np.argsort(np.lexsort((values, partition_ids)))
        return ranks > partition_means(ranks)

    for _ in range(levels):
        values = rng.standard_normal(node_count)
        for _ in range(POWER_ITERATIONS):
            values = neighbour_means(values - partition_means(values))
            values /= np.sqrt(partition_means(values**2)) + 1e-30
        for _ in range(REFINEMENTS):
            values = values / 2 + neighbour_means(is_in_upper_half(values) - 0.5)
        partition_ids = 2 * partition_ids + is_in_upper_half(values)
        same_partition = partition_ids[left] == partition_ids[right]
        left, right = left[same_partition], right[same_partition]
    return partition_ids
