"""Connected components by randomised contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recfeat.functions.draws import random_long
from recfeat.operators.joins import join_lookup_tables
from recfeat.settings import IntSetting
from recfeat.workspace import Scratch

# Maximum number of edges that a task contracts at once.
MAX_CONTRACTED_EDGES = IntSetting("spark.recfeat.contractedLinks", 500_000)


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``node`` in the two id columns of ``edges`` with its component's smallest id, as ``component_id``.

    Each task contracts its edges into stars centred on the nodes with the lowest random priority. Stars that
    share a node are connected in the next, smaller graph. A high-degree node is contracted in every partition that
    holds its edges, and even a path graph converges in a logarithmic number of iterations.
    """
    limit = MAX_CONTRACTED_EDGES.of(edges.sparkSession)
    edges = scratch.table(edges.toDF("left", "right"), "links")
    levels: list[DataFrame] = []
    while (edge_count := edges.count()) or not levels:
        prioritised = edges.withColumns(
            {f"{end}_draw": random_long(len(levels), end) for end in ("left", "right")}
        )
        stars = scratch.table(
            _contract_to_stars(
                prioritised.coalesce(math.ceil(edge_count / limit) or 1), limit
            ),
            "stars",
        )
        if edge_count <= limit:
            levels.append(stars)
            break
        best_centre = F.min(F.struct(random_long(len(levels), "centre"), "centre"))[
            "centre"
        ]
        levels.append(
            scratch.table(
                stars.groupBy("node").agg(best_centre.alias("centre")), "centres"
            )
        )
        centre_pairs = stars.withColumnRenamed("centre", "left").join(
            levels[-1].withColumnRenamed("centre", "right"), "node"
        )
        edges = scratch.table(
            centre_pairs.filter("left != right").select("left", "right").distinct(),
            "links",
        )

    labels = levels.pop()
    for level in reversed(levels):
        with_parents = join_lookup_tables(
            level, "centre", labels.toDF("centre", "above")
        )
        labels = scratch.table(
            with_parents.select("node", F.coalesce("above", "centre").alias("centre")),
            "labels",
        )
    component_ids = labels.groupBy("centre").agg(F.min("node").alias("component_id"))
    return scratch.table(
        join_lookup_tables(labels, "centre", component_ids).drop("centre"), "components"
    )


def local_connected_components(
    left: np.ndarray, right: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the smallest reachable node for each node from 0 to ``node_count`` - 1, computed within one task."""
    roots = np.arange(node_count)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots


def _contract_to_stars(edges: DataFrame, limit: int) -> DataFrame:
    def contract(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        left, right, left_priority, right_priority = (
            col.to_numpy() for col in pa.Table.from_batches(buffer).columns
        )
        nodes, first_indices, endpoints = np.unique(
            np.r_[left, right], return_index=True, return_inverse=True
        )
        priority_order = np.argsort(np.r_[left_priority, right_priority][first_indices])
        roots = local_connected_components(
            *np.argsort(priority_order)[endpoints].reshape(2, -1), len(nodes)
        )
        return pa.record_batch(
            {"node": nodes[priority_order], "centre": nodes[priority_order][roots]}
        )

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            for start in range(0, len(batch), limit):
                buffer.append(batch.slice(start, limit))
                if sum(map(len, buffer)) >= limit:
                    yield contract(buffer)
                    buffer = []
        if buffer:
            yield contract(buffer)

    return edges.mapInArrow(contract_batches, "node bigint, centre bigint")
