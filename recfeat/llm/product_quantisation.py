"""Near-duplicate embedding detection with an IVF index of product-quantised residuals (after Jégou et al. 2011).

For unit vectors, a cosine threshold is equivalent to a Euclidean radius. Each vector is assigned to the inverted list
of its nearest coarse centroid, and its residual is encoded as the nearest codeword in each subspace. A query probes
the lists whose boundary is close enough, estimates distances to their codes with lookup tables, and reranks the
candidates that may lie within the radius by exact cosine similarity. Each code is stored with its quantisation error,
so the estimate causes no false negatives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recfeat.llm.components import connected_components, local_connected_components
from recfeat.llm.vectors import (
    directions,
    sample_unit_vectors,
    materialize_valid_vectors,
)
from recfeat.operators.clustering import (
    kmeans,
    nearest_centres,
    row_chunks,
    squared_distances,
)
from recfeat.operators.joins import join_lookup_tables
from recfeat.operators.tiles import CELL, compare_in_tiles
from recfeat.workspace import Scratch, materialize, get_shuffle_parallelism

CODEWORDS = 256
SAMPLES_PER_CENTRE = 24
ROUNDING_TOLERANCE = 1e-4
CODE_SCHEMA = (
    "list bigint, in_core boolean, code binary, error double, probes array<bigint>"
)


@dataclass(frozen=True)
class QuantisationConfig:
    """Index training and probing settings. ``sample_rows`` caps the driver-side sample, and so the number of lists.

    If two linked vectors are in different lists, one of them is within half the radius of the boundary between them.
    A vector probes up to ``sure_probes`` nearest lists within that distance, plus any others within the fraction
    ``reach`` of it. The default reach of 1 guarantees full recall. A smaller value probes fewer lists, but can miss
    a pair whose vectors are both far from the boundary.
    """

    sample_rows: int = 100_000
    subspace_width: int = 8
    sure_probes: int = 8
    reach: float = 1.0
    tile_rows: int = 1_500


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    plan: QuantisationConfig = QuantisationConfig(),
) -> DataFrame:
    """Cluster rows by linking ``embedding`` vectors with a cosine similarity of at least ``threshold``, in (0, 1].

    Returns one row per ``vec_id`` with ``n_links`` (the number of linked vectors), ``component_id`` (the smallest
    id in its connected component) and ``kept`` (true for the vector with that id). Identical vectors are all linked
    to each other, but are deduplicated before the search.

    Vectors filtered out by ``materialize_valid_vectors`` have no links. Rows with a null id and extra columns are
    ignored. Empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    ids = embeddings.select(F.col("vec_id").cast("long")).dropna().distinct()
    with Scratch(embeddings.sparkSession) as scratch:
        vectors, count = materialize_valid_vectors(embeddings, scratch)
        singletons = ids.selectExpr("vec_id", "0L AS n_links", "vec_id AS component_id")
        clustered = ids.join(
            (
                _cluster_vectors(vectors, threshold, plan, scratch)
                if count
                else singletons
            ),
            "vec_id",
            "left",
        ).select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
        return materialize(
            clustered.withColumn("kept", F.col("vec_id") == F.col("component_id")),
            "vector-groups",
        )


@dataclass(frozen=True)
class _Quantiser:
    """An IVF-PQ quantiser: coarse centroids and one residual codebook per subspace."""

    centres: np.ndarray
    codebooks: list[tuple[slice, np.ndarray]]
    threshold: float
    plan: QuantisationConfig

    @classmethod
    def fit(
        cls, vectors: DataFrame, threshold: float, plan: QuantisationConfig
    ) -> "_Quantiser":
        count = vectors.count()
        n_lists = max(1, min(math.isqrt(count), plan.sample_rows // SAMPLES_PER_CENTRE))
        sample = sample_unit_vectors(
            vectors,
            count,
            min(plan.sample_rows, SAMPLES_PER_CENTRE * max(n_lists, CODEWORDS)),
        )
        # Drop near-duplicate seeds so a dense cluster gets one centroid and one core, even if it dominates the sample.
        seeds = sample[:n_lists]
        centroids = kmeans(
            sample, seeds[~np.tril(seeds @ seeds.T >= threshold, -1).any(1)]
        )
        residuals = (sample - centroids[nearest_centres(sample, centroids)])[
            : SAMPLES_PER_CENTRE * CODEWORDS
        ]
        subspaces = [
            slice(start, start + plan.subspace_width)
            for start in range(0, sample.shape[1], plan.subspace_width)
        ]
        codebooks = [
            (subspace, kmeans(residuals[:, subspace], residuals[:CODEWORDS, subspace]))
            for subspace in subspaces
        ]
        return cls(centroids.astype(np.float64), codebooks, threshold, plan)

    @property
    def radius(self) -> float:
        return math.sqrt(2 - 2 * self.threshold) + ROUNDING_TOLERANCE

    def encode(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Add the ``CODE_SCHEMA`` columns. A list's core is the region within half the threshold angle of its centroid."""
        vectors = directions(batch)
        distances = squared_distances(vectors, self.centres)
        list_ids = distances.argmin(1)
        assigned_centroids = self.centres[list_ids]
        in_core = (vectors * assigned_centroids).sum(1) > (
            math.sqrt((1 + self.threshold) / 2) + 1e-9
        ) * np.linalg.norm(assigned_centroids, axis=1)

        centroid_distances = np.sqrt(
            squared_distances(assigned_centroids, self.centres)
        )
        boundary_distances = (distances - distances.min(1, keepdims=True)) / np.maximum(
            2 * centroid_distances, 1e-12
        )
        kth = min(self.plan.sure_probes, len(self.centres)) - 1
        cutoffs = np.clip(
            np.partition(boundary_distances, kth)[:, kth],
            self.plan.reach * self.radius / 2,
            self.radius / 2,
        )
        probe_mask = boundary_distances <= cutoffs[:, None]
        probes = pa.ListArray.from_arrays(
            np.r_[0, np.cumsum(probe_mask.sum(1))].astype(np.int32),
            np.nonzero(probe_mask)[1],
        )

        residuals = vectors - assigned_centroids
        codes = np.empty((len(vectors), len(self.codebooks)), np.uint8)
        for i, (subspace, codebook) in enumerate(self.codebooks):
            codes[:, i] = nearest_centres(residuals[:, subspace], codebook)
            residuals[:, subspace] -= codebook[codes[:, i]]
        code_columns = [
            list_ids,
            in_core,
            [code.tobytes() for code in codes],
            np.linalg.norm(residuals, axis=1),
            probes,
        ]
        names = [column.split()[0] for column in CODE_SCHEMA.split(",")]
        return pa.record_batch(
            [*batch.columns, *code_columns], names=[*batch.column_names, *names]
        )

    def compare(self, queries: pa.Table, members: pa.Table) -> pa.Table:
        """Return ``n_links`` and a component representative, ``other``, for each vector with links in a tile."""
        query_vectors = directions(queries)
        residuals = (query_vectors - self.centres[members["list"][0].as_py()]).astype(
            np.float32
        )
        codes = np.frombuffer(b"".join(members["code"].to_pylist()), np.uint8).reshape(
            len(members), -1
        )
        approx_distances = np.zeros((len(members), len(queries)), np.float32)
        for codewords, (subspace, codebook) in zip(codes.T, self.codebooks):
            approx_distances += squared_distances(codebook, residuals[:, subspace])[
                codewords
            ]
        cutoffs = (self.radius + members["error"].to_numpy()[:, None]) ** 2
        candidate_mask = (approx_distances <= cutoffs) & _is_canonical_pair(
            queries, members
        )

        member_idx = np.flatnonzero(candidate_mask.any(1))
        query_idx = np.flatnonzero(candidate_mask.any(0))
        link_mask = candidate_mask[np.ix_(member_idx, query_idx)] & (
            directions(members)[member_idx] @ query_vectors[query_idx].T
            >= self.threshold
        )
        ids = np.r_[
            members["vec_id"].to_numpy()[member_idx],
            queries["vec_id"].to_numpy()[query_idx],
        ]
        link_counts = np.r_[
            link_mask @ queries["copies"].to_numpy()[query_idx],
            members["copies"].to_numpy()[member_idx] @ link_mask,
        ]
        left, right = np.nonzero(link_mask)
        component_ids = ids[
            local_connected_components(left, right + len(member_idx), len(ids))
        ]
        return pa.table(
            {"vec_id": ids, "n_links": link_counts, "other": component_ids}
        ).filter(pa.array(link_counts > 0))


def _is_canonical_pair(queries: pa.Table, members: pa.Table) -> np.ndarray:
    """Return a mask that deduplicates pairs probing each other's lists, keeping the one with the smaller query id."""
    query_lists, query_list_idx = np.unique(
        queries["list"].to_numpy(), return_inverse=True
    )
    probes = members["probes"].combine_chunks()
    member_idx = pc.list_parent_indices(probes).to_numpy()
    probed_lists = probes.flatten().to_numpy()
    is_query_list = np.isin(probed_lists, query_lists)
    is_reciprocal = np.zeros((len(members), len(query_lists)), bool)
    is_reciprocal[
        member_idx[is_query_list],
        np.searchsorted(query_lists, probed_lists[is_query_list]),
    ] = True
    return ~is_reciprocal[:, query_list_idx] | (
        queries["vec_id"].to_numpy() < members["vec_id"].to_numpy()[:, None]
    )


def _cluster_vectors(
    vectors: DataFrame, threshold: float, plan: QuantisationConfig, scratch: Scratch
) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for each valid vector that has at least one link."""
    grouped = vectors.groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
    )
    distinct_vectors = scratch.table(
        grouped.repartition(get_shuffle_parallelism(vectors.sparkSession), "vec_id"),
        "different-vectors",
    )
    duplicated_vectors = distinct_vectors.filter("copies > 1")
    similarity_links = _find_links(
        distinct_vectors, _Quantiser.fit(distinct_vectors, threshold, plan), scratch
    )
    links = scratch.table(
        similarity_links.union(
            duplicated_vectors.select("vec_id", F.col("copies") - 1, "vec_id")
        ),
        "link-counts",
    )

    components = connected_components(
        links.select("vec_id", "other"), scratch
    ).withColumnRenamed("node", "vec_id")
    results = (
        links.groupBy("vec_id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "vec_id")
    )
    duplicate_lookup = (
        duplicated_vectors.drop("copies")
        .join(results, "vec_id")
        .withColumnRenamed("vec_id", "first")
    )
    duplicates = join_lookup_tables(
        vectors,
        "embedding",
        scratch.table(duplicate_lookup, "repeated-vectors"),
        how="inner",
    )
    return results.union(duplicates.filter("vec_id != first").select(*results.columns))


def _find_links(
    vectors: DataFrame, quantiser: _Quantiser, scratch: Scratch
) -> DataFrame:
    """Return partial link counts per vector, each with the id of a vector in the same component as ``other``.

    Vectors in the same core are guaranteed to be linked, so those links are counted without pairwise comparison.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in row_chunks(
                len(batch), 2 * max(*quantiser.centres.shape, CODEWORDS)
            ):
                yield quantiser.encode(batch[chunk])

    encoded = scratch.table(
        vectors.mapInArrow(encode_batches, f"{vectors.schema.toDDL()}, {CODE_SCHEMA}"),
        "codes",
    )
    core_vectors = encoded.filter("in_core").select("list", "vec_id", "copies")
    # Safe to broadcast: one row per list, and the sample size bounds the number of lists.
    core_stats = core_vectors.groupBy("list").agg(
        F.sum("copies").alias("total"), F.min("vec_id").alias("other")
    )
    core_links = core_vectors.join(F.broadcast(core_stats), "list").selectExpr(
        "vec_id", "total - copies AS n_links", "other"
    )

    # Split each list into two cells: core and non-core vectors.
    assigned_cell = 2 * F.col("list") + F.col("in_core").cast("long")
    probed_cells = F.flatten(
        F.transform("probes", lambda list_id: F.array(2 * list_id, 2 * list_id + 1))
    )
    queries = encoded.withColumn(CELL, F.explode(probed_cells)).filter(
        ~F.col("in_core") | (F.col(CELL) != assigned_cell)
    )
    tile_links = compare_in_tiles(
        queries.select(CELL, "vec_id", "embedding", "copies", "list"),
        encoded.withColumn(CELL, assigned_cell),
        "vec_id",
        quantiser.compare,
        "vec_id bigint, n_links bigint, other bigint",
        quantiser.plan.tile_rows,
    )
    return tile_links.union(core_links.filter("n_links > 0"))
