"""Shared helpers for embedding operators: vector validation, and sampling for index training."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recfeat.arrow import to_numpy
from recfeat.operators.ordering import bounded_sample
from recfeat.workspace import Scratch


def materialize_valid_vectors(
    embeddings: DataFrame, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Materialize ``vec_id`` and ``embedding`` for the valid rows, and return them with their count.

    Drops null ids and vectors that are null, empty or all zeros, contain a null or non-finite value, or do not have
    the most common dimension. Rows are deduplicated by id, keeping the valid vector that sorts last.
    """
    vector = F.col("embedding")
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    # NaN sorts above infinity.
    is_finite = (
        (min_value > -math.inf)
        & (max_value < math.inf)
        & (F.size(F.array_compact(vector)) == F.size(vector))
    )
    valid = embeddings.filter(
        F.col("vec_id").isNotNull() & is_finite & ((min_value != 0) | (max_value != 0))
    )
    deduplicated = valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(vector).alias("embedding")
    )
    vectors = scratch.table(deduplicated, "vectors")
    dimension_counts = vectors.groupBy(F.size(vector).alias("length")).count()
    dimension, count = dimension_counts.orderBy(F.desc("count"), "length").first() or (
        0,
        0,
    )
    return vectors.filter(F.size(vector) == dimension), count


def to_embedding_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the ``embedding`` column as a float64 matrix."""
    return to_numpy(batch["embedding"]).astype(np.float64)


def directions(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return the L2-normalized embeddings."""
    vectors = to_embedding_matrix(batch)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def sample_unit_vectors(vectors: DataFrame, total_count: int, limit: int) -> np.ndarray:
    """Sample up to ``limit`` of the ``total_count`` vectors, L2-normalized and in a reproducible random order."""
    return directions(
        bounded_sample(vectors, "vec_id", limit, total_count).toArrow()
    ).astype(np.float32)
