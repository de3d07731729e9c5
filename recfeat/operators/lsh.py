"""Random-projection locality-sensitive hashing (LSH): nearby vectors tend to share buckets."""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recfeat.functions.draws import DEFAULT_SEED
from recfeat.functions.vectors import EMBEDDING_SIZE, dot
from recfeat.operators.embeddings import filter_valid_embeddings
from recfeat.operators.similarity import nearest_to_probe
from recfeat.sources.tables import write_table


@dataclass(frozen=True)
class ProjectionHash:
    """LSH tables that each project a vector onto a random direction and assign it to a fixed-width bucket."""

    tables: int = 3
    bucket_length: float = 0.1
    seed: int = DEFAULT_SEED

    @property
    def directions(self) -> dict[str, list[float]]:
        """The unit projection vector of each hash table, keyed by bucket column name."""
        random_vectors = np.random.default_rng(self.seed).normal(
            size=(self.tables, EMBEDDING_SIZE)
        )
        return {
            f"bucket{i}": (row / np.linalg.norm(row)).tolist()
            for i, row in enumerate(random_vectors, 1)
        }

    def index(self, embeddings_df: DataFrame) -> DataFrame:
        """Return the valid embeddings with one bucket column per hash table."""
        return filter_valid_embeddings(embeddings_df).withColumns(
            {
                name: F.floor(dot("embedding", direction) / self.bucket_length)
                for name, direction in self.directions.items()
            }
        )

    def write_index(self, embeddings_df: DataFrame, path: str) -> DataFrame:
        """Write the index sorted by bucket so that searches can skip most files, and return the stored table."""
        return write_table(
            self.index(embeddings_df).orderBy(*self.directions, "movie_id"), path
        )

    def bucket_rows(self, index_df: DataFrame) -> DataFrame:
        """Unpivot the index to one row per movie and hash table, including the table's projection vector."""
        table_structs = [
            F.struct(
                F.lit(table_no).alias("table_no"),
                F.lit(direction).alias("direction"),
                F.col(name).alias("bucket"),
            )
            for table_no, (name, direction) in enumerate(self.directions.items(), 1)
        ]
        return index_df.select("movie_id", F.inline(F.array(*table_structs)))

    def nearest(
        self, index_df: DataFrame, query_vector: Sequence[float], k: int
    ) -> DataFrame:
        """Find the ``k`` nearest neighbors in a stored index, using predicate pushdown on the bucket columns.

        Candidates from the query vector's own buckets set the search radius. Projection never increases
        distance, so the buckets within that radius contain every closer movie.
        """
        shares_bucket = reduce(operator.or_, self._within(query_vector, 0.0))
        candidates = nearest_to_probe(
            index_df.filter(shares_bucket), query_vector, k
        ).collect()
        if len(candidates) == k:
            index_df = index_df.filter(
                reduce(
                    operator.and_,
                    self._within(query_vector, candidates[-1].distance + 1e-9),
                )
            )
        return nearest_to_probe(index_df, query_vector, k)

    def _within(self, query_vector: Sequence[float], radius: float) -> list[Column]:
        """Build one predicate per hash table, matching buckets within ``radius`` of the query's projection."""
        conditions = []
        for name, direction in self.directions.items():
            projection = float(np.dot(direction, query_vector))
            low, high = (
                math.floor(bound / self.bucket_length)
                for bound in (projection - radius, projection + radius)
            )
            conditions.append(F.col(name).between(low, high))
        return conditions
