"""User and movie factors learned from labelled pairs by alternating least squares (ALS).

Pairs are partitioned once into user blocks and once into movie blocks, and are never reshuffled. Each step shuffles
only factor vectors, one copy per block that needs them. An id's normal equations are a sum over its pairs, so skewed
ids are salted across all blocks and their partial sums merged. Each id gets a single, exact solution.
"""

import math
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from recfeat.arrow import to_list_array, to_numpy
from recfeat.functions.draws import DEFAULT_SEED, random_fraction
from recfeat.functions.vectors import EMBEDDING_SIZE, aggregate_elements, zeros_if_null
from recfeat.operators.clustering import row_chunks
from recfeat.operators.joins import estimate_hot_key_fanouts
from recfeat.sources.tables import write_table
from recfeat.workspace import (
    Scratch,
    run_concurrently,
    numbered_groups,
    checkpoint_groups,
)

USER, MOVIE = "user_id", "movie_id"
TABLES = {USER: "user_vectors", MOVIE: "movie_vectors"}
FACTOR_COLUMNS = [f"factor{index}" for index in range(EMBEDDING_SIZE)]
# Extra confidence weight of a positive pair over an unrated one in implicit-feedback mode.
LIKE_CONFIDENCE = 1.0
BLOCK_PAIRS, MIN_BLOCKS = 16_000_000, 8
IDS_PER_BATCH = 4_096
UPPER_TRIANGLE_INDICES = np.triu_indices(EMBEDDING_SIZE)
# Packed normal equations for one id: the Gram matrix's upper triangle, the right-hand side and the pair count.
EQUATION_WIDTH = len(UPPER_TRIANGLE_INDICES[0]) + EMBEDDING_SIZE + 1
# ``readers`` lists the blocks on the other side that contain one of the id's pairs.
FACTOR_SCHEMA = "id bigint, readers array<int>, embedding array<float>"


def train_als(
    pairs: DataFrame,
    output_dir: str,
    implicit: bool = False,
    iterations: int = 5,
    regularization: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> list[DataFrame]:
    """Train user and movie factors, write them to ``user_vectors`` and ``movie_vectors``, and return both tables.

    Their dot product predicts a pair's ``label``. With ``implicit``, unrated pairs are treated as negatives (Hu et
    al., 2008), which suits retrieval over the full catalog. In that mode, movies with no positives get the zero
    vector, and users with no positives get the mean of the other users' vectors.
    """
    spark = pairs.sparkSession
    with Scratch(spark) as scratch:
        pairs = scratch.table(pairs.select(USER, MOVIE, "label"), "pairs")
        training_pairs = (pairs.where("label = 1") if implicit else pairs).dropna(
            subset=[USER, MOVIE]
        )
        blocks = _Blocks(training_pairs.fillna({"label": 0}))
        initial_embedding = F.array(
            *[random_fraction(f"{seed} {name}", "id") - 0.5 for name in FACTOR_COLUMNS]
        )
        materialized = {
            USER: scratch.table(
                blocks.users.withColumn("embedding", initial_embedding), "factors"
            )
        }
        fixed, factors = materialized[USER], {}
        for side in [MOVIE, USER] * iterations:
            global_gram = None
            if implicit:
                global_gram = np.nan_to_num(
                    np.array(
                        _with_factor_columns(fixed)
                        .select(_sum_outer_products())
                        .first()[0],
                        float,
                    )
                )
            solved = scratch.table(
                blocks.solve(side, fixed, regularization, global_gram), "factors"
            )
            if side in materialized:
                scratch.drop(materialized[side])
            fixed = solved.where("equations IS NULL").drop("equations")
            if blocks.hot_ids[side]:
                fixed = fixed.union(
                    _merge_and_solve_equations(
                        solved.where("equations IS NOT NULL"),
                        regularization,
                        global_gram,
                    )
                )
            materialized[side], factors[side] = solved, fixed.select(
                F.col("id").alias(side), "embedding"
            )

        def write_factors(side: str) -> DataFrame:
            vectors = pairs.select(side).distinct().join(factors[side], side, "left")
            embedding = zeros_if_null("embedding")
            if side == USER:
                mean_embedding = factors[side].select(
                    F.when(F.count("*") > 0, aggregate_elements("avg", "embedding"))
                )
                embedding = F.coalesce(
                    "embedding", mean_embedding.scalar().cast("array<float>"), embedding
                )
            return write_table(
                vectors.withColumn("embedding", embedding),
                f"{output_dir}/{TABLES[side]}.parquet",
            )

        return run_concurrently(
            spark, lambda: write_factors(USER), lambda: write_factors(MOVIE)
        )


class _Blocks:
    """Pairs partitioned into user and movie blocks, each with one row of ``partners`` and ``labels`` per id."""

    def __init__(self, pairs: DataFrame) -> None:
        self.count = max(MIN_BLOCKS, math.ceil(pairs.count() / BLOCK_PAIRS))
        self.hot_ids = {side: _find_skewed_ids(pairs, side) for side in TABLES}
        self._stored = {
            USER: self._store(pairs, USER, MOVIE),
            MOVIE: self._store(pairs, MOVIE, USER),
        }
        user_routes = pairs.select(
            F.col(USER).alias("id"), self._block(MOVIE).alias("reader")
        ).distinct()
        self.users = (
            user_routes.repartition("id")
            .groupBy("id")
            .agg(F.collect_list("reader").alias("readers"))
        )

    def solve(
        self,
        side: str,
        fixed: DataFrame,
        regularization: float,
        global_gram: np.ndarray | None,
    ) -> DataFrame:
        """Solve one side's factors given the other's ``fixed`` factors, emitting partial ``equations`` for hot ids."""

        def solve_block(block: pa.Table, fixed_factors: pa.Table) -> pa.Table:
            ids = pd.Index(to_numpy(fixed_factors["id"]))
            vectors = to_numpy(fixed_factors["embedding"])
            results = []
            for batch in block.to_batches(max_chunksize=IDS_PER_BATCH):
                equations = _build_normal_equations(batch, ids, vectors)
                embedding = to_list_array(
                    _solve_normal_equations(equations, regularization, global_gram)
                )
                partial_sums = to_list_array(
                    equations, is_null=~to_numpy(batch["is_hot"])
                )
                readers = batch["readers"].cast(pa.list_(pa.int32()))
                solved = {
                    "id": batch["id"],
                    "readers": readers,
                    "embedding": embedding,
                    "equations": partial_sums,
                }
                results.append(pa.record_batch(solved))
            return pa.Table.from_batches(results)

        replicated_factors = fixed.select(
            "id", "embedding", F.explode("readers").alias("reader")
        )
        cogrouped = self._stored[side].cogroup(
            numbered_groups(replicated_factors, "reader", self.count)
        )
        return cogrouped.applyInArrow(
            solve_block, f"{FACTOR_SCHEMA}, equations array<double>"
        )

    def _block(self, side: str) -> Column:
        key_hash = F.when(
            F.col(side).isin(self.hot_ids[side]), F.xxhash64(USER, MOVIE)
        ).otherwise(F.xxhash64(side))
        return F.pmod(key_hash, F.lit(self.count)).cast("int")

    def _store(self, pairs: DataFrame, side: str, other_side: str) -> GroupedData:
        partitioned = pairs.withColumn("block", self._block(side)).repartition(
            side, "block"
        )
        aggregated = partitioned.groupBy(side, "block").agg(
            F.sort_array(F.collect_list(F.struct(other_side, "label"))).alias("pairs"),
            F.collect_set(self._block(other_side)).alias("readers"),
        )
        block_rows = aggregated.select(
            "block",
            F.col(side).cast("bigint").alias("id"),
            "readers",
            F.col(side).isin(self.hot_ids[side]).alias("is_hot"),
            F.col(f"pairs.{other_side}").alias("partners"),
            F.col("pairs.label").alias("labels"),
        )
        return checkpoint_groups(block_rows, "block", self.count)


def _find_skewed_ids(pairs: DataFrame, side: str) -> list[int]:
    """Return the ids with a disproportionate share of the pairs. There are at most a few per shuffle task."""
    fanouts = estimate_hot_key_fanouts(pairs.select(side), side)
    return [] if fanouts is None else [row[side] for row in fanouts.collect()]


def _build_normal_equations(
    batch: pa.RecordBatch, ids: pd.Index, vectors: np.ndarray
) -> np.ndarray:
    """Build the packed normal equations for each row of ``batch`` from the other side's ``ids`` and ``vectors``."""
    row_indices = to_numpy(batch["partners"].value_parent_indices())
    other_ids, labels = (
        to_numpy(batch[name].flatten()) for name in ("partners", "labels")
    )
    equations = np.zeros((len(batch), EQUATION_WIDTH))
    equations[:, -1] = to_numpy(batch["partners"].value_lengths())
    for chunk in row_chunks(len(row_indices), EQUATION_WIDTH):
        factors = np.ascontiguousarray(
            vectors[ids.get_indexer(other_ids[chunk])].T, float
        )
        row_starts = np.flatnonzero(np.diff(row_indices[chunk], prepend=-1))
        operands = [
            *combinations_with_replacement(factors, 2),
            *((factor, labels[chunk]) for factor in factors),
        ]
        sums = [np.add.reduceat(left * right, row_starts) for left, right in operands]
        equations[row_indices[chunk][row_starts], :-1] += np.column_stack(sums)
    return equations


def _solve_normal_equations(
    equations: np.ndarray, regularization: float, global_gram: np.ndarray | None
) -> np.ndarray:
    """Solve each row's equations. For implicit feedback, ``global_gram`` is the other side's packed Gram matrix."""
    gram, rhs, counts = np.split(
        equations, [len(UPPER_TRIANGLE_INDICES[0]), EQUATION_WIDTH - 1], axis=1
    )
    if global_gram is not None:
        gram = global_gram + LIKE_CONFIDENCE * gram
        rhs = (1 + LIKE_CONFIDENCE) * rhs
    matrices = np.zeros((len(equations), EMBEDDING_SIZE, EMBEDDING_SIZE))
    matrices[:, UPPER_TRIANGLE_INDICES[0], UPPER_TRIANGLE_INDICES[1]] = matrices[
        :, UPPER_TRIANGLE_INDICES[1], UPPER_TRIANGLE_INDICES[0]
    ] = gram
    matrices += regularization * counts[..., None] * np.eye(EMBEDDING_SIZE)
    return np.linalg.solve(matrices, rhs[..., None])[..., 0].astype(np.float32)


def _merge_and_solve_equations(
    partial_sums: DataFrame, regularization: float, global_gram: np.ndarray | None
) -> DataFrame:
    """Sum each id's partial ``equations`` across blocks and solve for its factor vector."""

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _solve_normal_equations(
                to_numpy(batch["equations"]), regularization, global_gram
            )
            yield batch.drop_columns("equations").append_column(
                "embedding", to_list_array(vectors)
            )

    merged = partial_sums.groupBy("id").agg(
        F.array_distinct(F.flatten(F.collect_list("readers"))).alias("readers"),
        aggregate_elements("sum", "equations", EQUATION_WIDTH).alias("equations"),
    )
    return merged.mapInArrow(solve_batches, FACTOR_SCHEMA)


def _with_factor_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *[
            f"nvl(double(get(embedding, {i})), 0D) AS {name}"
            for i, name in enumerate(FACTOR_COLUMNS)
        ],
    )


def _sum_outer_products() -> Column:
    """Sum the factors' outer products, returning the Gram matrix's upper triangle in row-major order."""
    sums = [
        f"sum({left} * {right})"
        for left, right in combinations_with_replacement(FACTOR_COLUMNS, 2)
    ]
    return F.expr(f"array({', '.join(sums)})").alias("outer")
