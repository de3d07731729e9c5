"""Pairwise comparison of queries and candidates within each cell, tiled to bound task size."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from recfeat.arrow import to_numpy
from recfeat.workspace import numbered_groups, get_task_slots

CELL = "cell"
# Smaller query blocks improve parallelism, but each needs a copy of the candidates. This floor limits replication.
MIN_QUERIES_PER_BLOCK = 1_000


def compare_in_tiles(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    key_col: str,
    compare_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    block_size: int,
    max_queries_per_block: int | None = None,
) -> DataFrame:
    """Apply ``compare_fn(queries, candidates)``, covering each query-candidate pair in a ``cell`` exactly once.

    Each cell's queries and candidates are hash-partitioned by ``key_col`` into blocks of up to roughly
    ``block_size`` rows. A tile pairs one query block with one candidate block, so even a skewed cell is spread
    over tasks with bounded memory. The caller must bound the number of cells and should materialize both
    inputs, which are read twice. ``max_queries_per_block`` further limits the query block size.
    """
    spark = candidates_df.sparkSession
    tagged_df = queries_df.select(CELL, F.lit(True).alias("visits")).union(
        candidates_df.select(CELL, F.lit(False))
    )
    cell_counts = (
        tagged_df.groupBy(CELL)
        .agg(F.count_if("visits"), F.count_if(~F.col("visits")))
        .toArrow()
        .sort_by(CELL)
    )
    cells, query_counts, candidate_counts = map(to_numpy, cell_counts.columns)
    queries_per_slot = max(
        MIN_QUERIES_PER_BLOCK, -(-query_counts.sum() // get_task_slots(spark))
    )
    query_block_size = min(
        block_size, max_queries_per_block or block_size, queries_per_slot
    )
    query_blocks = -(-query_counts // query_block_size)
    candidate_blocks = -(-candidate_counts // block_size)
    tiles = query_blocks * candidate_blocks
    layout = pa.table(
        {
            CELL: cells,
            "_lanes": query_blocks,
            "_blocks": candidate_blocks,
            "_first": np.cumsum(tiles) - tiles,
        }
    )
    layout_df = F.broadcast(spark.createDataFrame(layout.filter(tiles > 0)))

    def group_by_tile(
        df: DataFrame, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        replicated_df = (
            df.join(layout_df, CELL)
            .withColumn(hash_axis, F.pmod(F.xxhash64(key_col), F.col(f"{hash_axis}s")))
            .withColumn(
                replicate_axis,
                F.explode(F.sequence(F.lit(0), F.col(f"{replicate_axis}s") - 1)),
            )
        )
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        aliased_cols = [F.col(name).alias(name) for name in df.columns]
        tiled_df = replicated_df.select(
            *aliased_cols, F.expr("_first + _lane * _blocks + _block").alias("_tile")
        )
        return numbered_groups(tiled_df, "_tile", int(tiles.sum()) or 1)

    def compare_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        return compare_fn(left, right) if len(left) and len(right) else pa.table({})

    cogrouped = group_by_tile(queries_df, "_lane", "_block").cogroup(
        group_by_tile(candidates_df, "_block", "_lane")
    )
    return cogrouped.applyInArrow(compare_tile, schema)
