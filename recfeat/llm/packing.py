"""Pack tokenised documents into training sequences with bulk-synchronous best-fit bin packing.

Each superstep range-sorts the pending pieces and the gaps (free space in open sequences) by descending size. In that
order, each gap is pushed onto a stack and each piece pops the top one: the smallest gap that fits and was not taken by
a larger piece. The stack height is a prefix sum, which each range partition continues from the totals of the preceding
ones, and pieces are matched to gaps by grouping on that height. Equal-sized pieces competing for a gap get consecutive
heights by rank. The gap sizes are then updated, and the next superstep places the remaining pieces.
"""

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recfeat.functions.hints import bind_once
from recfeat.llm.bpe import ID_TYPE
from recfeat.operators.ordering import ROW_BITS
from recfeat.workspace import Scratch, materialize

MAX_SEQUENCE_LENGTH = 2048
# Number of initial supersteps that open only half the required sequences. Sequences then fill up at different times,
# so gap sizes vary enough for the final short pieces to fit exactly.
STAGGERED_SUPERSTEPS = 2


def split_into_pieces(
    encoded_docs: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH, eos_id: int = 0
) -> DataFrame:
    """Append ``eos_id`` to each document's ``ids`` and split only the documents that exceed ``capacity``.

    Returns ``doc_id``, the zero-based ``piece`` index, ``start``, ``length`` and ``ids``. Only a document's first piece
    can be shorter than ``capacity``. Null or empty ids produce one piece containing ``eos_id``. Each row is treated
    as a separate document, even if it is a duplicate or its ``doc_id`` is null. Other columns are ignored.
    """
    bytes_per_token = ID_TYPE.itemsize

    def split_ids(ids: Column) -> Column:
        n_tokens = (F.length(ids) / bytes_per_token).cast("int")

        def build_piece(end: Column, index: Column) -> Column:
            start = F.greatest(end - capacity, F.lit(0))
            return F.struct(
                index.alias("piece"),
                start.cast("long").alias("start"),
                (end - start).cast("long").alias("length"),
                F.substring(
                    ids, start * bytes_per_token + 1, (end - start) * bytes_per_token
                ).alias("ids"),
            )

        return F.transform(
            F.sequence((n_tokens - 1) % capacity + 1, n_tokens, F.lit(capacity)),
            build_piece,
        )

    ids_with_eos = F.concat(
        F.coalesce("ids", F.lit(b"")), F.lit(np.array(eos_id, ID_TYPE).tobytes())
    )
    return encoded_docs.select("doc_id", F.inline(bind_once(ids_with_eos, split_ids)))


def pack(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Pack rows by ``length``, adding ``sequence_id`` and ``offset``. Each sequence is filled contiguously from 0.

    All input columns are kept, except that existing columns with these two names are replaced. Ties are broken
    by input order, and duplicate rows are packed separately. Rows whose length is null, below 1 or above
    ``capacity`` get nulls in both columns. Empty input returns an empty result.
    """
    spark = pieces.sparkSession
    with_row_ids = pieces.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("id"),
        F.col("length").cast("long").alias("size"),
        F.struct("*").alias("row"),
    )
    items = materialize(with_row_ids, "pieces")
    # A full-length piece uses its row id as its sequence id, so the other sequence ids start after the largest row id.
    next_sequence_id = (items.agg(F.max("id")).first()[0] or 0) + 1
    assignment_dfs = [
        items.filter(F.col("size") == capacity).selectExpr(
            "id", "id AS sequence_id", "0L AS offset"
        )
    ]
    with Scratch(spark) as scratch:
        pending = items.filter(F.col("size").between(1, capacity - 1))
        state = _range_sort(
            pending.selectExpr("id", "size", "true AS is_piece", "false AS done"),
            scratch,
        )
        while (runs := _count_runs(state))["is_piece"].any():
            n_required = _min_new_sequences(runs, capacity)
            n_new = (
                math.ceil(n_required / 2)
                if len(assignment_dfs) <= STAGGERED_SUPERSTEPS
                else n_required
            )
            new_sequences = spark.range(next_sequence_id, next_sequence_id + n_new)
            stack_entries = _assign_stack_heights(
                state,
                runs,
                new_sequences.withColumn("rank", F.col("id") - next_sequence_id),
                n_new,
                capacity,
            )
            state = _range_sort(_fill_gaps(stack_entries, capacity), scratch)
            assignment_dfs.append(
                state.filter("done").select("id", "sequence_id", "offset")
            )
            next_sequence_id += n_new
        assignments = materialize(reduce(DataFrame.union, assignment_dfs), "places")
    return items.join(assignments, "id", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and the ``offsets`` where attention resets."""
    ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    assigned = packed.filter(F.isnotnull("sequence_id"))
    return assigned.groupBy("sequence_id").agg(
        ids.alias("ids"), F.sort_array(F.collect_list("offset")).alias("offsets")
    )


def _range_sort(df: DataFrame, scratch: Scratch) -> DataFrame:
    """Materialize pieces and gaps sorted by descending size, with gaps first on ties and newly assigned pieces last."""
    sorted_df = df.orderBy("done", F.desc("size"), "is_piece", "id")
    return scratch.table(
        sorted_df.withColumn("ordinal", F.monotonically_increasing_id()), "superstep"
    )


def _pending_rows(state: DataFrame) -> DataFrame:
    return state.filter(~F.col("done")).withColumn(
        "range", F.shiftright("ordinal", ROW_BITS)
    )


def _count_runs(state: DataFrame) -> dict[str, np.ndarray]:
    """Collect ordered runs of equal-sized pieces or gaps by partition: at most two per size plus one per partition."""
    runs = _pending_rows(state).groupBy("range", "size", "is_piece")
    run_counts = (
        runs.agg(F.min("ordinal").alias("first"), F.count("*").alias("count"))
        .toArrow()
        .sort_by("first")
    )
    return {name: run_counts[name].to_numpy() for name in run_counts.column_names}


def _min_new_sequences(runs: dict[str, np.ndarray], capacity: int) -> int:
    """Return a lower bound on the number of new sequences required.

    Pieces of a given size or larger only fit in gaps of at least that size, which must provide both enough
    token capacity and enough slots.
    """
    sizes = np.unique(runs["size"][runs["is_piece"]])
    token_demand = np.where(runs["is_piece"], 1, -1) * runs["count"] * runs["size"]
    n_required = 0
    for size in sizes:
        size_mask = runs["size"] >= size
        slot_demand = (
            np.where(runs["is_piece"], 1, -(runs["size"] // size)) * runs["count"]
        )
        n_required = max(
            n_required,
            -(-token_demand[size_mask].sum() // capacity),
            -(-slot_demand[size_mask].sum() // (capacity // size)),
        )
    return int(n_required)


def _assign_stack_heights(
    state: DataFrame,
    runs: dict[str, np.ndarray],
    new_sequences: DataFrame,
    n_new: int,
    capacity: int,
) -> DataFrame:
    """Compute the stack ``height`` that each piece pops from and the heights at which each gap is pushed.

    A gap is pushed once for every time the largest pending piece fits into it, so short pieces do not each
    need their own superstep. The ``n_new`` empty sequences in ``new_sequences`` form the bottom of the stack.
    """
    max_piece_size = int(runs["size"][runs["is_piece"]].max())
    height_deltas = np.where(
        runs["is_piece"], -1, np.maximum(runs["size"] // max_piece_size, 1)
    )
    end_heights = n_new * (capacity // max_piece_size) + np.cumsum(
        height_deltas * runs["count"]
    )
    run_offsets = pa.table(
        {
            **runs,
            "step": height_deltas,
            "base": end_heights - height_deltas * runs["count"],
        }
    )
    with_offsets = (
        _pending_rows(state)
        .join(
            F.broadcast(state.sparkSession.createDataFrame(run_offsets)),
            ["range", "size", "is_piece"],
        )
        .selectExpr("id", "size", "is_piece", "step", "base", "ordinal - first AS rank")
        .union(
            new_sequences.select(
                "id",
                F.lit(capacity),
                F.lit(False),
                F.lit(capacity // max_piece_size),
                F.lit(0),
                "rank",
            )
        )
    )
    start_height = F.col("base") + F.col("rank") * F.col("step")
    max_height = start_height + F.greatest("step", F.lit(0))
    min_popped_height = int(end_heights[runs["is_piece"]].min()) + 1
    min_height = F.least(
        max_height, F.greatest(start_height + 1, F.lit(min_popped_height))
    )
    return with_offsets.select(
        "id",
        "size",
        "is_piece",
        F.posexplode(F.sequence(min_height, max_height)).alias("offer", "height"),
    )


def _fill_gaps(stack_entries: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece to the preceding gap at its stack height, if any, and return the pieces and remaining gaps.

    Both windows have bounded partitions: at most two rows per size for a height, and one row per token for a gap.
    """
    is_piece, size = F.col("is_piece"), F.col("size")
    height_window = Window.partitionBy("height").orderBy(size.desc(), is_piece)
    matched = stack_entries.withColumn(
        "sequence_id",
        F.when(is_piece, F.lag("id").over(height_window)).otherwise(F.col("id")),
    )

    gap_window = Window.partitionBy("gap").orderBy(is_piece, size.desc(), "id")
    free_space = F.sum(F.when(is_piece, -size).otherwise(size))
    remaining_space = free_space.over(
        gap_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        matched.filter("offer = 0")
        .withColumn("gap", F.coalesce("sequence_id", "id"))
        .select(
            "id",
            F.when(is_piece, size).otherwise(remaining_space).alias("size"),
            is_piece,
            (is_piece & F.col("sequence_id").isNotNull()).alias("done"),
            "sequence_id",
            (
                capacity
                - size
                - free_space.over(gap_window.rowsBetween(Window.unboundedPreceding, 0))
            ).alias("offset"),
        )
        .filter("size > 0")
    )
