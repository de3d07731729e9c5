"""Sharded examples stored in the cluster for repeated passes and distributed aggregation.

Training reads its examples many times, so they are converted once into compressed blocks of NumPy arrays and
checkpointed. Later passes need no parsing, and an executor failure only requires rerunning that executor's tasks.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recfeat.arrow import Arrays, split_batches, batch_to_numpy, to_numpy
from recfeat.operators.ordering import with_random_position
from recfeat.workspace import Scratch, checkpoint, numbered_groups

BLOCK_SCHEMA = "shard bigint, block binary"
BLOCK_CODEC = "zstd"
# Maximum number of partial sums merged by a single task or by the driver.
FAN_IN = 8
# Row limit per packed block. A block goes through the network as one batch, which needs several times its memory.
PACKED_ROWS = 2_000

# Maps a shard's number and examples to arrays that can be summed across shards.
ShardAggregator = Callable[[int, Arrays], Arrays]


class Shards:
    """Examples stored in ``count`` blocks. Columns must be numeric or fixed-length numeric arrays, without nulls.

    Block assignment depends only on the examples. The cluster determines only where each block is processed.
    """

    def __init__(
        self, blocks: DataFrame, count: int = 1, example_count: int | None = None
    ) -> None:
        self.blocks = checkpoint(blocks)
        self.count = count
        self.example_count = example_count
        self._partitions = self.blocks.rdd.getNumPartitions()

    @classmethod
    def pack(cls, examples: DataFrame) -> "Shards":
        """Pack the examples into blocks without a shuffle, for passes that do not depend on order or partitioning."""

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                to_block(batch_to_numpy(batch))
                for batch in split_batches(batches, PACKED_ROWS)
            )

        return cls(examples.mapInArrow(pack_batches, BLOCK_SCHEMA))

    @classmethod
    def deal(
        cls, examples: DataFrame, get_shard_count: Callable[[int], int]
    ) -> "Shards":
        """Hash-partition the examples into ``get_shard_count(row_count)`` blocks, each a representative sample.

        Duplicate examples are counted before the shuffle and then distributed round-robin.
        """
        with Scratch(examples.sparkSession) as scratch:
            counts_df = scratch.table(
                examples.groupBy(*examples.columns).agg(F.count("*").alias("_copies")),
                "examples",
            )
            row_count = counts_df.agg(F.sum("_copies")).first()[0] or 0
            shard_count = get_shard_count(row_count)
            sharded_df = (
                counts_df.withColumn(
                    "_draw", F.shiftright(F.xxhash64(*examples.columns), 1)
                )
                .withColumn(
                    "_turn",
                    F.expr(f"explode(sequence(0, least(_copies, {shard_count}) - 1))"),
                )
                .withColumn(
                    "_copies", F.expr(f"(_copies - _turn - 1) div {shard_count} + 1")
                )
                .withColumn("_shard", F.expr(f"pmod(_draw + _turn, {shard_count})"))
            )
            return cls(
                _pack_shards(sharded_df, examples.columns, shard_count),
                shard_count,
                row_count,
            )

    @classmethod
    def deal_batches(
        cls,
        examples: DataFrame,
        get_shard_count: Callable[[int], int],
        key: str,
        size: int,
    ) -> "Shards":
        """Shuffle the examples by their unique ``key`` and assign batches of ``size`` rows to shards round-robin.

        Only the final batch can be smaller than ``size``.
        """
        shuffled_df = checkpoint(with_random_position(checkpoint(examples), key))
        row_count = shuffled_df.count()
        shard_count = get_shard_count(row_count)
        shard = F.expr(f"position div {size} % {shard_count}")
        sharded_df = shuffled_df.withColumns(
            {"_draw": F.col("position"), "_copies": F.lit(1), "_shard": shard}
        )
        return cls(
            _pack_shards(sharded_df, examples.drop(key).columns, shard_count),
            shard_count,
            row_count,
        )

    def sum(self, aggregate: ShardAggregator) -> Arrays:
        """Aggregate each block into fixed-shape arrays and sum them by tree reduction; empty if there are no blocks."""
        sums_df = self.blocks.mapInArrow(
            _make_block_aggregator(aggregate), BLOCK_SCHEMA
        )
        partition_count = self._partitions
        while partition_count > FAN_IN:
            partition_count = math.ceil(partition_count / FAN_IN)
            repartitioned_df = sums_df.repartitionById(
                partition_count, F.spark_partition_id()
            )
            sums_df = repartitioned_df.mapInArrow(
                _make_block_aggregator(lambda _, arrays: arrays), BLOCK_SCHEMA
            )
        return total(
            arrays for _, arrays in from_blocks(sums_df.toArrow().to_batches())
        )


def total(partial_sums: Iterable[Arrays]) -> Arrays:
    """Sum the arrays element-wise by name."""
    sums: Arrays = {}
    for partial_sum in partial_sums:
        sums |= {
            name: sums[name] + array if name in sums else array
            for name, array in partial_sum.items()
        }
    return sums


def to_block(arrays: Arrays, shard: int = 0) -> pa.RecordBatch:
    """Serialise and compress ``arrays`` into a single ``BLOCK_SCHEMA`` row."""
    block = pa.BufferOutputStream()
    with pa.CompressedOutputStream(block, BLOCK_CODEC) as stream:
        pickle.dump(arrays, stream, pickle.HIGHEST_PROTOCOL)
    return pa.record_batch({"shard": [shard], "block": [block.getvalue().to_pybytes()]})


def from_blocks(
    batches: Iterable[pa.RecordBatch | pa.Table],
) -> Iterator[tuple[int, Arrays]]:
    """Yield the shard number and deserialised arrays of each ``BLOCK_SCHEMA`` row."""
    for batch in batches:
        for shard, block in zip(batch["shard"].to_pylist(), batch["block"]):
            yield shard, pickle.load(pa.input_stream(block.as_buffer(), BLOCK_CODEC))


def _pack_shards(
    sharded_df: DataFrame, columns: list[str], shard_count: int
) -> DataFrame:
    def pack_shard(shard: pa.Table) -> pa.Table:
        order = np.argsort(to_numpy(shard["_draw"]))
        row_indices = order.repeat(to_numpy(shard["_copies"])[order])
        arrays = {name: to_numpy(shard[name])[row_indices] for name in columns}
        return pa.table(to_block(arrays, shard["_shard"][0].as_py()))

    return numbered_groups(sharded_df, "_shard", shard_count).applyInArrow(
        pack_shard, BLOCK_SCHEMA
    )


def _make_block_aggregator(aggregate: ShardAggregator) -> Callable:
    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sums := total(
            aggregate(shard, arrays) for shard, arrays in from_blocks(batches)
        ):
            yield to_block(sums)

    return sum_blocks
