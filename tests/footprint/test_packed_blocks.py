"""Tests that evaluation holds a bounded number of examples in memory."""

import numpy as np

from recfeat.models.shards import Shards


def test_packing_limits_block_size_and_preserves_all_examples(spark):
    shards = Shards.pack(spark.range(4500, numPartitions=1))
    sums = shards.sum(
        lambda _, block: {
            "sums": np.array([block["id"].sum(), len(block["id"]) > 2000])
        }
    )
    assert sums["sums"].tolist() == [sum(range(4500)), 0]
