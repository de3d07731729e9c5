"""Tests for the storage and shuffle footprint of training with an id embedding table."""

import numpy as np

from recfeat.models import id_tables
from recfeat.models.shards import Shards, from_blocks, to_block
from recfeat.models.training import update_count_key
from tests.footprint.support import spy_on_grouped_row_counts
from tests.support import collect_tuples


def test_block_compression_is_lossless():
    values = np.arange(100_000).reshape(-1, 10) % 7
    block = to_block({"values": values}, 3)
    ((shard_id, arrays),) = from_blocks([block])
    assert (
        block.nbytes < values.nbytes / 10
        and shard_id == 3
        and np.array_equal(arrays["values"], values)
    )


def test_ids_are_shuffled_once_per_bundle_and_updates_averaged_across_shards(
    spark, monkeypatch
):
    def add_shard_id(shard_id, examples, initial_weights):
        deltas = {
            name: np.full(weight.shape, float(shard_id))
            for name, weight in initial_weights.items()
        }
        return deltas | {
            update_count_key(name): np.ones((len(weight), 1))
            for name, weight in initial_weights.items()
        }

    shards = Shards.deal(
        spark.range(100).selectExpr("5L AS movie_id", "1 + id % 2 AS user_id"),
        lambda row_count: 50,
    )
    weights = {f"{side}.1": np.zeros((1, 1), np.float32) for side in id_tables.SIDES}
    table = id_tables.IdEmbeddingTable(shards, weights, seed=0)
    row_counts = spy_on_grouped_row_counts(monkeypatch, id_tables)
    sums = table.run(add_shard_id, weights)
    assert sorted(collect_tuples(table.ids)) == [
        ("movie_id", 5, [24.5]),
        ("user_id", 1, [24.5]),
        ("user_id", 2, [24.5]),
    ]
    assert sums["user_id.1"] == sum(range(50))
    assert row_counts[0] <= 3 * 24
