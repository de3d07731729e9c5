"""User and movie embeddings stored as a distributed table with one row per id.

Each row holds the id column's ``name``, the ``id``, and a ``vector`` that concatenates the id's rows from all embedding
matrices indexed by that column. Each shard or sample is joined to the rows it needs, and the task appends them to the
shared weights, whose only row represents missing and unknown ids. The data collected to the driver therefore does not
grow with the number of ids. In training, a task processes a bundle of shards sequentially, so each row is shuffled
once per bundle rather than once per shard.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recfeat.arrow import Arrays, batch_to_numpy, to_list_array, to_numpy
from recfeat.columns import RECENT_LIKES
from recfeat.functions.draws import random_fraction
from recfeat.models.layers import EMBEDDING_INIT_STDDEV
from recfeat.models.shards import BLOCK_SCHEMA, Shards, from_blocks, to_block, total
from recfeat.models.training import LocalSteps, update_count_key
from recfeat.operators.joins import join_lookup_tables
from recfeat.workspace import Scratch, materialize, numbered_groups

# Maps each id input of the model to the id column whose embeddings it uses and to its source columns in a sample.
ID_INPUTS = {
    "movie_id": ("movie_id", ["movie_id"]),
    "user_id": ("user_id", ["user_id"]),
    "history": ("movie_id", RECENT_LIKES),
}
SIDES = ("movie_id", "user_id")
KEY = ["name", "id"]
MIN_BUNDLES, MAX_BUNDLE_SHARDS = 24, 32
# Training a bundle returns one block of sums for the shared weights, plus each id's mean vector and shard count.
RESULT_SCHEMA = (
    f"{BLOCK_SCHEMA}, name string, id bigint, vector array<float>, shards bigint"
)


class IdEmbeddingTable:
    """Maintains the ``ids`` embedding table during a training run, with one row per id in ``shards``."""

    def __init__(self, shards: Shards, weights: Arrays, seed: int) -> None:
        def list_bundle_ids(blocks: pa.Table) -> pa.Table:
            shard_ids = [
                {side: _used_ids(examples, side) for side in SIDES}
                for _, examples in from_blocks([blocks])
            ]
            tables = []
            for side in SIDES:
                ids = np.unique(np.concatenate([shard[side] for shard in shard_ids]))
                bundle_ids = pa.repeat(blocks["bundle"][0], len(ids))
                names = pa.repeat(side, len(ids))
                tables.append(
                    pa.table({"holder": bundle_ids, "name": names, "id": ids})
                )
            return pa.concat_tables(tables)

        self._count = max(
            min(shards.count, MIN_BUNDLES), math.ceil(shards.count / MAX_BUNDLE_SHARDS)
        )
        bundled_df = shards.blocks.withColumn("bundle", F.col("shard") % self._count)
        self._bundles = numbered_groups(bundled_df, "bundle", self._count)
        bundle_ids_df = self._bundles.applyInArrow(
            list_bundle_ids, "holder bigint, name string, id bigint"
        )
        self._holders = materialize(bundle_ids_df, "id-holders")
        # As in the shared weights, indicator weights are initialised to 0 and embeddings randomly.
        span = EMBEDDING_INIT_STDDEV * math.sqrt(12)
        scales = [
            span * (width > 1)
            for width in _embedding_widths(weights, SIDES[0]).values()
            for _ in range(width)
        ]
        initial = [
            (random_fraction(f"{seed} {index}", *KEY) - 0.5) * scale
            for index, scale in enumerate(scales)
        ]
        self._width = len(initial)
        self.ids = (
            self._holders.select(*KEY)
            .distinct()
            .withColumn("vector", F.array(*initial).cast("array<float>"))
        )

    def run(self, local_steps: LocalSteps, weights: Arrays) -> Arrays:
        """Train on every shard, average the id embeddings into ``ids``, and return the sums for the shared weights."""

        def train_bundle(blocks: pa.Table, rows: pa.Table) -> pa.Table:
            tables = {
                side: rows.filter(pc.equal(rows["name"], side))
                .sort_by("id")
                .combine_chunks()
                for side in SIDES
            }
            vector_sums = {
                side: np.zeros((len(table), width)) for side, table in tables.items()
            }
            counts = {side: np.zeros(len(table), int) for side, table in tables.items()}
            sums = {}
            for shard, examples in from_blocks(
                blocks.slice(row, 1) for row in np.argsort(to_numpy(blocks["shard"]))
            ):
                indices = {
                    side: to_numpy(tables[side]["id"]).searchsorted(
                        _used_ids(examples, side)
                    )
                    for side in SIDES
                }
                shard_embeddings = {
                    side: tables[side].take(indices[side]) for side in SIDES
                }
                shard_sums, vectors = _train_shard(
                    local_steps, weights, shard, examples, shard_embeddings
                )
                sums = total([sums, shard_sums])
                for side in SIDES:
                    vector_sums[side][indices[side]] += vectors[side]
                    counts[side][indices[side]] += 1

            results = [pa.table(to_block(sums))]
            for side, table in tables.items():
                means = to_list_array(
                    (vector_sums[side] / counts[side][:, None]).astype(np.float32)
                )
                results.append(
                    table.select(KEY)
                    .append_column("vector", means)
                    .append_column("shards", [counts[side]])
                )
            return pa.concat_tables(results, promote_options="default")

        width = self._width
        cogrouped = self._bundles.cogroup(
            numbered_groups(self._holders.join(self.ids, KEY), "holder", self._count)
        )
        mean_exprs = [
            f"float(sum(shards * double(get(vector, {index}))) / sum(shards))"
            for index in range(width)
        ]
        with Scratch(self.ids.sparkSession) as scratch:
            results_df = scratch.table(
                cogrouped.applyInArrow(train_bundle, RESULT_SCHEMA), "trained-bundles"
            )
            by_id = results_df.filter("id IS NOT NULL").repartition(*KEY).groupBy(*KEY)
            self.ids = materialize(
                by_id.agg(F.array(*map(F.expr, mean_exprs)).alias("vector")),
                "id-embeddings",
            )
            return Shards(
                results_df.filter("block IS NOT NULL").select("shard", "block")
            ).sum(lambda _, sums: sums)


def with_id_vectors(
    samples: DataFrame,
    ids: DataFrame,
    inputs: Sequence[str],
    keys_from: DataFrame | None,
) -> DataFrame:
    """Add an embedding column for each id column used by the model ``inputs``; unknown ids get null."""
    joined_df = samples
    for side, columns in (ID_INPUTS[name] for name in inputs if name in ID_INPUTS):
        for column in columns:
            lookup_df = (
                ids.filter(F.col("name") == side)
                .select("id", "vector")
                .toDF(column, _vector_column_name(column))
            )
            joined_df = join_lookup_tables(
                joined_df,
                column,
                lookup_df,
                keys_from=keys_from if keys_from and column in SIDES else samples,
            )
    return joined_df


def unpack_id_vectors(weights: Arrays, batch: pa.RecordBatch) -> tuple[Arrays, Arrays]:
    """Return the weights extended with the vectors from ``with_id_vectors``, and inputs that index those rows."""
    examples = batch_to_numpy(
        batch.select(
            [
                name
                for name in batch.column_names
                if not name.endswith(_vector_column_name(""))
            ]
        )
    )
    extended = dict(weights)
    for side in SIDES:
        for name in _id_input_names(examples, side):
            vectors = pa.concat_arrays(
                [batch[_vector_column_name(column)] for column in ID_INPUTS[name][1]]
            )
            is_known = to_numpy(vectors.is_valid())
            indices = (
                len(extended[next(iter(_embedding_widths(extended, side)))])
                - 1
                + is_known.cumsum()
            ) * is_known
            examples[name] = indices.reshape(-1, len(batch)).T.reshape(
                examples[name].shape
            )
            extended |= _append_vectors(extended, side, vectors.drop_null())
    return extended, examples


def _train_shard(
    local_steps: LocalSteps,
    weights: Arrays,
    shard: int,
    examples: Arrays,
    embeddings: dict[str, pa.Table],
) -> tuple[Arrays, Arrays]:
    """Return the sums for the shared weights and the updated vectors for ``embeddings``, which must be sorted by id."""
    initial_weights = dict(weights)
    for side, table in embeddings.items():
        initial_weights |= _append_vectors(
            weights, side, table["vector"].combine_chunks()
        )
        for name in _id_input_names(examples, side):
            examples[name] = (
                np.searchsorted(to_numpy(table["id"]), examples[name]) + 1
            ) * (examples[name] != 0)
    if "negatives" in examples:
        candidate_count = max(len(embeddings["movie_id"]), 1)
        offsets = 1 + examples["negatives"] % candidate_count
        examples["negatives"] = (examples["history"][:, :-1] + offsets) % (
            len(embeddings["movie_id"]) + 1
        )

    sums, vectors = local_steps(shard, examples, initial_weights), {}
    for side in embeddings:
        names = _embedding_widths(weights, side)
        vectors[side] = np.hstack(
            [initial_weights[name] + sums[name] for name in names]
        )[1:].astype(np.float32)
        sums |= {
            key: sums[key][:1]
            for name in names
            for key in (name, update_count_key(name))
        }
    return sums, vectors


def _used_ids(examples: Arrays, side: str) -> np.ndarray:
    return np.setdiff1d(
        np.concatenate(
            [examples[name].ravel() for name in _id_input_names(examples, side)]
        ),
        0,
    )


def _vector_column_name(column: str) -> str:
    return f"{column}_id_vector"


def _id_input_names(examples: Arrays, side: str) -> list[str]:
    return [
        name
        for name, (input_side, _) in ID_INPUTS.items()
        if input_side == side and name in examples
    ]


def _embedding_widths(weights: Arrays, side: str) -> dict[str, int]:
    """Return the width of each embedding matrix indexed by the id column ``side``, in concatenation order."""
    return {
        name: weights[name].shape[1]
        for name in sorted(weights)
        if name.removeprefix(f"{side}.").isdigit()
    }


def _append_vectors(weights: Arrays, side: str, vectors: pa.Array) -> Arrays:
    widths = _embedding_widths(weights, side)
    end_offsets = np.cumsum(list(widths.values()))
    parts = np.split(
        to_numpy(vectors.flatten()).reshape(-1, end_offsets[-1]),
        end_offsets[:-1],
        axis=1,
    )
    return {name: np.vstack([weights[name], part]) for name, part in zip(widths, parts)}
