"""Find near-duplicate documents with an LSH forest over MinHash signatures.

Each tree sorts the signatures by a different rotation. Neighbours in that order with a long common prefix become
candidates. The required prefix length adapts to local density: a few values in sparse regions, and enough to narrow
dense regions to about ``region_size`` documents. This connects a dense near-duplicate cluster with a fixed number of
comparisons per document. Pairs still disconnected in a large bucket are then compared exhaustively in tiles, so no
edge between documents that share a minimum-length prefix is missed. Edges are verified on the full shingle sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recfeat.arrow import to_numpy
from recfeat.llm.components import connected_components
from recfeat.llm.slabs import split_batches_by_bytes
from recfeat.llm.tables import empty_if_null
from recfeat.operators.clustering import row_chunks
from recfeat.operators.joins import join_lookup_tables
from recfeat.operators.ordering import with_sorted_position, top_n_per_group
from recfeat.workspace import (
    Scratch,
    materialize,
    numbered_groups,
    repartition_small_scan,
)

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of sorted leaves that a task processes at a time, as a multiple of the region size.
REGIONS_PER_BLOCK = 8
# Approximate number of leaves on each side of a large-bucket tile, as a multiple of the region size.
REGIONS_PER_SIDE = 4
# The first pass verifies only this many random candidates per document, which connects most of any dense cluster.
INITIAL_CANDIDATES = 3
# Allowed parity sketch widths, as log2 of the number of bits.
PARITY_BITS = range(6, 18)
# The short sketch is stored for every document, the full sketch only for those that share a prefix with another.
SHORT_SKETCH_SCHEMA = "set_hash binary, roots array<bigint>"
FULL_SKETCH_SCHEMA = (
    "shingles array<bigint>, roots array<bigint>, signature binary, parity binary"
)


@dataclass(frozen=True)
class LSHForestConfig:
    """LSH index parameters. The defaults give a false negative rate of 1 in 20 million at similarity 0.8."""

    shingle_words: int = 5
    trees: int = 32
    least_depth: int = 4
    region_size: int = 256
    seed: int = 42


def find_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, config: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity of at least ``threshold``.

    Each document is represented as the set of word shingles of its full ``text``, with A-Z lowercased and words
    split on ASCII whitespace; a text shorter than the shingle size is one shingle. Returns one row per ``doc_id``
    with ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept`` (true for that id).

    Null, empty and blank texts have no shingles and match nothing. The threshold is inclusive. Rows with the
    same id are treated as one document, with the edges of all its texts and the largest shingle count.
    Rows with a null id are dropped and other columns are ignored. Empty input returns an empty result.
    """
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), empty_if_null("text").alias("text")
    )
    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.table(
            _compute_sketches(
                repartition_small_scan(texts), config, SHORT_SKETCH_SCHEMA
            ),
            "sketches",
        )
        by_set = sketches.filter("n_shingles > 0").groupBy("set_hash", "roots")
        distinct_sets = scratch.table(
            by_set.agg(F.min("doc_id").alias("other"), F.count("*").alias("copies")),
            "first-copies",
        )
        duplicate_sets = distinct_sets.filter("copies > 1").select("set_hash", "other")
        exact_edges = join_lookup_tables(
            sketches.select("set_hash", "doc_id"),
            "set_hash",
            duplicate_sets,
            how="inner",
        ).drop("set_hash")

        leaves = scratch.table(_find_colliding_leaves(distinct_sets, scratch), "leaves")
        candidate_docs = texts.join(
            leaves.select("doc_id").distinct(), "doc_id", "left_semi"
        ).distinct()
        full_sketches = scratch.table(
            _compute_sketches(candidate_docs, config, FULL_SKETCH_SCHEMA), "sets"
        )
        sorted_leaves = _sort_leaves(
            leaves.join(full_sketches.drop("shingles", "roots"), "doc_id"),
            config,
            scratch,
        )

        sampled_pairs = _generate_candidate_pairs(
            sorted_leaves.withColumn("component_id", F.col("doc_id")),
            config,
            min_jaccard,
            one_each=True,
        )
        initial_pairs = top_n_per_group(
            sampled_pairs.distinct(),
            ["doc_id"],
            [F.xxhash64("doc_id", "other")],
            INITIAL_CANDIDATES,
        )
        components = connected_components(
            exact_edges.union(
                _verify_candidates(initial_pairs, full_sketches, min_jaccard)
            ),
            scratch,
        )

        remaining_pairs = _generate_candidate_pairs(
            _with_components(sorted_leaves, components),
            config,
            min_jaccard,
            one_each=False,
        )
        new_edges = scratch.table(
            _verify_candidates(remaining_pairs, full_sketches, min_jaccard),
            "more-links",
        )
        if not new_edges.isEmpty():
            components = connected_components(components.union(new_edges), scratch)
        components = _resolve_large_buckets(
            leaves, full_sketches, components, config, min_jaccard, scratch
        )

        clustered_docs = _with_components(
            sketches.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")),
            components,
        )
        return materialize(
            clustered_docs.withColumn("kept", F.col("doc_id") == F.col("component_id")),
            "near-duplicates",
        )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _find_colliding_leaves(distinct_sets: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the leaves whose bucket key ``root``, a hash of the minimum-length prefix, is shared with another set."""
    leaves = distinct_sets.select(
        F.col("other").alias("doc_id"), F.posexplode("roots").alias("tree", "root")
    )
    shared_roots = scratch.table(
        leaves.groupBy("root").count().filter("count > 1").select("root"),
        "shared-roots",
    )
    return join_lookup_tables(leaves, "root", shared_roots, how="inner")


def _sort_leaves(
    leaves: DataFrame, config: LSHForestConfig, scratch: Scratch
) -> DataFrame:
    """Sort each bucket's leaves by the rest of the rotated signature. Range partitioning splits large buckets."""
    start = (F.col("tree") + 1) * config.least_depth + 1
    path = F.substring(
        F.concat("signature", "signature"),
        start,
        (config.trees - 1) * config.least_depth,
    )
    rotated = leaves.withColumn("path", path).drop("tree", "signature")
    return with_sorted_position(rotated, ["root", "path", "doc_id"], scratch)


def _generate_candidate_pairs(
    sorted_leaves: DataFrame,
    config: LSHForestConfig,
    threshold: Fraction,
    one_each: bool,
) -> DataFrame:
    """Return cross-component (``doc_id``, ``other``) candidate pairs, sampling one per leaf if ``one_each`` is set."""
    window_size = config.region_size
    block_rows = REGIONS_PER_BLOCK * window_size
    # Each block overlaps the end of the previous one so that pairs across block boundaries are not missed.
    block_ids = F.sequence(
        F.expr(f"position div {block_rows}"),
        F.expr(f"(position + {window_size}) div {block_rows}"),
    )

    def generate_block_pairs(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        later, earlier = _prefix_neighbours(block, window_size)
        ids = block["doc_id"].to_numpy()
        components = block["component_id"].to_numpy()
        is_cross_component = components[later] != components[earlier]
        later, earlier = _prune_candidates(
            later[is_cross_component], earlier[is_cross_component], block, threshold
        )
        if one_each:
            permutation = np.random.default_rng(config.seed).permutation(2 * len(later))
            later, earlier = (
                np.r_[later, earlier][permutation],
                np.r_[earlier, later][permutation],
            )
            later, first_indices = np.unique(later, return_index=True)
            earlier = earlier[first_indices]
        return pa.table({"doc_id": ids[later], "other": ids[earlier]})

    by_block = numbered_groups(
        sorted_leaves.withColumn("block", F.explode(block_ids)), "block"
    )
    return by_block.applyInArrow(generate_block_pairs, "doc_id bigint, other bigint")


def _prefix_neighbours(block: pa.Table, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Pair sorted leaves at most ``reach`` positions apart whose common prefix covers the depth of either leaf.

    A leaf's depth is the length of its longest prefix with more than ``reach`` leaves; deeper regions are fully paired.
    """
    roots = block["root"].to_numpy()
    paths = np.frombuffer(b"".join(block["path"].to_pylist()), np.uint8).reshape(
        len(roots), -1
    )
    adjacent_lcp = np.where(
        roots[1:] == roots[:-1], np.cumprod(paths[1:] == paths[:-1], axis=1).sum(1), -1
    )
    # lcp[i, k] is the length of the longest common prefix (LCP) of leaf i and the leaf k + 1 positions before it.
    lcp_windows = sliding_window_view(
        np.r_[np.full(reach, -1), adjacent_lcp].astype(np.int16), reach
    )[:, ::-1]
    lcp = np.minimum.accumulate(lcp_windows, axis=1)
    depths = sliding_window_view(np.pad(lcp[:, -1], (0, reach)), reach + 1).max(
        1, initial=0
    )
    later, offsets = np.nonzero(lcp >= 0)
    earlier = later - offsets - 1
    meets_depth = lcp[later, offsets] >= np.minimum(depths[later], depths[earlier])
    return later[meets_depth], earlier[meets_depth]


def _resolve_large_buckets(
    leaves: DataFrame,
    sketches: DataFrame,
    components: DataFrame,
    config: LSHForestConfig,
    threshold: Fraction,
    scratch: Scratch,
) -> DataFrame:
    """Update ``components`` by comparing all cross-component pairs in buckets with more than ``region_size`` leaves."""
    large_buckets = (
        leaves.groupBy("root")
        .count()
        .filter(F.col("count") > config.region_size)
        .select("root")
    )
    large_buckets = scratch.table(large_buckets, "crowded-roots")
    if large_buckets.isEmpty():
        return components
    assignments = _with_components(sketches.drop("shingles", "signature"), components)
    assignments = assignments.select("*", F.posexplode("roots").alias("tree", "root"))
    assignments = assignments.withColumn(
        "earlier_roots", F.slice("roots", 1, F.col("tree"))
    ).drop("roots")
    members = scratch.table(
        join_lookup_tables(
            assignments, "root", large_buckets, how="inner", keys_from=leaves
        ),
        "crowds",
    )

    component_counts = members.groupBy("root", "component_id").count()
    unresolved_buckets = (
        component_counts.groupBy("root")
        .agg(
            F.sum("count").alias("total"),
            F.max(F.struct("count", "component_id")).alias("top"),
        )
        .selectExpr(
            "root",
            "top.component_id AS largest",
            "top.count AS insiders",
            "total - top.count AS outsiders",
        )
        .filter("outsiders > 0")
    )
    unresolved_buckets = scratch.table(unresolved_buckets, "divided-crowds")
    if unresolved_buckets.isEmpty():
        return components
    pairs = _large_bucket_candidates(
        join_lookup_tables(members, "root", unresolved_buckets, how="inner"),
        config,
        threshold,
    )
    pairs = scratch.table(pairs.distinct(), "crowd-pairs")

    # A document is paired with all of its near duplicates, so either join key may be skewed.
    shingle_sets = sketches.select("doc_id", "shingles")
    with_other_shingles = join_lookup_tables(
        pairs, "other", shingle_sets.toDF("other", "other_shingles"), how="inner"
    )
    with_shingles = join_lookup_tables(
        with_other_shingles, "doc_id", shingle_sets, how="inner", keys_from=pairs
    )
    edges = scratch.table(
        with_shingles.filter(_meets_jaccard_threshold(threshold)).select(
            "doc_id", "other"
        ),
        "crowd-links",
    )
    return (
        components
        if edges.isEmpty()
        else connected_components(components.union(edges), scratch)
    )


def _large_bucket_candidates(
    members: DataFrame, config: LSHForestConfig, threshold: Fraction
) -> DataFrame:
    """Return all cross-component (``doc_id``, ``other``) pairs that share a bucket and may meet the threshold.

    Each bucket is hashed into shards (``side``): first the leaves outside its ``largest`` component, then those inside.
    A tile pairs two shards, at least one from outside that component, which bounds task size for any bucket size.
    """
    shard_rows = REGIONS_PER_SIDE * config.region_size
    n_other_shards, n_largest_shards = (
        F.ceil(F.col(count_col) / shard_rows) for count_col in ("outsiders", "insiders")
    )
    in_largest = F.col("component_id") == F.col("largest")
    shard_hash = F.xxhash64("doc_id", "parity")
    shard_id = F.when(
        in_largest, n_other_shards + F.pmod(shard_hash, n_largest_shards)
    ).otherwise(F.pmod(shard_hash, n_other_shards))
    paired_shard_ids = F.sequence(
        F.lit(0),
        F.when(in_largest, n_other_shards).otherwise(n_other_shards + n_largest_shards)
        - 1,
    )
    tiled = (
        members.select(
            "*", shard_id.alias("side"), F.explode(paired_shard_ids).alias("facing")
        )
        .withColumns(
            {"low": F.least("side", "facing"), "high": F.greatest("side", "facing")}
        )
        .withColumn("tile", F.xxhash64("root", "low", "high"))
        .drop("largest", "insiders", "outsiders", "facing")
    )

    def generate_tile_pairs(tile: pa.Table) -> pa.Table:
        ids, components, shard_ids = (
            tile[name].to_numpy() for name in ("doc_id", "component_id", "side")
        )
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        left = np.flatnonzero(shard_ids == low)
        right = np.flatnonzero(shard_ids == high)
        pair_mask = (
            components[left, None] != components[right]
        ) & ~_compared_in_earlier_tree(left, right, tile)
        rows, columns = np.nonzero(np.triu(pair_mask) if low == high else pair_mask)
        left, right = _prune_candidates(left[rows], right[columns], tile, threshold)
        return pa.table(
            {
                "doc_id": np.maximum(ids[left], ids[right]),
                "other": np.minimum(ids[left], ids[right]),
            }
        )

    by_tile = numbered_groups(tiled, "tile", None, "tree", "root", "low", "high")
    return by_tile.applyInArrow(generate_tile_pairs, "doc_id bigint, other bigint")


def _compared_in_earlier_tree(
    left: np.ndarray, right: np.ndarray, tile: pa.Table
) -> np.ndarray:
    """Flag pairs that share the tile's most frequent root in an earlier tree and are therefore compared there."""
    earlier_roots = to_numpy(tile["earlier_roots"])
    is_most_frequent = np.zeros(earlier_roots.shape, bool)
    for tree, roots in enumerate(earlier_roots.T):
        unique_roots, counts = np.unique(roots, return_counts=True)
        is_most_frequent[:, tree] = roots == unique_roots[counts.argmax()]
    shared_bits = np.zeros((len(left), len(right)), np.uint8)
    for bits in np.packbits(is_most_frequent, axis=1).T:
        shared_bits |= bits[left, None] & bits[right]
    return shared_bits > 0


def _prune_candidates(
    left: np.ndarray, right: np.ndarray, block: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Drop pairs whose set sizes or parity sketches prove that they cannot meet the threshold."""
    sizes = block["n_shingles"].to_numpy()
    max_distance_ratio = (1 - threshold) / (1 + threshold)
    max_distances = (
        (sizes[left] + sizes[right])
        * max_distance_ratio.numerator
        // max_distance_ratio.denominator
    )
    is_candidate = abs(sizes[left] - sizes[right]) <= max_distances
    sketches = [
        np.frombuffer(parity, np.uint64) for parity in block["parity"].to_pylist()
    ]
    widths = np.array([len(sketch) for sketch in sketches])
    min_widths = np.minimum(widths[left], widths[right])
    for width in np.unique(min_widths[is_candidate]):
        pairs = np.flatnonzero(is_candidate & (min_widths == width))
        folded = np.zeros((len(sketches), width), np.uint64)
        for row in np.flatnonzero(np.bincount(np.r_[left[pairs], right[pairs]])):
            folded[row] = np.bitwise_xor.reduce(sketches[row].reshape(-1, width))
        for batch in (pairs[chunk] for chunk in row_chunks(len(pairs), 8 * width)):
            is_candidate[batch] = (
                np.bitwise_count(folded[left[batch]] ^ folded[right[batch]]).sum(1)
                <= max_distances[batch]
            )
    return left[is_candidate], right[is_candidate]


def _verify_candidates(
    candidates: DataFrame, sketches: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return pairs that meet the threshold. The joins are not skewed, as each id has bounded neighbours per tree."""
    pairs = candidates.select(
        F.greatest("doc_id", "other").alias("doc_id"),
        F.least("doc_id", "other").alias("other"),
    )
    shingle_sets = sketches.select("doc_id", "shingles")
    return (
        pairs.distinct()
        .join(shingle_sets.toDF("other", "other_shingles"), "other")
        .join(shingle_sets, "doc_id")
        .filter(_meets_jaccard_threshold(threshold))
        .select("doc_id", "other")
    )


def _meets_jaccard_threshold(threshold: Fraction) -> Column:
    """Check whether the Jaccard similarity of ``shingles`` and ``other_shingles`` is at least ``threshold``."""
    overlap = F.size(F.array_intersect("shingles", "other_shingles")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("other_shingles")
    return (
        overlap * (threshold.denominator + threshold.numerator)
        >= total_size * threshold.numerator
    )


def _compute_sketches(
    texts: DataFrame, config: LSHForestConfig, schema: str
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and the sketch columns listed in ``schema`` for each text."""
    column_names = [column.split()[0] for column in schema.split(",")]
    random_ints = np.random.default_rng(config.seed).integers(
        1 << 32, size=(config.trees * config.least_depth, 1)
    )
    multipliers = random_ints.astype(np.uint32) | 1

    def compute_minhashes(shingles: np.ndarray) -> np.ndarray:
        values = (shingles >> 32).astype(np.uint32)
        chunk_mins = [
            (multipliers * values[chunk]).min(1)
            for chunk in row_chunks(len(values), 8 * len(multipliers))
        ]
        return (
            np.minimum.reduce(chunk_mins)
            if chunk_mins
            else np.zeros(len(multipliers), np.uint32)
        )

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        int64_list_type = pa.list_(pa.int64())
        for batch in split_batches_by_bytes(batches, "text"):
            shingle_sets = [
                _hash_shingles(text, config.shingle_words)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            minhashes = np.stack(
                [compute_minhashes(shingles) for shingles in shingle_sets]
            )
            prefixes = minhashes.reshape(
                len(shingle_sets), config.trees, config.least_depth
            )
            # One byte per MinHash value is enough for sorting within a bucket.
            signatures = (_combine_hashes(minhashes[..., None]) >> 56).astype(np.uint8)
            column_builders = {
                "set_hash": lambda: pa.array(
                    [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ]
                ),
                "roots": lambda: pa.array(
                    list(_combine_hashes(prefixes).view(np.int64)), int64_list_type
                ),
                "shingles": lambda: pa.array(
                    [shingles.view(np.int64) for shingles in shingle_sets],
                    int64_list_type,
                ),
                "signature": lambda: pa.array([row.tobytes() for row in signatures]),
                "parity": lambda: pa.array(
                    [_parity_sketch(shingles) for shingles in shingle_sets]
                ),
            }
            base_columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array([len(shingles) for shingles in shingle_sets]),
            }
            yield pa.record_batch(
                base_columns | {name: column_builders[name]() for name in column_names}
            )

    return texts.mapInArrow(
        sketch_batches, f"doc_id bigint, n_shingles bigint, {schema}"
    )


def _hash_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    if not len(word_hashes):
        return word_hashes
    hashes = np.sort(
        _combine_hashes(
            sliding_window_view(word_hashes, min(shingle_size, len(word_hashes)))
        )
    )
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def _combine_hashes(values: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of the values along the last axis."""
    hashes = np.zeros(values.shape[:-1], np.uint64)
    for i in range(values.shape[-1]):
        hashes = (hashes ^ values[..., i]) * HASH_MULTIPLIER
        hashes ^= hashes >> 29
    return hashes


def _parity_sketch(shingles: np.ndarray) -> bytes:
    """Flip one bit per shingle in a bitmap sized to the set. Hamming distance lower-bounds the symmetric difference."""
    n_bits = 1 << min(
        max(len(shingles).bit_length() + 1, PARITY_BITS[0]), PARITY_BITS[-1]
    )
    return np.packbits(
        np.bincount((shingles % n_bits).astype(np.int64), minlength=n_bits) & 1
    ).tobytes()
