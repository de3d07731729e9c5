"""Remove near-duplicate lines across a corpus with an exact set-similarity join in Spark SQL.

Each line is represented as the set of its lowercased words. With words ordered globally by ascending frequency, two
similar sets must share a word in their prefixes (prefix filter), early enough to still reach the required overlap
(positional filter), and have similar sizes (length filter). Candidate pairs are verified on the full sets.

The join runs in two passes. The first covers all lines, carries only a few numbers per prefix word, and finds the
lines with any candidate. The second stores and pairs only those sets, up to the last prefix word with a candidate.
"""

from fractions import Fraction
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recfeat.arrow import to_list_array
from recfeat.functions.draws import fingerprint
from recfeat.functions.hints import bind_once
from recfeat.operators.joins import estimate_hot_key_fanouts, join_lookup_tables
from recfeat.operators.ordering import top_n_per_group
from recfeat.workspace import (
    Scratch,
    default_settings,
    materialize,
    repartition_small_scan,
    get_task_slots,
)

# Word delimiters in addition to the space character.
WHITESPACE_CHARS = "\t\x0b\x0c\r"
# Words are bucketed by this many hash bits, which bounds the size of the frequency rank table sent to every task.
BUCKET_BITS = 18
BUCKET_SHIFT = 64 - BUCKET_BITS
# Keep each task's bucket counts in a vectorized hash map, whose arrays are more CPU cache friendly than rows.
WORD_COUNT_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(BUCKET_BITS),
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
}
# Limit the number of word count tasks: each one shuffles nearly all buckets, regardless of its input size.
COUNTING_TASKS_PER_SLOT = 2
# The scratch tables hold mostly hashes, for which Parquet would build dictionaries only to discard them.
NO_DICTIONARY_ENCODING = {"parquet.enable.dictionary": "false"}
# Name -> (mask, size cutoff). A sketch covers words whose hash has all mask bits set, in sets larger than the cutoff.
PARITY_SKETCHES = {
    "whole": (0, 0),
    "half": (64, 64),
    "other_half": (128, 160),
    "quarter": (192, 160),
}
POSTING_FILTER_COLUMNS = ["size", "reach", *PARITY_SKETCHES]
# Lines are first compared with this many of the earliest lines per word, which resolves most of a duplicate cluster.
LEADER_COUNT = 4


def dedup_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove from ``text`` every line whose Jaccard similarity to any earlier line is at least ``threshold``.

    Lines are split on line feeds and ordered by ``doc_id``, then by line number. The earlier line may itself
    be removed. Returns all input rows and columns with the deduplicated ``text``, the original line count
    ``n_lines``, and the zero-based line numbers ``removed_lines``; input columns with these names are replaced.

    Blank lines are always kept. A null text stays null and has no lines, an empty text is one blank line,
    and a text with all lines removed becomes empty. Lines are never truncated for comparison. Null ids sort
    first, different texts with the same id are ordered by hash, and rows with the same id and text are treated
    as one document and get the same result. Empty input returns an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    lines_to_keep = _find_lines_to_keep(
        docs.select("doc_id", "text"), Fraction(threshold).limit_denominator(10_000)
    )

    def dedup_text(lines: Column) -> Column:
        line_numbers = F.sequence(F.lit(0), F.size(lines) - 1)
        duplicate_or_blank = F.array_except(
            line_numbers, F.coalesce("numbers", F.array())
        )

        def drop_lines(removed_numbers: Column) -> Column:
            kept_lines = F.transform(
                F.array_except(line_numbers, removed_numbers),
                lambda number: F.get(lines, number),
            )
            text = F.when(
                F.size(removed_numbers) > 0, F.array_join(kept_lines, "\n")
            ).otherwise(F.col("text"))
            return F.struct(
                text.alias("text"),
                F.size(lines).alias("n"),
                removed_numbers.alias("removed"),
            )

        return bind_once(
            F.filter(
                duplicate_or_blank,
                lambda number: F.get(lines, number).rlike(f"[^ {WHITESPACE_CHARS}]"),
            ),
            drop_lines,
        )

    # Nest the input columns in a struct to avoid name collisions with the intermediate columns.
    row = F.struct("*").withField("text", F.lit(None).cast("string"))
    result = F.col("result")
    return (
        docs.select(_document_key().alias("document"), "text", row.alias("row"))
        .join(lines_to_keep.hint("shuffle_hash"), "document", "left")
        .select(
            "row",
            F.when(
                F.isnotnull("text"), bind_once(F.split("text", "\n"), dedup_text)
            ).alias("result"),
        )
        .select(
            F.col("row")
            .withField("text", result["text"])
            .withField("n_lines", F.coalesce(result["n"], F.lit(0)))
            .withField("removed_lines", F.coalesce(result["removed"], F.array()))
            .alias("row")
        )
        .select("row.*")
    )


def _find_lines_to_keep(docs: DataFrame, threshold: Fraction) -> DataFrame:
    """Return, per ``document``, the ``numbers`` of the non-blank lines that match no earlier line."""
    with Scratch(docs.sparkSession) as scratch, default_settings(
        docs.sparkSession, NO_DICTIONARY_ENCODING
    ):
        texts = repartition_small_scan(docs)
        rank_masks = scratch.table(_build_frequency_rank_masks(texts), "rarities")
        # Keep the first occurrence of each set. Map-side aggregation prevents frequent lines from causing skew.
        summaries = _summarise(_explode_lines(texts), rank_masks, threshold)
        distinct_sets = summaries.groupBy(
            *summaries.drop("place", "words").columns
        ).agg(F.min("place").alias("place"))
        with_line_ids = distinct_sets.drop("high", "low").withColumn(
            "line_id", F.monotonically_increasing_id()
        )
        first_occurrences = scratch.table(with_line_ids, "first-lines")

        candidates = first_occurrences.join(
            _lines_with_candidates(first_occurrences, threshold).hint("shuffle_hash"),
            "line_id",
        )
        line_refs = F.collect_list(F.struct("number", "least_reach")).alias("wanted")
        candidate_lines = _lookup_lines(
            docs,
            scratch.table(
                _aggregate_by_document(candidates, line_refs), "suspect-places"
            ),
        )
        candidate_summaries = _summarise(
            candidate_lines, rank_masks, threshold, "least_reach"
        )
        candidate_sets = scratch.table(
            candidate_summaries.drop("high", "low"), "suspect-sets"
        )
        duplicates = _find_duplicate_positions(
            candidate_sets, threshold, scratch
        ).withColumn("similar", F.col("place.number"))
        flagged_lines = first_occurrences.select("place").unionByName(
            duplicates, allowMissingColumns=True
        )
        kept_numbers = F.array_except(
            F.collect_list("number"), F.collect_list("similar")
        ).alias("numbers")
        return materialize(_aggregate_by_document(flagged_lines, kept_numbers), "novel")


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _aggregate_by_document(lines: DataFrame, agg_expr: Column) -> DataFrame:
    """Group lines by ``document`` and apply ``agg_expr``, which may reference the line ``number``."""
    # A document's lines span partitions, so skip map-side list building. Flat keys sort faster than a struct.
    keys = ["doc_id", "text_hash"]
    repartitioned = lines.select("*", "place.document.*", "place.number").repartition(
        *keys
    )
    return (
        repartitioned.groupBy(*keys)
        .agg(agg_expr)
        .withColumn("document", F.struct(*keys))
        .drop(*keys)
    )


def _normalized_lines() -> Column:
    """Split ``text`` into lowercase lines, normalizing whitespace to spaces so that tokenizing needs no regex."""
    text = F.col("text")
    normalized = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")),
        WHITESPACE_CHARS,
        text,
    )
    return F.split(
        F.lower(
            F.when(
                reduce(or_, map(text.contains, WHITESPACE_CHARS)), normalized
            ).otherwise(text)
        ),
        "\n",
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per ``line``, with its ``document`` key and line ``number``."""
    # Compute the key first: in the same select as the generator, the full text would be copied and hashed per line.
    keyed_docs = docs.select(_document_key().alias("document"), "text")
    return keyed_docs.select(
        "document", F.posexplode(_normalized_lines()).alias("number", "line")
    )


def _lookup_lines(docs: DataFrame, line_refs: DataFrame) -> DataFrame:
    """Look up the ``wanted`` lines of each ``document`` by ``number``, expanding their other fields into columns."""

    def attach_line_text(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda entry: entry.withField("line", F.get(lines, entry["number"])),
        )

    # Use a shuffle hash join with the line numbers as the small build side to avoid sorting the texts.
    texts = docs.select(_document_key().alias("document"), "text").join(
        line_refs.hint("shuffle_hash"), "document"
    )
    return texts.select(
        "document", F.inline(bind_once(_normalized_lines(), attach_line_text))
    ).distinct()


def _build_frequency_rank_masks(docs: DataFrame) -> DataFrame:
    """Count all words and return one array of XOR masks that replace a hash's bucket with its frequency rank."""
    texts = docs.coalesce(COUNTING_TASKS_PER_SLOT * get_task_slots(docs.sparkSession))
    lines = texts.select(F.explode(_normalized_lines()).alias("line"))
    words = lines.select(F.explode(F.split("line", " ")).alias("word"))
    with default_settings(docs.sparkSession, WORD_COUNT_CONF):
        bucket_counts = (
            words.groupBy(_bucket(F.xxhash64("word")).alias("bucket")).count().toArrow()
        )
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    counts[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    # Hashes are signed, so the ranks start below zero.
    ranks = np.argsort(np.argsort(counts, kind="stable")) - len(counts) // 2
    rank_masks = (ranks ^ np.arange(len(counts))) << BUCKET_SHIFT
    return docs.sparkSession.createDataFrame(
        pa.table({"rarities": to_list_array(rank_masks[None])})
    )


def _bucket(word_hash: Column) -> Column:
    return F.shiftrightunsigned(word_hash, BUCKET_SHIFT).cast("int")


def _summarise(
    lines: DataFrame, rank_masks: DataFrame, threshold: Fraction, *extra_columns: str
) -> DataFrame:
    """Return each non-blank line's position (``place``), hashed ``words`` (rarest first) and filter columns."""

    def sort_key(word_hash: Column) -> Column:
        return word_hash.bitwiseXOR(
            F.coalesce(F.get("rarities", _bucket(word_hash)), F.lit(0))
        )

    hashes = F.transform(
        F.array_remove(F.split("line", " "), ""), lambda word: F.xxhash64(word)
    )
    words = F.sort_array(F.array_distinct(F.transform(hashes, sort_key)))
    size = F.size("words").cast("long")
    max_unmatched = F.floor(
        size * (threshold.denominator - threshold.numerator) / threshold.denominator
    )
    return (
        lines.filter(F.trim("line") != "")
        # Use a scalar subquery because a literal would be printed in full in every query plan description.
        .withColumn("rarities", rank_masks.scalar())
        .select(
            F.struct("document", "number").alias("place"),
            words.alias("words"),
            *extra_columns,
        )
        .select(
            "*",
            *[fingerprint("words")[half].alias(half) for half in ("high", "low")],
            size.alias("size"),
            F.slice("words", 1, (max_unmatched + 1).cast("int")).alias("prefix"),
            *[
                F.when(size > cutoff, _parity_sketch(mask)).alias(name)
                for name, (mask, cutoff) in PARITY_SKETCHES.items()
            ],
        )
    )


def _parity_sketch(mask: int) -> Column:
    """Build a 64-bit sketch, flipping one bit per word. Hamming distance lower-bounds the symmetric difference size."""
    bit_expr = "shiftleft(1L, int(word & 63))"
    merge_expr = (
        f"if(word & {mask} = {mask}, sketch ^ {bit_expr}, sketch)"
        if mask
        else f"sketch ^ {bit_expr}"
    )
    return F.expr(f"aggregate(words, 0L, (sketch, word) -> {merge_expr})")


def _candidate_filter(threshold: Fraction) -> Column:
    """Build the join condition for postings ``x`` and ``y``. Similar lines satisfy it at their first shared word."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    x_size, y_size, x_max_match_size, y_max_match_size = map(
        F.col, ("x.size", "y.size", "x.reach", "y.reach")
    )
    whole, half, other_half, quarter = (
        F.col(f"x.{name}").bitwiseXOR(F.col(f"y.{name}")) for name in PARITY_SKETCHES
    )

    def xor_popcount(*sketches: Column) -> Column:
        return F.bit_count(reduce(lambda left, right: left.bitwiseXOR(right), sketches))

    def both_have_sketch(sketch_name: str) -> Column:
        return F.least(x_size, y_size) > PARITY_SKETCHES[sketch_name][1]

    def is_within_bound(distance: Column, size: Column, other_size: Column) -> Column:
        # Doubles represent these products exactly and avoid integer overflow checks.
        return distance * float(denominator + numerator) <= (
            size.cast("double") + other_size
        ) * (denominator - numerator)

    halves_distance = xor_popcount(half) + xor_popcount(whole, half)
    upper_distance = xor_popcount(quarter) + xor_popcount(other_half, quarter)
    quarters_distance = (
        upper_distance
        + xor_popcount(half, quarter)
        + xor_popcount(whole, half, other_half, quarter)
    )
    sketch_distance = (
        F.when(both_have_sketch("quarter"), quarters_distance)
        .when(both_have_sketch("half"), halves_distance)
        .otherwise(xor_popcount(whole))
    )
    return (
        (F.col("x.word") == F.col("y.word"))
        # These two predicates are implied by the later ones, but reject most pairs at a fraction of the cost.
        & is_within_bound(xor_popcount(whole), x_size, x_max_match_size)
        & is_within_bound(xor_popcount(whole), y_size, y_max_match_size)
        & (y_size <= x_max_match_size)
        & (x_size <= y_max_match_size)
        & is_within_bound(sketch_distance, x_size, y_size)
    )


def _build_prefix_postings(
    summaries: DataFrame, threshold: Fraction, *extra_columns: Column | str
) -> DataFrame:
    """Return one posting per prefix ``word``, with the filter values that can be computed before the join.

    ``reach`` is the maximum size of a matching set if this is the first shared word. It combines the positional
    and length filters in one value. The numeric columns are non-nullable to avoid a null check for each pair.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    max_match_size = F.expr(
        f"(size - position) * {denominator + numerator} div {numerator} - size"
    )
    return (
        summaries.select("*", F.posexplode("prefix").alias("position", "word"))
        .withColumn("reach", max_match_size)
        .select(
            *[
                F.coalesce(name, F.lit(0)).alias(name)
                for name in ("word", *POSTING_FILTER_COLUMNS)
            ],
            *extra_columns,
        )
    )


def _lines_with_candidates(lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Return every ``line_id`` with at least one candidate, using a semi-join to stop at the first match.

    ``least_reach`` is the ``reach`` of the last prefix word with a candidate; ``reach`` decreases along the prefix.
    Hot words, which have too many postings for one task, bypass the join and all their lines are returned.
    """
    # A 32-bit join key halves the sort passes. Hash collisions only add candidates, which are verified later.
    postings = _build_prefix_postings(lines, threshold, "line_id").withColumn(
        "word", F.col("word").bitwiseAND(0xFFFFFFFF)
    )
    hot_postings = postings.limit(0)
    hot_words = estimate_hot_key_fanouts(postings.select("word"), "word")
    if hot_words is not None:
        hot_postings, postings = (
            postings.join(hot_words, "word", how) for how in ("left_semi", "left_anti")
        )
    join_condition = _candidate_filter(threshold) & (
        F.col("x.line_id") != F.col("y.line_id")
    )
    matched_postings = postings.alias("x").join(
        postings.alias("y"), join_condition, "left_semi"
    )
    return (
        matched_postings.unionByName(hot_postings)
        .groupBy("line_id")
        .agg(F.min("reach").alias("least_reach"))
    )


def _find_duplicate_positions(
    word_sets: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Return the ``place`` of each of the distinct ``word_sets`` that is similar to an earlier one.

    One match is enough to mark a duplicate. Only lines that match none of the leaders (the earliest lines per word)
    are compared with all earlier lines, which avoids generating every pair in a near-duplicate cluster.
    """
    preceding_words = F.expr(
        "slice(prefix, greatest(position - 2, 1), least(position, 3))"
    )
    all_postings = _build_prefix_postings(
        word_sets, threshold, "place", "least_reach", preceding_words.alias("before")
    )
    postings = all_postings.filter(F.col("reach") >= F.col("least_reach")).drop(
        "least_reach"
    )
    # Filter nulls up front so both sides reuse one shuffle. The join would otherwise add this filter to only one side.
    by_word = postings.filter(F.isnotnull("place") & F.isnotnull("before")).repartition(
        "word"
    )
    leaders = top_n_per_group(by_word, ["word"], ["place"], LEADER_COUNT)
    leader_matches = scratch.table(
        _verified(by_word, leaders, word_sets, threshold, scratch), "settled-lines"
    )
    return leader_matches.union(
        _verified(
            postings.join(leader_matches, "place", "left_anti"),
            postings,
            word_sets,
            threshold,
            scratch,
        )
    )


def _verified(
    later: DataFrame,
    earlier: DataFrame,
    word_sets: DataFrame,
    threshold: Fraction,
    scratch: Scratch,
) -> DataFrame:
    """Return each ``place`` in the ``later`` postings that meets the threshold with a preceding line in ``earlier``."""
    # Skip pairs that share one of the preceding words, since they were already compared on that word.
    join_condition = (
        _candidate_filter(threshold)
        & (F.col("x.place") > F.col("y.place"))
        & ~F.arrays_overlap("x.before", "y.before")
    )
    pairs = (
        later.alias("x")
        .join(earlier.alias("y"), join_condition)
        .select("x.place", F.col("y.place").alias("other"))
    )
    other_sets = word_sets.select(
        F.col("place").alias("other"), F.col("words").alias("other_words")
    )
    overlap = F.size(F.array_intersect("words", "other_words")).cast("long")
    total_size = F.size("words").cast("long") + F.size("other_words")
    return (
        join_lookup_tables(
            scratch.table(pairs.distinct(), "line-pairs"),
            "other",
            other_sets,
            how="inner",
        )
        .join(word_sets.select("place", "words"), "place")
        .filter(
            overlap * (threshold.denominator + threshold.numerator)
            >= total_size * threshold.numerator
        )
        .select("place")
        .distinct()
    )
