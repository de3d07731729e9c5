"""Top-N selection, bounded sampling, and consecutive row numbering in sorted or random order."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recfeat.functions.draws import DEFAULT_SEED, random_fraction, random_long
from recfeat.workspace import Scratch, get_shuffle_parallelism

RANGES_PER_TASK = 8
# ``monotonically_increasing_id`` stores the row number in this many low bits, with the partition ID above them.
ROW_BITS = 33


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, with a 1-based rank in ``rank_col``.

    Spark applies the limit map-side before the shuffle, which reduces skew from hot keys.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= n)


def top_n(df: DataFrame, sort_keys: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ascending ``sort_keys``, with a 1-based ``rank`` as the first column."""
    keyed_df = df.select(
        F.struct(*sort_keys).alias("key"), F.struct(*df.columns).alias("row")
    )
    top_df = (
        keyed_df.orderBy("key")
        .limit(n)
        .agg(F.sort_array(F.collect_list(F.struct("key", "row"))).alias("rows"))
    )
    return top_df.select(F.posexplode("rows.row")).select(
        (F.col("pos") + 1).alias("rank"), "col.*"
    )


def bounded_sample(
    df: DataFrame, key_col: str, limit: int, row_count: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample at most ``limit`` rows by hashing ``key_col``. Keep all rows if ``row_count`` is within the limit."""
    random_value = random_fraction(seed, key_col)
    return (
        df.filter(random_value < limit / max(row_count, 1))
        .orderBy(random_value)
        .limit(limit)
    )


def with_sorted_position(
    df: DataFrame, order_by: Sequence[Column | str], scratch: Scratch
) -> DataFrame:
    """Add a consecutive 0-based ``position`` sorted by ``order_by``. Rows with equal sort keys must be identical.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of the preceding ones.
    """
    sorted_df = scratch.table(
        df.orderBy(*order_by).withColumn("position", F.monotonically_increasing_id()),
        "sorted",
    )
    partition_id = F.shiftright("position", ROW_BITS).cast("int")
    counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=0
    )
    offset = F.get(
        F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>"), partition_id
    )
    return sorted_df.withColumn(
        "position", offset + F.col("position") % (1 << ROW_BITS)
    )


def with_random_position(
    df: DataFrame,
    key_col: str,
    group_cols: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Order each group randomly, adding a consecutive 0-based ``position`` and ``group_size``.

    Rows are ordered by a hash of ``key_col``, which must be unique. Hashes are uniform, so their leading bits
    split even the largest group into balanced ranges. Each range is sorted independently and offset by the
    row count of the preceding ranges. The result depends only on the keys and the seed.
    """
    range_bits = (
        RANGES_PER_TASK * get_shuffle_parallelism(df.sparkSession) - 1
    ).bit_length()
    key_hash = random_long(seed, *group_cols, key_col)
    bucketed_df = df.withColumn(
        "_range", F.shiftrightunsigned(key_hash, 64 - range_bits)
    )

    group_window = Window.partitionBy(*group_cols or [F.lit(0)]).orderBy("_range")
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        bucketed_df.groupBy(*group_cols, "_range")
        .count()
        .select(
            *group_cols,
            "_range",
            (F.sum("count").over(group_window) - F.col("count")).alias("_start"),
            F.sum("count").over(unbounded_window).alias("group_size"),
        )
    )
    range_window = Window.partitionBy(*group_cols, "_range").orderBy(key_hash, key_col)
    return (
        bucketed_df.withColumn("_place", F.row_number().over(range_window) - 1)
        .join(offsets_df, [*group_cols, "_range"])
        .select(
            *df.columns,
            (F.col("_start") + F.col("_place")).alias("position"),
            "group_size",
        )
    )
