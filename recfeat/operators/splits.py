"""Random and time-based train/test splits, and batch assignment."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recfeat.functions.draws import DEFAULT_SEED, random_fraction
from recfeat.operators.identity import ROW_ID, number_duplicates, with_row_id
from recfeat.operators.ordering import with_random_position

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
TRAIN_FRACTION = 0.8
CUTOFF_RANK_ERROR = 0.05
QUANTILE_BINS = 16_384


def filter_by_split(df: DataFrame, *splits: str) -> DataFrame:
    """Return the rows whose ``split`` is one of ``splits``."""
    return df.filter(F.col("split").isin(*splits))


def is_sampled(
    key_cols: Sequence[str], fraction: float, seed: int = DEFAULT_SEED
) -> Column:
    """Return whether the row uniquely identified by ``key_cols`` is in a random sample of the given fraction."""
    return random_fraction(f"{seed} sample", *key_cols) < fraction


def assign_random_split(
    key_cols: Sequence[str],
    train_fraction: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Assign each unique key independently to ``TRAIN`` with probability ``train_fraction``, otherwise ``TEST``."""
    return F.when(
        random_fraction(f"{seed} split", *key_cols) < train_fraction, TRAIN
    ).otherwise(TEST)


def assign_time_split(time_col: str, cutoff: Column) -> Column:
    """Assign ``TRAIN`` at or before the cutoff, ``TEST`` after it, and null if the timestamp is null."""
    return F.when(F.col(time_col) <= cutoff, TRAIN).when(F.col(time_col) > cutoff, TEST)


def random_split(
    df: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
    by_content: bool = False,
) -> DataFrame:
    """Add a random ``split``, assigned independently to each row, including duplicates.

    The result is deterministic for the same input files. ``by_content`` keeps it stable even if the files
    are rewritten, at the cost of a shuffle.
    """
    keyed_df = number_duplicates(df) if by_content else with_row_id(df)
    return keyed_df.withColumn(
        "split", assign_random_split(keyed_df.columns, train_fraction, seed)
    ).drop(ROW_ID)


def time_split(
    df: DataFrame, time_col: str = "rated_at", train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add ``split`` and its ``cutoff``, the exact quantile of ``time_col``. Drop rows with a null timestamp."""
    cutoff = F.lit(exact_quantile(df, time_col, train_fraction)).cast("bigint")
    return df.filter(F.isnotnull(time_col)).withColumns(
        {"split": assign_time_split(time_col, cutoff), "cutoff": cutoff}
    )


def exact_quantile(df: DataFrame, column: str, quantile: float) -> int | None:
    """Return the smallest value of an integer column whose cumulative fraction is at least ``quantile``.

    To avoid sorting the data, each pass builds a fixed-size histogram of the remaining range and narrows to
    the bin containing the target rank. Two passes cover eight years of seconds; five cover any 64-bit range.
    """
    value = F.col(column)
    aggregates = F.min(value), F.max(value), F.count(value)
    low, high, count = df.agg(*aggregates).first()
    rank = math.ceil(Fraction(str(quantile)) * count)
    while low != high:
        bin_bits = ((high - low) // QUANTILE_BINS).bit_length()
        bins_df = (
            df.filter(value.between(low, high))
            .groupBy(F.shiftright(value, bin_bits))
            .agg(*aggregates)
        )
        for _, low, high, count in sorted(bins_df.collect()):
            if rank <= count:
                break
            rank -= count
    return low


def approximate_quantile(
    df: DataFrame,
    column: str,
    quantile: float = TRAIN_FRACTION,
    rank_error: float = CUTOFF_RANK_ERROR,
) -> int | None:
    """Return a column value whose relative rank is within ``rank_error`` of ``quantile``, in a single pass."""
    # Request 1/100 of the allowed error so that the sketch is exact on very small inputs.
    return df.agg(
        F.percentile_approx(column, quantile, math.ceil(100 / rank_error))
    ).first()[0]


def build_time_cutoff_report(
    df: DataFrame, time_col: str = "rated_at", train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Return one row with the approximate time cutoff and the exact train and test counts it would produce."""
    cutoff = F.lit(approximate_quantile(df, time_col, train_fraction)).cast("bigint")
    return df.agg(
        F.count(time_col).alias("timed_count"),
        cutoff.alias("cutoff"),
        F.count_if(F.col(time_col) <= cutoff).alias("train_count"),
        F.count_if(F.col(time_col) > cutoff).alias("test_count"),
    )


def assign_full_batches(
    df: DataFrame,
    key_col: str,
    group_col: str,
    batch_size: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly assign each group's rows to full batches; ``batch_no`` is null for the remainder."""
    batch_no = F.expr(f"position div {batch_size}")
    is_full = batch_no < F.expr(f"group_size div {batch_size}")
    shuffled_df = with_random_position(df, key_col, [group_col], seed)
    return shuffled_df.select(*df.columns, F.when(is_full, batch_no).alias("batch_no"))


def assign_epoch_batches(
    df: DataFrame, key_col: str, epochs: int, batch_size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Repeat the rows in a new random order for each ``epoch``, adding ``position`` and ``batch_no``."""
    repeated_df = df.select(F.explode(F.lit(list(range(epochs)))).alias("epoch"), "*")
    shuffled_df = with_random_position(repeated_df, key_col, ["epoch"], seed)
    return shuffled_df.drop("group_size").withColumn(
        "batch_no", F.expr(f"position div {batch_size}")
    )
