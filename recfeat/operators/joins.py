"""Skew-aware joins between fact tables and lookup tables with one row per key."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recfeat.operators.slices import get_max_group_rows_per_task
from recfeat.workspace import fits_broadcast, fits_hash_join, materialize

SALT = "_salt"
FANOUT = "_fanout"
SAMPLES_PER_SALT_BUCKET = 100


@dataclass(frozen=True)
class SharedShuffle:
    """A shuffle on ``key`` shared by a grouping on (``key``, ``other``) and a subsequent ``join_lookup_tables``.

    Hot keys are salted by ``other``, which spreads their rows across partitions without splitting any group.
    """

    key: str
    other: str
    fanouts: DataFrame | None

    @classmethod
    def plan(
        cls, df: DataFrame, key: str, secondary_key: str
    ) -> "SharedShuffle | None":
        """Detect hot keys. Return None if salting cannot split one: it is null, or its duplicates overflow a bucket."""
        duplicate_ratio = 1 - F.count_distinct(secondary_key) / F.count("*")
        hot_keys_df = estimate_hot_key_fanouts(
            df.select(key, secondary_key), key, duplicate_ratio.alias("repeated")
        )
        if hot_keys_df is None:
            return cls(key, secondary_key, None)
        unsplittable_df = hot_keys_df.filter(
            F.isnull(key) | (F.col("repeated") * F.col(FANOUT) > 1)
        )
        return (
            cls(key, secondary_key, hot_keys_df.drop("repeated"))
            if unsplittable_df.isEmpty()
            else None
        )

    @property
    def columns(self) -> list[str]:
        """The partitioning columns, which are also the join keys."""
        return [self.key] if self.fanouts is None else [self.key, SALT]

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition ``df``, salting any hot keys. The salt column remains until ``join_lookup_tables`` drops it."""
        if self.fanouts is not None:
            df = _add_salt(df, self.key, self.fanouts, F.xxhash64(self.other)).select(
                *df.columns, SALT
            )
        return df.repartition(*self.columns)


def join_lookup_tables(
    facts: DataFrame,
    key: str,
    *tables: DataFrame,
    how: str = "left",
    keys_from: DataFrame | None = None,
    dealt_by: SharedShuffle | None = None,
    prefer_hash: bool = False,
) -> DataFrame:
    """Join ``facts`` to each of the lookup ``tables``, which must have at most one row per ``key``.

    Spark broadcasts tables under its size threshold. The rest are joined in one shared shuffle, with each
    hot key salted across as many tasks as its row count requires. Hot keys are detected by sampling
    ``facts``; if that is expensive to compute, pass a cheaper DataFrame with the same keys as ``keys_from``.
    Facts already partitioned on this key by ``dealt_by`` are not reshuffled. ``prefer_hash`` uses a shuffle
    hash join when the lookup partitions fit in memory, which avoids sorting the facts.
    """
    broadcast_tables = [table for table in tables if fits_broadcast(table)]
    shuffle_tables = [table for table in tables if table not in broadcast_tables]
    joined_df = facts
    if shuffle_tables:
        keys_df = (facts if keys_from is None else keys_from).select(key)
        fanouts = (
            dealt_by.fanouts if dealt_by else estimate_hot_key_fanouts(keys_df, key)
        )
        use_hash_join = prefer_hash and all(map(fits_hash_join, shuffle_tables))
        join_keys = [key]
        if fanouts is not None:
            if not dealt_by:
                # The partition ID also spreads duplicate rows and, unlike row order, is stable across task retries.
                joined_df = _add_salt(
                    facts,
                    key,
                    fanouts,
                    F.xxhash64(F.spark_partition_id(), *facts.columns),
                )
            shuffle_tables = [
                _replicate_hot_keys(table, key, fanouts) for table in shuffle_tables
            ]
            join_keys.append(SALT)
        for table in shuffle_tables:
            joined_df = joined_df.join(
                table.hint("shuffle_hash") if use_hash_join else table, join_keys, how
            )
    for table in broadcast_tables:
        joined_df = joined_df.join(table, key, how)
    lookup_cols = [name for table in tables for name in table.columns if name != key]
    return joined_df.select(
        *[name for name in facts.columns if name != SALT], *lookup_cols
    )


def with_salt(
    df: DataFrame, key: str, salt_col: str, keys_from: DataFrame
) -> DataFrame:
    """Add a salt column that spreads a hot key's distinct rows evenly across buckets, and is 0 for other keys."""
    fanouts = estimate_hot_key_fanouts(keys_from.select(key), key)
    if fanouts is None:
        return df.withColumn(salt_col, F.lit(0))
    return _add_salt(df, key, fanouts, F.xxhash64(*df.columns)).withColumnRenamed(
        SALT, salt_col
    )


def materialize_for_size_stats(table: DataFrame, name: str) -> DataFrame:
    """Materialize an aggregate if needed so Spark uses its actual size instead of assuming the size of its input."""
    return table if fits_broadcast(table) else materialize(table, name)


def estimate_hot_key_fanouts(
    keys_df: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame | None:
    """Return the keys that exceed the per-task row limit and their salt bucket counts, or None if there are none.

    There are only a few buckets per shuffle task, which bounds the result and makes it safe to broadcast.
    Any ``extra_aggs`` are computed over the sampled rows of each key.
    """
    rows_per_bucket = get_max_group_rows_per_task(keys_df)
    if rows_per_bucket is None:
        return None
    fraction = min(1.0, SAMPLES_PER_SALT_BUCKET / rows_per_bucket)
    num_buckets = F.ceil(F.count("*") / (fraction * rows_per_bucket)).cast("int")
    fanouts = (
        keys_df.sample(fraction, seed=0)
        .groupBy(key)
        .agg(num_buckets.alias(FANOUT), *extra_aggs)
        .filter(F.col(FANOUT) > 1)
    )
    arrow_table = fanouts.toArrow()
    return (
        F.broadcast(keys_df.sparkSession.createDataFrame(arrow_table))
        if arrow_table.num_rows
        else None
    )


def _add_salt(
    facts: DataFrame, key: str, fanouts: DataFrame, hash_expr: Column
) -> DataFrame:
    salt = F.when(F.col(FANOUT).isNull(), 0).otherwise(
        F.pmod(hash_expr, FANOUT).cast("int")
    )
    return facts.join(fanouts, key, "left").withColumn(SALT, salt).drop(FANOUT)


def _replicate_hot_keys(table: DataFrame, key: str, fanouts: DataFrame) -> DataFrame:
    salts = F.sequence(F.lit(0), F.coalesce(FANOUT, F.lit(1)) - 1)
    return (
        table.join(fanouts, key, "left").withColumn(SALT, F.explode(salts)).drop(FANOUT)
    )
