"""Deterministic pseudo-random values, computed by hashing a seed and a row key.

Unlike ``rand``, they are independent of partitioning and row order, so they are stable across task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
DOUBLE_PRECISION_BITS = 53


def random_long(seed: int | str, *key: Column | str) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return F.xxhash64(F.lit(str(seed)), *key)


def random_below(limit: Column | int, seed: int | str, *key: Column | str) -> Column:
    """Return a uniformly distributed integer in [0, ``limit``)."""
    return F.pmod(random_long(seed, *key), F.lit(limit))


def random_fraction(seed: int | str, *key: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    steps = 1 << DOUBLE_PRECISION_BITS
    return random_below(steps, seed, *key) / steps


def fingerprint(value: Column | str) -> Column:
    """Return a 128-bit hash of a value. A 64-bit hash would have collisions at a trillion distinct values."""
    return F.struct(
        random_long("high", value).alias("high"), random_long("low", value).alias("low")
    )
