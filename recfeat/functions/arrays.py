"""Expressions for short arrays: expanding them into columns, ranking their values and padding them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_to_columns(array: Column | str, names: Sequence[str]) -> dict[str, Column]:
    """Map each name to the array element at the same index, or to null if the array is too short."""
    return {name: F.get(array, index) for index, name in enumerate(names)}


def distinct_by_frequency(tokens: Column | str) -> Column:
    """Return an array's distinct values by descending frequency, breaking ties by first occurrence."""
    sort_keys = F.transform(
        F.array_distinct(tokens),
        lambda token, index: F.struct(
            F.size(F.array_remove(tokens, token)).alias("others"),
            index.alias("appearance"),
            token.alias("token"),
        ),
    )
    return F.sort_array(sort_keys)["token"]


def argmax(values: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of the maximum."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def one_hot(index: Column, depth: int) -> Column:
    """One-hot encode ``index`` as ``depth`` integers; all zeros if it is null or out of range."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(depth - 1)),
        lambda position: position.eqNullSafe(index).cast("int"),
    )


def pad_or_truncate(array: Column | str, length: int) -> Column:
    """Truncate or null-pad an array to ``length``. A null array is treated as empty."""
    values = F.coalesce(array, F.array())
    padding = F.array_repeat(F.lit(None), length - F.size(values))
    return F.when(F.size(values) == length, values).otherwise(
        F.slice(F.concat(values, padding), 1, length)
    )
