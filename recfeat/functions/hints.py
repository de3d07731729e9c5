"""Optimiser and codegen workarounds that avoid slow query plans without changing values."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(column: Column) -> Column:
    """Prevent Spark from re-evaluating an expensive expression, such as parsing, in every filter on its result."""
    return F.explode(F.array(column))


def without_codegen(column: Column) -> Column:
    """Skip whole-stage codegen, where arithmetic over many vectors yields a method too large for the JVM to compile.

    A lambda keeps the projection out of that method, so it is compiled as several small methods instead.
    """
    return F.when(F.expr("exists(array(true), always -> always)"), column)


def with_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Prevent Spark from eliminating a sort, or repeating a shuffle for a consumer that reads fewer columns.

    The filter is always true, but it references every column and nothing can be pushed down past it.
    """
    return df.filter(F.spark_partition_id() >= F.least(F.hash(*df.columns), F.lit(0)))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, whose lambdas would otherwise recompute it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
