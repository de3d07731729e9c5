"""Window operations on skewed data.

A window processes each group in a single task, which fails when one user or job has a third of all rows.
``GroupSlicer`` splits only the oversized groups into contiguous ranges of their sort order, so that a window
partitioned by (group, slice) stays balanced. A slice can access earlier data in two ways: through replicated
lookback rows (``assign_with_context``), or through an aggregate of all preceding slices (``carry``).
Slice boundaries come from a sample, but results never depend on where they fall.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from recfeat.settings import HOT_GROUP_ROWS
from recfeat.workspace import get_shuffle_parallelism

SLICE = "_slice"
IS_OWNED = "_own"

SLICES_PER_TASK = 4
MIN_SAMPLES_PER_SLICE = 64
# Lookback is measured in sampled rows, so this ratio limits replicated rows to a tenth of a sliced group.
SAMPLES_PER_CONTEXT_ROW = 10
SAMPLES_PER_TASK = 200_000


def get_max_group_rows_per_task(df: DataFrame) -> int | None:
    """Return the per-task row limit for a single group, or None if no group can exceed it."""
    spark = df.sparkSession
    row_count = df.count()
    max_rows = max(
        HOT_GROUP_ROWS.of(spark),
        row_count // (SLICES_PER_TASK * get_shuffle_parallelism(spark)),
    )
    return max_rows if row_count > max_rows else None


class GroupSlicer:
    """Range-partition the oversized groups of ``df`` into slices, by ascending ``order`` with nulls first.

    The constructor eagerly counts and samples the key columns. The sample size and number of slices scale
    with shuffle parallelism, not data volume. Rows with equal sort keys stay in the same slice. Setting
    ``max_rows`` also caps slices at roughly that size, adding more slices as needed.
    """

    def __init__(
        self,
        df: DataFrame,
        group_col: str,
        order: Sequence[str],
        lookback: int = 0,
        max_rows: int | None = None,
    ) -> None:
        self.group = group_col
        self.order = list(order)
        self.cut_groups: list = []
        self._marks_passed = F.lit(0)

        keys_df = df.select(group_col, *order)
        if rows_per_slice := get_max_group_rows_per_task(keys_df):
            self._place_marks(
                keys_df, lookback, min(rows_per_slice, max_rows or rows_per_slice)
            )

    @property
    def window(self) -> WindowSpec:
        """The window partitioned by group and slice, sorted by ``order``."""
        return Window.partitionBy(self.group, SLICE).orderBy(*self.order)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the slice number, which is non-decreasing in each group's sort order."""
        return df.withColumn(SLICE, F.shiftright(self._marks_passed, 1))

    def assign_with_context(self, df: DataFrame) -> DataFrame:
        """Add the slice number and replicate at least ``lookback`` preceding rows into each slice.

        ``IS_OWNED`` is false for the replicated rows; drop them after computing the window.
        """
        if not self.cut_groups:
            return df.withColumns({SLICE: F.lit(0), IS_OWNED: F.lit(True)})
        boundary_idx = F.col(SLICE)
        ownership_flags = F.when(boundary_idx % 2 == 1, F.lit([True, False])).otherwise(
            F.lit([True])
        )
        return (
            df.withColumn(SLICE, self._marks_passed)
            .withColumn(IS_OWNED, F.explode(ownership_flags))
            .withColumn(
                SLICE, F.shiftright(boundary_idx, 1) + (~F.col(IS_OWNED)).cast("int")
            )
        )

    def carry(
        self,
        sliced_df: DataFrame,
        combine_fn: Callable[[str], Column],
        target_df: DataFrame | None = None,
        **aggregates: Column,
    ) -> DataFrame:
        """Compute each named aggregate per slice, then apply ``combine_fn`` over the group's preceding slices.

        The results are joined to ``sliced_df``, or to ``target_df`` if given, which must use the same slices.
        They are null in each group's first slice.
        """
        skewed_df = sliced_df.filter(
            F.col(self.group).isin(self.cut_groups) if self.cut_groups else F.lit(False)
        )
        preceding_window = (
            Window.partitionBy(self.group)
            .orderBy(SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        cumulative_df = (
            skewed_df.groupBy(self.group, SLICE)
            .agg(*[aggregate.alias(name) for name, aggregate in aggregates.items()])
            .withColumns(
                {name: combine_fn(name).over(preceding_window) for name in aggregates}
            )
        )
        # Safe to broadcast: one row per slice of an oversized group, bounded by shuffle parallelism.
        return (sliced_df if target_df is None else target_df).join(
            F.broadcast(cumulative_df), [self.group, SLICE], "left"
        )

    def running_sums(self, sliced_df: DataFrame, **values: Column) -> DataFrame:
        """Add the cumulative sum of each named value across the group's slices, including the current row."""
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        with_offsets_df = self.carry(
            sliced_df, F.sum, **{name: F.sum(value) for name, value in values.items()}
        )
        return with_offsets_df.withColumns(
            {
                name: F.coalesce(name, F.lit(0)) + F.sum(value).over(running_window)
                for name, value in values.items()
            }
        )

    def _place_marks(
        self, keys_df: DataFrame, lookback: int, rows_per_slice: int
    ) -> None:
        """Choose two boundaries per split point: the start of the next slice's lookback, and of the slice itself.

        The boundaries are ``lookback`` distinct sampled keys apart, so they span at least that many input rows.
        The sample is itself sorted in range partitions of bounded size, each choosing its own split points.
        """
        key = F.struct(self.group, *self.order)
        samples_per_slice = max(
            MIN_SAMPLES_PER_SLICE, SAMPLES_PER_CONTEXT_ROW * lookback
        )
        num_ranges = (
            1
            + samples_per_slice
            * SLICES_PER_TASK
            * get_shuffle_parallelism(keys_df.sparkSession)
            // SAMPLES_PER_TASK
        )
        range_window = Window.partitionBy(self.group, "_range").orderBy(*self.order)
        split_points = (
            keys_df.sample(min(1.0, samples_per_slice / rows_per_slice), seed=0)
            .repartitionByRange(num_ranges, *keys_df.columns)
            .distinct()
            .withColumn("_range", F.spark_partition_id())
            .select(
                self.group,
                F.row_number().over(range_window).alias("rank"),
                F.array(F.lag(key, lookback).over(range_window), key).alias("marks"),
            )
            .filter(F.col("rank") % samples_per_slice == 0)
            .select(self.group, F.to_json("marks").alias("marks"))
            .collect()
        )
        if not split_points:
            return
        self.cut_groups = list({point[self.group] for point in split_points})
        # A single literal keeps the boundaries identical across plan branches and task retries.
        boundaries_json = F.lit(
            "[" + ",".join(point.marks for point in split_points) + "]"
        )
        key_type = keys_df.schema.simpleString()
        boundaries = F.sort_array(
            F.flatten(F.from_json(boundaries_json, f"array<array<{key_type}>>"))
        )
        boundary_idx = _bisect_right(
            key.cast(key_type), boundaries, 2 * len(split_points)
        )
        self._marks_passed = F.when(
            F.col(self.group).isin(self.cut_groups), boundary_idx
        ).otherwise(0)


def _bisect_right(key: Column, boundaries: Column, num_boundaries: int) -> Column:
    """Count the sorted ``boundaries`` less than or equal to ``key``, using binary search."""
    steps = [1 << bit for bit in reversed(range(num_boundaries.bit_length()))]

    def search(value: Column) -> Column:
        return F.aggregate(
            F.lit(steps),
            F.lit(0),
            lambda acc, step: F.when(
                F.try_element_at(boundaries, acc + step) <= value, acc + step
            ).otherwise(acc),
        )

    # Wrap the key in an array so that it is evaluated once rather than at every step.
    return F.transform(F.array(key), search)[0]
