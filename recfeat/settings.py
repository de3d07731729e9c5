"""Tuning thresholds, set through the Spark conf. They affect how work is partitioned, never the results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting and its default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value from the session conf, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Skew threshold: groups with at most this many rows are never sliced or salted.
HOT_GROUP_ROWS = IntSetting("spark.recfeat.hotGroupRows", 25_000)
# Maximum number of vectors per task in a nearest-neighbour search.
SEARCH_BLOCK_VECTORS = IntSetting("spark.recfeat.searchBlockVectors", 1_000_000)
# Approximate row limit for tasks whose memory usage grows with their input.
TASK_ROWS = IntSetting("spark.recfeat.taskRows", 2_000_000)
# Maximum bytes per shuffle partition for a hash join. Larger tables use a sort-merge join, which can spill.
HASH_JOIN_BYTES = IntSetting("spark.recfeat.hashJoinBytes", 8_000_000)
