"""Streaming sinks: append-only tables, and upsert tables with one current row per key.

A job stores its table and checkpoint in one output folder. When restarted on that folder, it resumes
without losing or duplicating rows. No watermark is set, so late data is never dropped.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from recfeat.operators.ordering import top_n_per_group
from recfeat.sources.tables import write_table
from recfeat.workspace import (
    Scratch,
    default_settings,
    list_committed_folders,
    get_task_slots,
)

# RocksDB spills to disk, so state size is not limited by executor memory.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCHES_PER_SNAPSHOT = 16


@dataclass(frozen=True)
class LiveTable:
    """A table maintained by a streaming query; ``read`` returns its current contents."""

    spark: SparkSession
    output: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``1 minute``, or with ``availableNow`` if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        state_settings = {
            "spark.sql.streaming.stateStore.providerClass": STATE_STORE,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            "spark.sql.shuffle.partitions": str(get_task_slots(self.spark)),
        }
        with default_settings(self.spark, state_settings):
            return (
                self.writer.option("checkpointLocation", f"{self.output}/progress")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self) -> DataFrame:
        """Process all available files and return the table."""
        self.start().awaitTermination()
        return self.read()


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table on plain Parquet: each batch writes its own folder, and reads keep the latest row per key.

    Replaying a batch overwrites its folder. Every ``BATCHES_PER_SNAPSHOT``th batch writes a full snapshot, so
    readers merge only the latest snapshot and the batches after it.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    schema: StructType | str

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must have one row per key."""
        if batch_id % BATCHES_PER_SNAPSHOT == 0:
            df = self._newest([*self._batches(before=batch_id), df])
        write_table(df, f"{self.path}/{batch_id}")

    def read(
        self, before: int | None = None, keys_in: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally limited to batch ids below ``before`` and keys in ``keys_in``."""
        batches = self._batches(before) or [
            self.spark.createDataFrame([], self.schema).limit(0)
        ]
        return self._newest(batches, keys_in)

    def _batches(self, before: int | None) -> list[DataFrame]:
        batch_ids = [
            n
            for n in sorted(map(int, list_committed_folders(self.spark, self.path)))
            if before is None or n < before
        ]
        snapshot_id = max(
            (
                batch_id
                for batch_id in batch_ids
                if batch_id % BATCHES_PER_SNAPSHOT == 0
            ),
            default=0,
        )
        return [
            self.spark.read.schema(self.schema).parquet(f"{self.path}/{n}")
            for n in batch_ids
            if n >= snapshot_id
        ]

    def _newest(
        self, batches: list[DataFrame], keys_in: DataFrame | None = None
    ) -> DataFrame:
        df = reduce(
            DataFrame.unionByName,
            [batch.withColumn("_age", F.lit(-n)) for n, batch in enumerate(batches)],
        )
        if keys_in is not None:
            df = df.join(
                keys_in.select(*self.key).distinct(), list(self.key), "left_semi"
            )
        if len(batches) > 1:
            df = top_n_per_group(df, self.key, ["_age"], 1, "_rank")
        return df.select(*batches[0].columns)


def append(df: DataFrame, output: str, partition_by: Sequence[str] = ()) -> LiveTable:
    """Append a stream to a Parquet table. Readers see only files from committed batches."""
    spark, path = df.sparkSession, f"{output}/table"
    writer = (
        df.writeStream.format("parquet").partitionBy(*partition_by).option("path", path)
    )
    return LiveTable(
        spark,
        output,
        writer,
        lambda: spark.read.schema(df.schema).parquet(path).select(*df.columns),
    )


def append_deduplicated(
    df: DataFrame, key: Sequence[str], output: str, partition_by: Sequence[str] = ()
) -> LiveTable:
    """Append a stream deduplicated by ``key``. Exact duplicates are dropped per Arrow batch before the shuffle."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return append(
        df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(key)),
        output,
        partition_by,
    )


def upsert(aggregated_df: DataFrame, key: Sequence[str], output: str) -> LiveTable:
    """Upsert the updated rows of a streaming aggregation by ``key``."""
    table = UpsertTable(
        aggregated_df.sparkSession, f"{output}/table", key, aggregated_df.schema
    )
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return LiveTable(table.spark, output, writer, table.read)


def aggregate_incrementally(
    df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
    output: str,
) -> LiveTable:
    """Incrementally maintain aggregates that a native streaming aggregation cannot express.

    ``aggregate`` reduces a micro-batch to one row per key and may use any batch operator. ``merge`` combines those
    rows with the stored rows for the same keys, so the output table also serves as the state store.
    """
    spark = df.sparkSession
    schema = aggregate(spark.createDataFrame([], df.schema).limit(0)).schema
    table = UpsertTable(spark, f"{output}/table", key, schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not batch_id:
            table.upsert(aggregate(batch_df), batch_id)
            return
        with Scratch(batch_df.sparkSession) as scratch:
            updates_df = scratch.table(aggregate(batch_df), "arrived")
            table.upsert(
                merge(updates_df.unionByName(table.read(batch_id, keys_in=updates_df))),
                batch_id,
            )

    return LiveTable(
        spark, output, df.writeStream.foreachBatch(process_batch), table.read
    )
