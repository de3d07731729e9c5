"""Deterministic row IDs that distinguish duplicate rows and are stable across runs and task retries."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recfeat.workspace import checkpoint

ROW_ID = "_row_id"
COPIES_PER_TASK_ROW = 65_536


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a ``ROW_ID`` column that distinguishes otherwise identical rows.

    Parquet rows are identified by file name and row index, with no shuffle. Other sources use ``number_duplicates``.
    """
    if not _has_row_index_metadata(df):
        return checkpoint(number_duplicates(df))
    metadata = df.metadataColumn("_metadata")
    return df.withColumn(
        ROW_ID, F.xxhash64(metadata["file_name"], metadata["row_index"])
    )


def number_duplicates(df: DataFrame) -> DataFrame:
    """Add ``ROW_ID`` as 0, 1, ... within each group of duplicate rows, regardless of storage layout.

    Duplicates are counted before the shuffle, and large groups are exploded back into rows across multiple tasks.
    """
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    is_large_group = F.col("_copies") > COPIES_PER_TASK_ROW
    chunk_starts = F.sequence(
        F.lit(0), F.col("_copies") - 1, F.lit(COPIES_PER_TASK_ROW)
    )
    large_groups_df = (
        counts_df.filter(is_large_group)
        .withColumn("_start", F.explode(chunk_starts))
        .repartition("_start")
    )
    chunks_df = (
        counts_df.filter(~is_large_group)
        .withColumn("_start", F.lit(0))
        .unionByName(large_groups_df)
    )
    chunk_end = F.least(F.col("_start") + COPIES_PER_TASK_ROW, "_copies")
    return chunks_df.select(
        *df.columns, F.explode(F.sequence("_start", chunk_end - 1)).alias(ROW_ID)
    )


def _has_row_index_metadata(df: DataFrame) -> bool:
    try:
        metadata_field = df.select(df.metadataColumn("_metadata")).schema[0]
    except AnalysisException:
        return False
    return "row_index" in metadata_field.dataType.names
