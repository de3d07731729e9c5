"""Data profiling: column statistics and value distributions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_numeric_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count, min and max in a single pass. Expects numeric columns."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
        )
        for name in df.columns
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def compute_value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Compute the count and relative frequency of each value in ``column``, including null."""
    count_col = f"{column}_count"
    counts_df = df.groupBy(column).agg(F.count("*").alias(count_col))
    return counts_df.withColumn(
        "share", F.col(count_col) / df.select(F.count("*")).scalar()
    )
