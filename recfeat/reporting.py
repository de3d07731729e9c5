"""Console output helpers for jobs. Metric lines use the formats that ``recfeat.operators.logs`` parses."""

import sys

from pyspark.sql import DataFrame

from recfeat.workspace import checkpoint


def log(message: str) -> None:
    """Print a message in a single write, so that output from concurrent steps does not interleave."""
    sys.stdout.write(f"{message}\n")


def show(title: str, df: DataFrame, limit: int = 100) -> None:
    """Print a title and the first ``limit`` rows of a DataFrame in a single write."""
    rows = df.take(limit + 1)
    cells = [
        df.columns,
        *[
            ["null" if value is None else str(value) for value in row]
            for row in rows[:limit]
        ],
    ]
    widths = [max(map(len, column)) for column in zip(*cells)]
    lines = [f"|{'|'.join(map(str.ljust, row, widths))}|" for row in cells]
    log("\n".join([title, *lines, *["..."] * (len(rows) > limit)]))


def show_and_return(title: str, df: DataFrame, order_by: str) -> DataFrame:
    """Sort a DataFrame by ``order_by``, print its first rows and return it, checkpointing to avoid recomputation."""
    sorted_df = checkpoint(df).orderBy(order_by)
    show(title, sorted_df)
    return sorted_df


def preview(title: str, df: DataFrame, limit: int = 5) -> None:
    """Print a DataFrame's schema and its first ``limit`` rows."""
    show(f"{title}\n{df.schema.treeString()}", df, limit)
