"""Shared test helpers for building sample tables, querying them with DuckDB and comparing results."""

import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from recfeat.sources.tables import SCHEMAS


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(_to_arrow_table(name, rows), SCHEMAS[name])


def as_job_log(spark: SparkSession, stdout: str) -> DataFrame:
    """Convert a job's captured stdout to a ``job_logs`` DataFrame with one row per line."""
    return table(
        spark,
        "job_logs",
        [(1, line_no, None, line) for line_no, line in enumerate(stdout.split("\n"))],
    )


def write_table(
    data_dir: Path, name: str, rows: Iterable[Sequence], part: str = "part"
) -> None:
    """Write rows as a Parquet part file of the named table under ``data_dir``."""
    table_path = data_dir / f"{name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(name, rows), table_path / f"{part}.parquet")


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            table_path = Path(data_dir, f"{name}.parquet")
            if table_path.exists():
                files = table_path / "*.parquet" if table_path.is_dir() else table_path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as a list of tuples."""
    columns = (data.toArrow() if isinstance(data, DataFrame) else data).columns
    return list(zip(*[column.to_pylist() for column in columns]))


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that two results contain the same rows, ignoring order and floating-point rounding errors."""
    actual = sorted(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual,
        key=_sort_key,
    )
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(actual: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that a DataFrame matches the column names, types and rows returned by a DuckDB query."""
    expected = run_sql(data_dir, sql)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows(actual, collect_tuples(expected))


def assert_binomial(count: int, trials: int, probability: float) -> None:
    """Assert that a count is within five standard deviations of the binomial mean."""
    assert abs(count - trials * probability) <= 5 * math.sqrt(
        trials * probability * (1 - probability)
    )


def roc_auc(labels: Sequence[int | None], scores: Sequence[float]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    positives, negatives = (
        np.sort([s for s, label in zip(scores, labels) if label == target])
        for target in (1, 0)
    )
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def _to_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def _sort_key(value: object) -> tuple:
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(element) for element in value])
    if isinstance(value, float):
        # The offset moves round numbers off rounding boundaries, where floating-point error could change the order.
        return (2,) if math.isnan(value) else (1, round(value + math.pi * 1e-7, 5))
    return (0,) if value is None else (1, value)


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return found == wanted or (
            len(found) == len(wanted) and all(map(_is_close, found, wanted))
        )
    if isinstance(found, float) and isinstance(wanted, (int, float)):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
