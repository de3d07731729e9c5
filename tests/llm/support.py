"""Helpers for the corpus tests. All text generated by these tests is synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from recfeat.llm.tables import SCHEMAS
from tests.support import assert_rows, get_sample_data_dir, collect_tuples

DOCS_SCHEMA = "doc_id bigint, text string"
VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str, clashing: str = ""
) -> DataFrame:
    """Create a DataFrame, adding a dummy column for each name in ``clashing`` to test name collisions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema).select(
        "*", *[F.lit("?").alias(name) for name in clashing.split()]
    )


def sample_rows(scale: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples."""
    return collect_tuples(
        pq.read_table(
            f"{get_sample_data_dir(scale)}/{table_name}.parquet", columns=list(columns)
        )
    )


def assert_matches_corpus_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame matches the schema and rows of a DuckDB query over the corpus tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if name in sql:
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
                )
        expected = connection.sql(sql).to_arrow_table()
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows(actual, collect_tuples(expected))


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate synthetic words with a long-tailed frequency distribution."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    """Return a copy with random word substitutions, deletions and insertions."""
    edited = list(original)
    for _ in range(n_edits):
        position = rng.randrange(len(edited) + 1)
        edited[position : position + rng.randrange(2)] = words(rng, rng.randrange(2))
    return edited


def find_connected_components(
    node_ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each node ID to the smallest ID in its connected component."""
    components = {node: {node} for node in node_ids}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
