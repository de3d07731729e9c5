"""Model persistence and versioning. A model is a Parquet directory with one row per weight array and one per id."""

import json
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from recfeat.arrow import Arrays
from recfeat.sources.tables import write_table
from recfeat.workspace import list_committed_folders

MODEL_SCHEMA = "name string, shape array<bigint>, values array<double>, settings string, id bigint, vector array<float>"


def save_weights(
    spark: SparkSession,
    path: str,
    weights: Arrays,
    settings: dict,
    ids: DataFrame | None = None,
) -> None:
    """Write the weights, model settings and optional ``ids`` embedding table, overwriting any existing model."""
    columns = {
        "name": list(weights),
        "shape": [weight.shape for weight in weights.values()],
        "values": [weight.ravel().astype(np.float64) for weight in weights.values()],
        "settings": [json.dumps(settings)] * len(weights),
        "id": pa.nulls(len(weights), pa.int64()),
        "vector": pa.nulls(len(weights), pa.list_(pa.float32())),
    }
    weights_df = spark.createDataFrame(pa.table(columns), MODEL_SCHEMA).coalesce(1)
    write_table(
        weights_df.unionByName(ids, allowMissingColumns=True) if ids else weights_df,
        path,
    )


def load_weights(spark: SparkSession, path: str) -> tuple[Arrays, dict]:
    """Read the weights and settings written by ``save_weights``."""
    weights_df = (
        spark.read.schema(MODEL_SCHEMA)
        .parquet(path)
        .filter("id IS NULL")
        .drop("id", "vector")
    )
    names, shapes, values, settings = weights_df.toArrow().columns
    arrays = [
        flat.values.to_numpy().reshape(shape)
        for flat, shape in zip(values, shapes.to_pylist())
    ]
    return dict(zip(names.to_pylist(), arrays)), json.loads(settings[0].as_py())


def load_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read the id embedding table written by ``save_weights`` without collecting it to the driver."""
    return (
        spark.read.schema(MODEL_SCHEMA)
        .parquet(path)
        .filter("id IS NOT NULL")
        .select("name", "id", "vector")
    )


def make_timestamped_path(base_path: str) -> str:
    """Return a path named with the current UTC timestamp, so versions sort chronologically and are not overwritten."""
    return f"{base_path}/{datetime.now(UTC):%Y%m%d%H%M%S%f}"


def get_latest_version(spark: SparkSession, base_path: str) -> str:
    """Return the path of the latest committed model under ``base_path``, ignoring in-progress writes."""
    versions = list_committed_folders(spark, base_path)
    if not versions:
        raise FileNotFoundError(f"no complete model in {base_path}")
    return f"{base_path}/{versions[-1]}"
