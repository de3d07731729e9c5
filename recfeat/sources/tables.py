"""Schemas, readers and writers for the Parquet tables in a data folder."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, rated_at bigint",
    "movies": "movie_id bigint, title string, genres string",
    "rating_lines": "file_name string, line_no bigint, line string",
    "movie_vectors": "movie_id bigint, embedding array<float>",
    "user_vectors": "user_id bigint, embedding array<float>",
    "ranking_samples": """
        sample_id bigint, split string, movie_id bigint, user_id bigint, rating double, rated_at bigint,
        label int, release_year int, movie_genre1 string, movie_genre2 string, movie_genre3 string,
        movie_rating_count bigint, movie_avg_rating double, movie_rating_stddev double,
        user_rated_movie1 bigint, user_rated_movie2 bigint, user_rated_movie3 bigint,
        user_rated_movie4 bigint, user_rated_movie5 bigint, user_rating_count bigint,
        user_avg_release_year int, user_release_year_stddev double, user_avg_rating double,
        user_rating_stddev double, user_genre1 string, user_genre2 string, user_genre3 string,
        user_genre4 string, user_genre5 string""",
    "ranking_scores": "sample_id bigint, model_name string, scored_at timestamp_ntz, score double",
    "digit_images": "image_id bigint, split string, label int, pixels array<int>",
    "digit_scores": "image_id bigint, model_name string, scored_at timestamp_ntz, probs array<float>",
    "digit_layers": "layer_no int, weights array<array<float>>, bias array<float>",
    "training_jobs": """
        job_id bigint, study_id bigint, task string, status string, started_at timestamp_ntz,
        learning_rate double, epochs int, batch_size int""",
    "job_logs": "job_id bigint, line_no bigint, logged_at timestamp_ntz, line string",
}
# Always overwrite all partitions and write a _SUCCESS marker on commit, regardless of the cluster defaults.
WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a single file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a Parquet table in overwrite mode and return a DataFrame that reads it back."""
    df.write.options(**WRITE_OPTIONS).parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def from_records(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a small list of records, ignoring keys that are not in the schema."""
    columns = {
        name: [record[name] for record in records]
        for name in StructType.fromDDL(schema).names
    }
    return spark.createDataFrame(pa.table(columns), schema)


def write_records(
    spark: SparkSession, records: Sequence[Mapping], schema: str, path: str
) -> DataFrame:
    """Overwrite ``path`` with a small list of records as a single Parquet file, and return them as a DataFrame."""
    return write_table(from_records(spark, records, schema).coalesce(1), path)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream that processes each existing or new file once."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts only a folder or a glob; the braces form a glob that also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
