"""CSV ingestion, export and data profiling for ratings and movies."""

from pyspark.sql import DataFrame, SparkSession

from recfeat import reporting
from recfeat.jobs.ingest import ingest_rating_lines
from recfeat.operators import profiling
from recfeat.sources import csv_files
from recfeat.sources.tables import read_table
from recfeat.workspace import new_scratch_folder


def ratings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the ratings schema and five rows, and return each column's row count, null count and value range."""
    ratings = read_table(spark, data_dir, "ratings")
    reporting.preview("Ratings", ratings)
    return profiling.profile_numeric_columns(ratings)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return the count and share of each rating value, in ascending rating order."""
    ratings = read_table(spark, data_dir, "ratings")
    return reporting.show_and_return(
        "Rating distribution",
        profiling.compute_value_distribution(ratings, "rating"),
        "rating",
    )


def rating_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw rating lines, write valid records to a table and quarantine malformed ones."""
    lines = read_table(spark, data_dir, "rating_lines")
    return ingest_rating_lines(
        lines, output or new_scratch_folder(spark, "rating-ingest")
    )


def movie_csv_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write the movies as CSV with a header and read them back; lossless except that empty strings become null."""
    output = output or new_scratch_folder(spark, "movies-csv")
    csv_files.write_csv(read_table(spark, data_dir, "movies"), output, single_file)
    return csv_files.read_movies(spark, output, empty_as_null=True)
