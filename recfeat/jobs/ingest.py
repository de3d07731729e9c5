"""Ingestion of rating files, or their raw lines, into a typed table."""

from pyspark.sql import DataFrame, SparkSession

from recfeat.operators.rating_lines import parse_rating_lines
from recfeat.sources.csv_files import RATINGS_FILE, read_ratings
from recfeat.sources.tables import write_table
from recfeat.workspace import materialize


def parse_rating_file(spark: SparkSession, source: str) -> DataFrame:
    """Materialise a folder's ratings.csv as a scratch table, so that multi-pass jobs parse it only once."""
    return materialize(read_ratings(spark, f"{source}/{RATINGS_FILE}"), "ratings")


def ingest_rating_lines(lines: DataFrame, output: str) -> DataFrame:
    """Parse and deduplicate ``lines`` and write them in one pass, overwriting existing output.

    The ``accepted=true`` partition is the typed ratings table. ``accepted=false`` quarantines rejected lines with
    their file, line number and text, so that bad records neither fail the job nor get dropped silently.
    """
    return write_table(
        parse_rating_lines(lines).distinct(), output, partition_by="accepted"
    ).drop("rejected_text")
