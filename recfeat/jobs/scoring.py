"""Batch inference on a directory of CSV files with a saved or published model."""

from pyspark.sql import DataFrame, SparkSession

from recfeat.models.digits import DigitClassifier
from recfeat.models.ranking import Ranker
from recfeat.sources.csv_files import read_samples
from recfeat.sources.number_lines import read_matrix
from recfeat.sources.tables import write_table
from recfeat.workspace import require_non_overlapping_paths


def score_samples(
    spark: SparkSession, model: str, source: str, output: str
) -> DataFrame:
    """Score CSV samples with a saved ranker and write the samples and their scores as Parquet."""
    require_non_overlapping_paths(spark, source, output)
    return write_table(
        Ranker.load(spark, model).score(read_samples(spark, source)), output
    )


def classify_images(
    spark: SparkSession, model: str, source: str, output: str
) -> DataFrame:
    """Classify unlabelled CSV images with a saved classifier and write the rows and predicted digits as Parquet."""
    require_non_overlapping_paths(spark, source, output)
    images = read_matrix(spark, source).selectExpr("fields", "fields AS pixels")
    return write_table(DigitClassifier.load(spark, model).classify(images), output)
