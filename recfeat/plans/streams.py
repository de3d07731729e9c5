"""Streaming queries that incrementally update tables from the available input files.

Rerunning a query with the same ``output`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from recfeat.models.digits import DigitClassifier
from recfeat.sources.tables import read_table, stream_table
from recfeat.streaming import live
from recfeat.workspace import new_scratch_folder


def log_metrics_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the job logs and append deduplicated metric records."""
    logs = stream_table(spark, data_dir, "job_logs")
    return live.stream_metric_readings(
        logs, output or new_scratch_folder(spark, "metric-readings")
    ).catch_up()


def latest_metrics_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each job's latest and maximum metric values."""
    logs = stream_table(spark, data_dir, "job_logs")
    return live.stream_latest_metrics(
        logs, output or new_scratch_folder(spark, "latest-metrics")
    ).catch_up()


def rating_ingest_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse and label incoming rating lines; malformed records are quarantined and not returned."""
    lines = stream_table(spark, data_dir, "rating_lines")
    parsed_df = live.stream_parsed_ratings(
        lines, output or new_scratch_folder(spark, "delivered-ratings")
    ).catch_up()
    return parsed_df.filter("accepted").drop("accepted", "rejected_text")


def movie_stats_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each movie's rating count, mean and standard deviation."""
    ratings = stream_table(spark, data_dir, "ratings")
    return live.stream_movie_stats(
        ratings, output or new_scratch_folder(spark, "movie-stats")
    ).catch_up()


def user_features_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each user's recent-history features, merging late ratings in event-time order."""
    ratings = stream_table(spark, data_dir, "ratings")
    return (
        live.stream_user_features(
            ratings, output or new_scratch_folder(spark, "user-features")
        )
        .catch_up()
        .drop("frame")
    )


def digit_scoring_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify incoming images with the saved model."""
    model = DigitClassifier.from_layers(read_table(spark, data_dir, "digit_layers"))
    images = stream_table(spark, data_dir, "digit_images")
    return live.stream_digit_predictions(
        images, model, output or new_scratch_folder(spark, "digit-predictions")
    ).catch_up()


def ranking_quality_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each ranking model's daily accuracy and log loss as its scores arrive."""
    scores = stream_table(spark, data_dir, "ranking_scores")
    samples = read_table(spark, data_dir, "ranking_samples")
    return live.stream_ranking_quality(
        scores, samples, output or new_scratch_folder(spark, "ranking-quality")
    ).catch_up()
