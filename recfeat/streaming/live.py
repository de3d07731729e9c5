"""Live table definitions. Each function takes a stream and an output folder, and reuses the batch operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recfeat.functions.metrics import is_correct, log_loss
from recfeat.functions.ratings import like_label
from recfeat.models.digits import DigitClassifier
from recfeat.operators import logs, movies, rating_lines, users
from recfeat.operators.logs import METRIC_PATTERNS, MetricPatterns
from recfeat.operators.ranking_quality import MODEL, join_scores_with_labels
from recfeat.streaming.sinks import (
    LiveTable,
    append,
    append_deduplicated,
    aggregate_incrementally,
    upsert,
)


def stream_metric_readings(
    job_logs: DataFrame, output: str, patterns: MetricPatterns = METRIC_PATTERNS
) -> LiveTable:
    """Extract metric readings from the logs and append them, deduplicated by log line and metric."""
    return append_deduplicated(
        logs.extract_metrics(job_logs, patterns), [*logs.LINE_KEY, "metric"], output
    )


def stream_latest_metrics(
    job_logs: DataFrame, output: str, patterns: MetricPatterns = METRIC_PATTERNS
) -> LiveTable:
    """Upsert the latest and maximum value for each job and metric."""
    return upsert(
        logs.get_latest_metrics(job_logs, patterns), ["job_id", "metric"], output
    )


def stream_parsed_ratings(lines: DataFrame, output: str) -> LiveTable:
    """Parse and deduplicate lines, partitioned by ``accepted``. Valid rows are labelled; rejects keep their text."""
    parsed_df = rating_lines.parse_rating_lines(lines).withColumn(
        "label", F.when(F.col("accepted"), like_label())
    )
    return append_deduplicated(
        parsed_df, rating_lines.LINE_KEY, output, partition_by=["accepted"]
    )


def stream_movie_stats(ratings: DataFrame, output: str) -> LiveTable:
    """Upsert the rating count, mean and standard deviation for each movie."""
    return upsert(movies.rating_stats(ratings), ["movie_id"], output)


def stream_user_features(ratings: DataFrame, output: str) -> LiveTable:
    """Maintain features over each user's latest ratings by event time, storing those ratings in ``frame``."""

    def merge_features(df: DataFrame) -> DataFrame:
        return users.current_features(df.select("user_id", F.inline("frame")))

    return aggregate_incrementally(
        ratings, users.current_features, merge_features, ["user_id"], output
    )


def stream_digit_predictions(
    images: DataFrame, model: DigitClassifier, output: str
) -> LiveTable:
    """Append the predicted digit and its probability for each valid image."""
    predictions = model.classify(images.select("image_id", "pixels"))
    return append(
        predictions.select(
            "image_id", "predicted", F.array_max("probs").alias("confidence")
        ),
        output,
    )


def stream_ranking_quality(
    scores: DataFrame, samples: DataFrame, output: str
) -> LiveTable:
    """Maintain daily accuracy and log loss per model. Labels are joined per micro-batch so hot keys can be salted."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        daily_groups = join_scores_with_labels(batch_df, samples).groupBy(
            MODEL, F.to_date("scored_at").alias("day")
        )
        accuracy = F.avg(is_correct().cast("double"))
        loss = F.avg(log_loss())
        return daily_groups.agg(
            F.count("*").alias("score_count"),
            accuracy.alias("accuracy"),
            loss.alias("log_loss"),
        )

    def merge_aggregates(df: DataFrame) -> DataFrame:
        means = [
            F.expr(f"sum({name} * score_count) / sum(score_count) AS {name}")
            for name in ("accuracy", "log_loss")
        ]
        return df.groupBy(MODEL, "day").agg(
            F.sum("score_count").alias("score_count"), *means
        )

    return aggregate_incrementally(
        scores, aggregate_batch, merge_aggregates, [MODEL, "day"], output
    )
