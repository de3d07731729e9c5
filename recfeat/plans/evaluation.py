"""Evaluation metrics for the deployed ranking and digit models, computed from their logged scores."""

from pyspark.sql import DataFrame, SparkSession

from recfeat.operators import images, ranking_quality
from recfeat.sources.tables import read_tables


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact log loss, accuracy, ROC AUC and PR AUC for each ranking model."""
    metrics = ranking_quality.compute_exact_metrics(
        _read_labelled_scores(spark, data_dir)
    )
    return metrics.select(
        "model_name", "score_count", "log_loss", "accuracy", "roc_auc", "pr_auc"
    )


def ranking_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each ranking model's ROC AUC and PR AUC to within 0.01, without sorting its scores."""
    return ranking_quality.compute_approximate_auc(
        _read_labelled_scores(spark, data_dir)
    )


def ranking_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ranking model's confusion counts at 200 evenly spaced thresholds, for ROC and PR curves."""
    return ranking_quality.compute_threshold_curve(
        _read_labelled_scores(spark, data_dir)
    )


def ranking_prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ranking model's first twelve predictions as percentages, with their true labels."""
    return ranking_quality.build_prediction_report(
        _read_labelled_scores(spark, data_dir)
    )


def digit_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, mean squared error and cross-entropy per digit model and split."""
    return images.compute_classification_metrics(
        _read_enriched_predictions(spark, data_dir), "model_name", "split"
    )


def digit_prediction_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each logged digit prediction with the image's true label."""
    predictions = _read_enriched_predictions(spark, data_dir)
    return predictions.select(
        "image_id", "model_name", "predicted", "confidence", "label", "correct"
    )


def digit_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts for each digit model."""
    return images.compute_confusion_counts(
        _read_enriched_predictions(spark, data_dir), "model_name"
    )


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking_quality.join_scores_with_labels(
        *read_tables(spark, data_dir, "ranking_scores", "ranking_samples")
    )


def _read_enriched_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return images.enrich_predictions(
        *read_tables(spark, data_dir, "digit_scores", "digit_images")
    )
