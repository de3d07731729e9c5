"""Shape validation, preprocessing and prediction metrics for digit images."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recfeat.functions.arrays import argmax, one_hot
from recfeat.functions.metrics import cross_entropy, squared_error
from recfeat.functions.vectors import is_finite_vector
from recfeat.operators.joins import join_lookup_tables

PIXEL_COUNT = 28 * 28
MAX_PIXEL_VALUE = 255
NUM_CLASSES = 10


def is_valid_image() -> Column:
    """Check for ``PIXEL_COUNT`` pixels and no NaNs. A null pixel yields null, so filters drop the row."""
    return (F.size("pixels") == PIXEL_COUNT) & ~F.array_contains("pixels", math.nan)


def has_digit_label() -> Column:
    """Check whether an image's label is a digit."""
    return F.col("label").between(0, NUM_CLASSES - 1)


def scale_pixels() -> Column:
    """Divide the pixels by the maximum grayscale value, without clipping."""
    return F.transform("pixels", lambda pixel: pixel / MAX_PIXEL_VALUE)


def build_shape_report(images: DataFrame) -> DataFrame:
    """Count total, labelled and complete images per split and pixel count."""
    in_range = (F.array_min("pixels") >= 0) & (F.array_max("pixels") <= MAX_PIXEL_VALUE)
    shapes_df = images.select(
        "split",
        F.array_size("pixels").alias("pixel_count"),
        has_digit_label().alias("labelled"),
        (is_valid_image() & in_range).alias("complete"),
    )
    return shapes_df.groupBy("split", "pixel_count").agg(
        F.count("*").alias("image_count"),
        F.count_if("labelled").alias("labelled_count"),
        F.count_if("complete").alias("complete_count"),
    )


def build_one_hot_examples(images: DataFrame) -> DataFrame:
    """Convert valid images to scaled ``features`` and a one-hot ``target``."""
    return images.filter(is_valid_image()).select(
        "image_id",
        "split",
        scale_pixels().alias("features"),
        one_hot(F.col("label"), NUM_CLASSES).alias("target"),
    )


def enrich_predictions(scores: DataFrame, images: DataFrame) -> DataFrame:
    """Derive the predicted digit and confidence from the logged ``probs``, and join the image's split and label."""
    is_valid = is_finite_vector("probs", NUM_CLASSES)
    predictions = scores.withColumns(
        {
            "predicted": F.when(is_valid, argmax("probs")),
            "confidence": F.when(is_valid, F.array_max("probs")),
        }
    )
    labelled_df = join_lookup_tables(
        predictions, "image_id", images.select("image_id", "split", "label")
    )
    return labelled_df.withColumn("correct", F.col("predicted") == F.col("label"))


def compute_classification_metrics(
    predictions: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute accuracy, mean squared error and cross-entropy over non-null predictions with valid labels."""
    row_metrics_df = _filter_labelled_predictions(predictions).select(
        *group_cols,
        (F.col("predicted") == F.col("label")).cast("double").alias("accuracy"),
        squared_error(NUM_CLASSES).alias("mse"),
        cross_entropy().alias("cross_entropy"),
    )
    mean_exprs = [
        F.avg(name).alias(name) for name in ("accuracy", "mse", "cross_entropy")
    ]
    return row_metrics_df.groupBy(*group_cols).agg(
        F.count("*").alias("score_count"), *mean_exprs
    )


def compute_confusion_counts(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute confusion matrix counts, along with each count's fraction of the total for its true label."""
    counts_df = (
        _filter_labelled_predictions(predictions)
        .groupBy(*group_cols, "label", "predicted")
        .agg(F.count("*").alias("score_count"))
    )
    label_total = F.sum("score_count").over(Window.partitionBy(*group_cols, "label"))
    return counts_df.withColumn("label_share", F.col("score_count") / label_total)


def _filter_labelled_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.filter(F.isnotnull("predicted") & has_digit_label())
