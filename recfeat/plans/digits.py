"""Digit image queries: validation, export, batch scoring and classifier training."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from recfeat import reporting
from recfeat.jobs.experiments import track_digit_losses, tune_digit_classifier
from recfeat.jobs.image_files import export_images
from recfeat.models.digits import (
    DEFAULT_SCHEDULE,
    SMALL_DROPOUT,
    SMALL_LAYERS,
    DigitClassifier,
    DigitTrainer,
    continue_training,
)
from recfeat.models.storage import make_timestamped_path
from recfeat.operators import images
from recfeat.operators.splits import TEST, TRAIN, VALIDATION, filter_by_split
from recfeat.sources.tables import from_records, read_table, write_table
from recfeat.workspace import checkpoint, new_scratch_folder


def digit_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, labeled and complete images by split and pixel count."""
    return images.build_shape_report(_read_images(spark, data_dir))


def digit_one_hot_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid images as scaled pixels with one-hot encoded labels."""
    return images.build_one_hot_examples(_read_images(spark, data_dir))


def digit_export_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the images to CSV directories for training, then read back and return the lines."""
    return export_images(
        _read_images(spark, data_dir),
        output or new_scratch_folder(spark, "digit-export"),
    )


def digit_batch_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify every image with the saved network and overwrite any existing predictions."""
    pixels_df = _read_images(spark, data_dir).select("image_id", "pixels")
    predictions_df = _load_saved_network(spark, data_dir).classify(
        pixels_df, keep_unusable=True
    )
    return write_table(
        predictions_df, output or new_scratch_folder(spark, "digit-predictions")
    )


def digit_small_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the one-hidden-layer classifier, log its test loss and accuracy, and return the test predictions."""
    trainer = DigitTrainer(_read_images(spark, data_dir, TRAIN, VALIDATION))
    model = trainer.fit(hidden_sizes=SMALL_LAYERS, dropout=SMALL_DROPOUT)
    predictions_df = checkpoint(
        model.classify(_read_images(spark, data_dir, TEST).drop("split"))
    )
    metrics = images.compute_classification_metrics(predictions_df).first()
    reporting.log(
        f"Test Loss {metrics.cross_entropy}, Test Accuracy {metrics.accuracy}"
    )
    return predictions_df


def digit_step_losses(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 5,
    batch_size: int = 64,
    log_every: int = 100,
) -> DataFrame:
    """Train the five-layer classifier, logging and returning step-level squared error and cross-entropy."""
    schedule = replace(DEFAULT_SCHEDULE, epochs=epochs, batch_size=batch_size)
    return track_digit_losses(_read_images(spark, data_dir, TRAIN), schedule, log_every)


def digit_data_parallel_training(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    steps: int = 10,
    learning_rate: float = 0.001,
) -> DataFrame:
    """Continue training the saved network synchronously, save it, and return loss and accuracy per step."""
    model, history = continue_training(
        _load_saved_network(spark, data_dir),
        _read_images(spark, data_dir),
        steps,
        learning_rate,
    )
    model.save(
        spark,
        make_timestamped_path(output or new_scratch_folder(spark, "digit-models")),
    )
    return from_records(
        spark, history, "step int, train_loss double, validation_accuracy double"
    )


def digit_tuning_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune the five-layer classifier with 15 random search trials; rank by validation accuracy and save the best."""
    datasets = _read_images(spark, data_dir, TRAIN), _read_images(
        spark, data_dir, VALIDATION
    )
    return tune_digit_classifier(
        *datasets, output or new_scratch_folder(spark, "digit-tuning")
    )


def digit_bayesian_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune the five-layer classifier with Bayesian optimization, in three rounds of five trials."""
    datasets = _read_images(spark, data_dir, TRAIN), _read_images(
        spark, data_dir, VALIDATION
    )
    return tune_digit_classifier(
        *datasets, output or new_scratch_folder(spark, "digit-search"), bayesian=True
    )


def _read_images(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    images_df = read_table(spark, data_dir, "digit_images")
    return filter_by_split(images_df, *splits) if splits else images_df


def _load_saved_network(spark: SparkSession, data_dir: str) -> DigitClassifier:
    return DigitClassifier.from_layers(read_table(spark, data_dir, "digit_layers"))
