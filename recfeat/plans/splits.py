"""Train/test splits and batch assignment for model training."""

from pyspark.sql import DataFrame, SparkSession

from recfeat.functions.draws import DEFAULT_SEED
from recfeat.operators import splits
from recfeat.operators.splits import TEST, TRAIN
from recfeat.sources.csv_files import write_csv
from recfeat.sources.tables import read_table
from recfeat.workspace import run_concurrently, materialize, new_scratch_folder


def ratings_random_split(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split all ratings 80/20, independently of storage layout, and write both sets as CSV."""
    split_df = splits.random_split(
        read_table(spark, data_dir, "ratings"), seed=seed, by_content=True
    )
    return _write_splits(materialize(split_df, "split-ratings"), output)


def ratings_time_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the timestamped ratings at the exact 80th percentile of ``rated_at``, and write both sets as CSV."""
    return _write_splits(
        splits.time_split(read_table(spark, data_dir, "ratings")), output
    )


def rating_time_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 80th percentile of the rating timestamps and report the resulting split sizes."""
    return splits.build_time_cutoff_report(read_table(spark, data_dir, "ratings"))


def sample_whole_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 12, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly assign each split's samples to full batches, leaving the remainder unassigned."""
    samples = read_table(spark, data_dir, "ranking_samples").select(
        "sample_id", "split", "label"
    )
    return splits.assign_full_batches(samples, "sample_id", "split", batch_size, seed)


def digit_shuffled_batches(
    spark: SparkSession,
    data_dir: str,
    epochs: int = 5,
    batch_size: int = 128,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Reshuffle the training images for each epoch and assign them to batches."""
    images = splits.filter_by_split(
        read_table(spark, data_dir, "digit_images"), TRAIN
    ).select("image_id")
    return splits.assign_epoch_batches(images, "image_id", epochs, batch_size, seed)


def _write_splits(ratings: DataFrame, output: str | None) -> DataFrame:
    output = output or new_scratch_folder(ratings.sparkSession, "rating-split")

    def write_split(split: str) -> None:
        write_csv(splits.filter_by_split(ratings, split), f"{output}/{split}")

    run_concurrently(
        ratings.sparkSession, lambda: write_split(TRAIN), lambda: write_split(TEST)
    )
    return ratings
