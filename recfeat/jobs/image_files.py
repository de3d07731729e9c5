"""Jobs that export and normalise the headerless CSV folders read by the digit trainers."""

from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recfeat import reporting
from recfeat.functions.arrays import pad_or_truncate
from recfeat.operators.images import PIXEL_COUNT, is_valid_image, scale_pixels
from recfeat.operators.splits import TEST, TRAIN, VALIDATION, filter_by_split
from recfeat.sources.number_lines import read_examples, read_matrix, write_examples
from recfeat.workspace import run_concurrently, require_non_overlapping_paths


def export_images(images: DataFrame, output: str) -> DataFrame:
    """Write the valid images to the train, validation and test folders, overwriting existing output.

    Training and validation lines start with the label, and unlabelled images are skipped; test lines have no label.
    Returns the ``split`` and ``fields`` of every line, read back from the output.
    """
    spark = images.sparkSession
    splits = (TRAIN, VALIDATION, TEST)

    def export_split(split: str) -> int:
        with_label = split != TEST
        valid_df = filter_by_split(images, split).filter(
            is_valid_image() & (F.isnotnull("label") | F.lit(not with_label))
        )
        observation = Observation()
        write_examples(
            valid_df.observe(observation, F.count("*").alias("rows")),
            f"{output}/{split}",
            with_label,
        )
        reporting.log(
            f"{split}: {observation.get['rows']} rows of {PIXEL_COUNT + with_label} columns"
        )
        return observation.get["rows"]

    total, *written_counts = run_concurrently(
        spark, images.count, *[partial(export_split, split) for split in splits]
    )
    reporting.log(f"left out: {total - sum(written_counts)} images")
    return _union_splits(
        {split: read_matrix(spark, f"{output}/{split}", "int") for split in splits}
    )


def normalize_images(
    spark: SparkSession,
    source: str,
    output: str,
    train_prefix: str = TRAIN,
    validation_prefix: str = VALIDATION,
) -> DataFrame:
    """Divide the pixels in the training and validation CSV folders by 255, overwriting existing output.

    Lines are truncated or padded to a label and 784 pixels. Label and pixels stay in the same row, so no shuffle is
    needed. Returns the ``split``, ``label`` and ``pixels`` of every line, read back from the output.
    """
    prefixes = {TRAIN: train_prefix, VALIDATION: validation_prefix}
    for source_prefix, output_prefix in product(prefixes.values(), repeat=2):
        require_non_overlapping_paths(
            spark, f"{source}/{source_prefix}", f"{output}/{output_prefix}"
        )

    def normalize_split(prefix: str) -> DataFrame:
        examples = read_examples(spark, f"{source}/{prefix}").withColumn(
            "pixels", pad_or_truncate("pixels", PIXEL_COUNT)
        )
        write_examples(
            examples.withColumn("pixels", scale_pixels()), f"{output}/{prefix}"
        )
        return read_examples(spark, f"{output}/{prefix}")

    normalized_dfs = run_concurrently(
        spark, *[partial(normalize_split, prefix) for prefix in prefixes.values()]
    )
    return _union_splits(dict(zip(prefixes, normalized_dfs)))


def _union_splits(splits: dict[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        [df.select(F.lit(split).alias("split"), "*") for split, df in splits.items()],
    )
