"""Job that builds training and test samples from rating and movie files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recfeat import reporting
from recfeat.functions.draws import DEFAULT_SEED
from recfeat.jobs.ingest import parse_rating_file
from recfeat.operators import splits
from recfeat.operators.profiling import compute_value_distribution
from recfeat.operators.samples import SAMPLE_COLUMNS, build_samples
from recfeat.operators.splits import TEST, TRAIN, TRAIN_FRACTION
from recfeat.sources import csv_files
from recfeat.workspace import run_concurrently, materialize

SAMPLE_FOLDERS = {TRAIN: "sampledata/trainingSamples", TEST: "sampledata/testSamples"}
SAMPLE_FRACTION = 0.1
SAMPLE_KEY = ["user_id", "position"]


@dataclass(frozen=True)
class SampleRun:
    """The retained ``samples``, unrounded, with their ``split`` (null if not written); and the pre-sampling ``count``."""

    samples: DataFrame
    count: int


def write_sample_folders(
    spark: SparkSession,
    source: str,
    output: str,
    by_time: bool = False,
    fraction: float = SAMPLE_FRACTION,
    train_share: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
    single_file: bool = False,
    camel_case: bool = False,
    ratings: DataFrame | None = None,
    keep_all: bool = False,
) -> SampleRun:
    """Build samples from ratings.csv and movies.csv, downsample them, and write training and test CSV files.

    Features use all ratings. The sampled rows are split at random or, with ``by_time``, at a ``cutoff`` that
    puts every test row after the training rows. Existing output is overwritten. Pass ``ratings`` if the file has
    already been parsed. Features are computed once and materialised for the sampled rows or, with ``keep_all``,
    for all rows.
    """
    ratings = ratings or parse_rating_file(spark, source)
    movies = csv_files.read_movies(spark, f"{source}/{csv_files.MOVIES_FILE}")
    samples, _ = run_concurrently(
        spark,
        lambda: build_samples(ratings, movies, numbered=True),
        lambda: reporting.show(
            "Rating distribution",
            compute_value_distribution(ratings, "rating").orderBy("rating"),
        ),
    )

    is_sampled = splits.is_sampled(SAMPLE_KEY, fraction, seed)
    observation = Observation()
    retained_df = materialize(
        samples.observe(observation, F.count("*").alias("count")).filter(
            is_sampled | F.lit(keep_all)
        ),
        "samples",
    )
    sampled_df = retained_df.filter(is_sampled)
    extra_cols: list[Column] = []
    if by_time:
        cutoff = F.lit(
            splits.approximate_quantile(sampled_df, "rated_at", train_share)
        ).cast("bigint")
        split_col, extra_cols = splits.assign_time_split("rated_at", cutoff), [
            cutoff.alias("cutoff")
        ]
    else:
        split_col = splits.assign_random_split(SAMPLE_KEY, train_share, seed)

    def write_split(split: str) -> None:
        split_df = sampled_df.filter(split_col == split).select(*SAMPLE_COLUMNS)
        csv_files.write_samples(
            split_df, f"{output}/{SAMPLE_FOLDERS[split]}", single_file, camel_case
        )

    run_concurrently(spark, lambda: write_split(TRAIN), lambda: write_split(TEST))
    return SampleRun(
        retained_df.select(
            *SAMPLE_COLUMNS, F.when(is_sampled, split_col).alias("split"), *extra_cols
        ),
        observation.get["count"],
    )
