"""Feature encoding queries for the ranking models, with one row per sample."""

from pyspark.sql import DataFrame, SparkSession

from recfeat.functions.draws import DEFAULT_SEED
from recfeat.operators import encoding
from recfeat.sources.tables import read_table


def genre_vocabulary_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the eight genre columns as indices into the fixed vocabulary, using -1 for unknown genres."""
    return encoding.encode_genres(_read_samples(spark, data_dir))


def identity_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map user, movie and history IDs into the models' fixed ID ranges."""
    return encoding.encode_id_buckets(_read_samples(spark, data_dir))


def first_order_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the movie, the user and their first genres into a single sparse vector."""
    return encoding.encode_first_order_features(_read_samples(spark, data_dir))


def crossed_movie_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash the feature cross of candidate movie and last liked movie into 10,000 buckets."""
    return encoding.hash_movie_cross(_read_samples(spark, data_dir))


def numeric_feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the seven numeric features into a vector, keeping each sample's ID, split and label."""
    return encoding.assemble_numeric_features(
        _read_samples(spark, data_dir), keep=["sample_id", "split", "label"]
    )


def negative_history_samples(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a different movie for each of history positions 2 to 5, as negatives for sequence training."""
    return encoding.sample_negative_history(_read_samples(spark, data_dir), seed=seed)


def ranking_input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and invalid (out-of-range or out-of-vocabulary) values per split and categorical feature."""
    return encoding.count_invalid_inputs(_read_samples(spark, data_dir))


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ranking_samples")
