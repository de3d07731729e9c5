"""Movie and user features, and the labelled samples that combine them."""

from pyspark.sql import DataFrame, SparkSession

from recfeat import reporting
from recfeat.operators import movies, samples, sequences, users
from recfeat.sources.tables import read_table, read_tables


def training_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a labelled sample with movie and user features for every rating with enough history."""
    return samples.build_samples(*read_tables(spark, data_dir, "ratings", "movies"))


def movie_catalog_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each movie's release year, title without the year, and first three genres."""
    return movies.catalog_features(read_table(spark, data_dir, "movies"))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's rating count, mean and standard deviation, the last two also as two-decimal strings."""
    return movies.with_stats_text(
        movies.rating_stats(read_table(spark, data_dir, "ratings"))
    )


def ratings_with_movie_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each rating with its label and its movie's release year, genres and rating statistics."""
    return movies.labelled_with_movie_features(
        *read_tables(spark, data_dir, "ratings", "movies")
    )


def user_recent_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rating, return the last five movies that the user liked in their previous 100 ratings."""
    return users.recent_likes(read_table(spark, data_dir, "ratings"))


def user_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rating with enough history, compute rolling statistics over the user's previous 100 ratings."""
    return users.window_stats(*read_tables(spark, data_dir, "ratings", "movies"))


def user_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each rating, return the five most frequent genres among the user's recent likes."""
    return users.top_genres(*read_tables(spark, data_dir, "ratings", "movies"))


def user_timeline(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    """Print and return one user's ratings with their history features, in chronological order."""
    timeline = users.timeline(read_table(spark, data_dir, "ratings"), user_id)
    return reporting.show_and_return(
        f"Timeline of user {user_id}", timeline, "position"
    )


def user_serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's latest features for scoring new candidates."""
    return users.serving_features(*read_tables(spark, data_dir, "ratings", "movies"))


def user_like_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's liked movies in chronological order."""
    return sequences.like_sequences(read_table(spark, data_dir, "ratings"))


def like_context_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-occurrences of movies within five positions of each other in users' like sequences."""
    return sequences.context_pairs(read_table(spark, data_dir, "ratings"))
