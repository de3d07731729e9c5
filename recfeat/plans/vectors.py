"""Similarity search and derived features for movie and user embeddings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from recfeat.functions.draws import DEFAULT_SEED
from recfeat.operators import embeddings, similarity
from recfeat.operators.cell_index import CellIndex
from recfeat.operators.lsh import ProjectionHash
from recfeat.operators.similarity import EXAMPLE_MOVIE, EXAMPLE_PROBE
from recfeat.sources.number_lines import read_embeddings, write_embeddings
from recfeat.sources.tables import read_table, read_tables
from recfeat.workspace import list_committed_folders, new_scratch_folder


def movie_vector_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the valid movie embeddings as ``id:v1 v2 ...`` lines for serving, and read them back."""
    output = output or new_scratch_folder(spark, "movie-vectors")
    write_embeddings(
        embeddings.filter_valid_embeddings(_read_movie_vectors(spark, data_dir)),
        "movie_id",
        output,
    )
    return read_embeddings(spark, "movie_id", output)


def similar_movies(
    spark: SparkSession, data_dir: str, movie_id: int = EXAMPLE_MOVIE, count: int = 20
) -> DataFrame:
    """Return the movies with the highest cosine similarity to the given movie."""
    return similarity.similar_to_movie(
        _read_movie_vectors(spark, data_dir), movie_id, count
    )


def similar_movies_all(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Find each movie's exact nearest neighbours by cosine similarity, for related-movie lists."""
    return similarity.similar_movies(_read_movie_vectors(spark, data_dir), count)


def movie_lsh_buckets(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each movie to a bucket in each of three random-projection LSH tables."""
    lsh = ProjectionHash(seed=seed)
    return lsh.bucket_rows(lsh.index(_read_movie_vectors(spark, data_dir)))


def nearest_movies_to_probe(
    spark: SparkSession,
    data_dir: str,
    probe: Sequence[float] = EXAMPLE_PROBE,
    count: int = 5,
) -> DataFrame:
    """Find the movies nearest to a query vector. Without a persisted index, one brute-force scan is cheapest."""
    return similarity.nearest_to_probe(
        _read_movie_vectors(spark, data_dir), probe, count
    )


def nearest_movies_by_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    probe: Sequence[float] = EXAMPLE_PROBE,
    count: int = 5,
) -> DataFrame:
    """Find a query vector's exact nearest neighbours, scanning only a few cells of the movie index in ``output``.

    The index is built only if it does not already exist in that directory.
    """
    output = output or new_scratch_folder(spark, "movie-index")
    if "cells" not in list_committed_folders(spark, output):
        vectors = embeddings.filter_valid_embeddings(
            _read_movie_vectors(spark, data_dir)
        )
        if not (vector_count := vectors.count()):
            return similarity.nearest_to_probe(vectors, probe, count)
        CellIndex.build(vectors.toDF("item_id", "vector"), vector_count).write(output)
    candidates = similarity.around_probe(CellIndex.read(spark, output), probe, count)
    return similarity.nearest_to_probe(candidates, probe, count)


def nearest_movies_all(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find each movie's approximate nearest neighbours by Euclidean distance."""
    return similarity.nearest_movies(_read_movie_vectors(spark, data_dir), count)


def user_candidate_recall(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Retrieve each user's top unrated movies, ranked by the dot product of user and movie embeddings."""
    tables = read_tables(spark, data_dir, "user_vectors", "movie_vectors", "ratings")
    return similarity.recall_candidates(*tables, count)


def user_movie_dot_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated user-movie pair with its label and the dot product of the two embeddings."""
    ratings, *vectors = read_tables(
        spark, data_dir, "ratings", "user_vectors", "movie_vectors"
    )
    shuffle_plan = embeddings.plan_scoring_shuffle(ratings, *vectors)
    pairs = embeddings.labelled_pairs(ratings, shuffle_plan)
    return embeddings.dot_scores(
        pairs, *vectors, keys_from=ratings, dealt_by=shuffle_plan
    )


def history_activation_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build attention inputs that compare each user's latest rated movie with each of their recent likes."""
    return embeddings.activation_inputs(
        *read_tables(spark, data_dir, "ratings", "movie_vectors")
    )


def history_pooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum-pool the embeddings of the five likes before each rating, unweighted and weighted by similarity to its movie."""
    return embeddings.pooled_history(
        *read_tables(spark, data_dir, "ratings", "movie_vectors")
    )


def fm_second_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute second-order FM interactions among each rating's user, movie and history embeddings."""
    tables = read_tables(spark, data_dir, "ratings", "user_vectors", "movie_vectors")
    return embeddings.second_order_interactions(*tables)


def user_taste_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum and mean of the embeddings of all movies that each user liked."""
    return embeddings.user_preference_vectors(
        *read_tables(spark, data_dir, "ratings", "movie_vectors")
    )


def _read_movie_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_vectors")
