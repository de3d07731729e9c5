"""Features computed from user and movie embeddings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recfeat.columns import RECENT_LIKES
from recfeat.functions import vectors as V
from recfeat.functions.hints import without_codegen
from recfeat.functions.ratings import RATING_COLUMNS, if_liked_sql, is_like, like_label
from recfeat.operators.frames import FRAME_SIZE, Frames
from recfeat.operators.joins import SharedShuffle, join_lookup_tables
from recfeat.operators.ordering import top_n_per_group
from recfeat.operators.sequences import likes
from recfeat.operators.users import latest_ratings
from recfeat.workspace import fits_broadcast

HISTORY_COLUMNS = [f"history{slot}" for slot in range(1, len(RECENT_LIKES) + 1)]


def filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Keep rows whose ``embedding`` has the expected dimension and only finite values."""
    return embeddings.filter(V.is_finite_vector("embedding"))


def select_vectors(
    embeddings: DataFrame, key: str, output_col: str = "vector"
) -> DataFrame:
    """Select ``key`` and the valid embeddings, aliased as ``output_col``."""
    return filter_valid_embeddings(embeddings).select(
        key, F.col("embedding").alias(output_col)
    )


def labelled_pairs(
    ratings: DataFrame, shuffle: SharedShuffle | None = None
) -> DataFrame:
    """Return distinct rated (user, movie) pairs, with label 1 if any of the pair's ratings is a like.

    If ``shuffle`` is given, deduplicate using the partitioning and sort order that the next join already requires.
    """
    if shuffle is None:
        return ratings.groupBy("user_id", "movie_id").agg(
            F.max(like_label()).alias("label")
        )
    labelled_df = shuffle.deal(
        ratings.select("user_id", "movie_id", like_label().alias("label"))
    )
    # An aggregation would keep hash tables of all the task's pairs in memory alongside the join's sort.
    return top_n_per_group(
        labelled_df, [*shuffle.columns, shuffle.other], [F.desc("label")], 1
    ).drop("rank")


def plan_scoring_shuffle(
    ratings: DataFrame, user_vectors: DataFrame, movie_vectors: DataFrame
) -> SharedShuffle | None:
    """Plan a shuffle that ``labelled_pairs`` can share with the first join in ``dot_scores``, if possible.

    If both joins shuffle, movies go first: they tend to have more ratings each, so their vectors compress better.
    """
    if not fits_broadcast(movie_vectors):
        return SharedShuffle.plan(ratings, "movie_id", "user_id")
    if not fits_broadcast(user_vectors):
        return SharedShuffle.plan(ratings, "user_id", "movie_id")
    return None


def dot_scores(
    pairs: DataFrame,
    user_vectors: DataFrame,
    movie_vectors: DataFrame,
    keys_from: DataFrame | None = None,
    dealt_by: SharedShuffle | None = None,
) -> DataFrame:
    """Add ``score``, the dot product of the user and movie vectors, or null if either is missing.

    If ``pairs`` is already partitioned by the ``dealt_by`` shuffle, join on that shuffle's key first.
    """
    keys_df = pairs if keys_from is None else keys_from
    vectors_by_key = {
        "user_id": select_vectors(user_vectors, "user_id", "user"),
        "movie_id": select_vectors(movie_vectors, "movie_id", "movie"),
    }
    first_key, second_key = (
        (dealt_by.key, dealt_by.other) if dealt_by else ("user_id", "movie_id")
    )
    joined_df = join_lookup_tables(
        pairs,
        first_key,
        vectors_by_key[first_key],
        keys_from=keys_df,
        dealt_by=dealt_by,
    )
    # The first join's sort makes identical vectors adjacent, so they compress well. A second sort would gain nothing.
    joined_df = join_lookup_tables(
        joined_df,
        second_key,
        vectors_by_key[second_key],
        keys_from=keys_df,
        prefer_hash=True,
    )
    return joined_df.select("*", V.dot("user", "movie").alias("score")).drop(
        "user", "movie"
    )


def user_preference_vectors(ratings: DataFrame, movie_vectors: DataFrame) -> DataFrame:
    """Compute the sum and mean of the vectors of each user's liked movies."""
    liked_df = join_lookup_tables(
        likes(ratings),
        "movie_id",
        select_vectors(movie_vectors, "movie_id"),
        how="inner",
    )
    vector_sum = V.aggregate_elements("sum", "vector")
    totals_df = liked_df.groupBy("user_id").agg(
        F.count("*").alias("vector_count"), vector_sum.alias("sum_vector")
    )
    return totals_df.withColumn("mean_vector", V.divide("sum_vector", "vector_count"))


def pooled_history(
    ratings: DataFrame, movie_vectors: DataFrame, frame_size: int = FRAME_SIZE
) -> DataFrame:
    """Sum-pool each rating's last five liked vectors, both unweighted and weighted by cosine to the rated movie."""
    history_df = _with_history_vectors(Frames(ratings, frame_size), movie_vectors)
    cosines = {
        f"{slot}_cosine": without_codegen(_cosine(slot, "movie"))
        for slot in HISTORY_COLUMNS
    }
    return history_df.withColumns(
        cosines | {slot: V.zeros_if_null(f"{slot}.vector") for slot in HISTORY_COLUMNS}
    ).select(
        *RATING_COLUMNS,
        without_codegen(V.sum_pool(HISTORY_COLUMNS)).alias("pooled"),
        V.sum_pool(HISTORY_COLUMNS, list(cosines)).alias("weighted"),
    )


def second_order_interactions(
    ratings: DataFrame,
    user_vectors: DataFrame,
    movie_vectors: DataFrame,
    frame_size: int = FRAME_SIZE,
) -> DataFrame:
    """Compute the pairwise interaction among the vectors of each rating's user, movie and last five likes."""
    users_df = select_vectors(user_vectors, "user_id", "user")
    fields = {"user": "user"} | {
        name: f"{name}.vector" for name in ["movie", *HISTORY_COLUMNS]
    }
    vectors_df = _with_history_vectors(
        Frames(ratings, frame_size), movie_vectors, user_id=[users_df]
    ).select(
        *RATING_COLUMNS,
        sum(F.isnotnull(vector).cast("int") for vector in fields.values()).alias(
            "vector_count"
        ),
        *[V.zeros_if_null(vector).alias(name) for name, vector in fields.items()],
    )
    interaction = without_codegen(V.pairwise_interaction(list(fields)))
    return vectors_df.select(
        *RATING_COLUMNS, "vector_count", interaction.alias("interaction")
    )


def activation_inputs(
    ratings: DataFrame, movie_vectors: DataFrame, frame_size: int = FRAME_SIZE
) -> DataFrame:
    """Compare each user's most recently rated movie with each of the five preceding likes.

    The element-wise ``difference`` and ``product`` of their vectors are the inputs to an attention unit.
    """
    recent_df = latest_ratings(ratings, frame_size + 1).filter(
        (F.col("recency") == 1) | is_like()
    )
    ranked_df = top_n_per_group(
        recent_df, ["user_id"], ["recency"], len(HISTORY_COLUMNS) + 1
    )
    slots_df = ranked_df.select(
        "user_id", (F.col("rank") - 1).alias("slot"), "movie_id"
    )
    candidate = F.first(F.struct("movie_id", "vector")).over(
        Window.partitionBy("user_id").orderBy("slot")
    )
    return (
        join_lookup_tables(
            slots_df,
            "movie_id",
            select_vectors(movie_vectors, "movie_id"),
            keys_from=ratings,
        )
        .withColumn("vector", V.zeros_if_null("vector"))
        .withColumn("candidate", candidate)
        .filter("slot > 0")
        .select(
            "user_id",
            "slot",
            "candidate.movie_id",
            F.col("movie_id").alias("history_movie_id"),
            V.subtract("vector", "candidate.vector").alias("difference"),
            V.multiply("vector", "candidate.vector").alias("product"),
        )
    )


def _with_history_vectors(
    frames: Frames, movie_vectors: DataFrame, **extra_lookups: list[DataFrame]
) -> DataFrame:
    """Finalize the rows of ``frames``, adding ``movie`` and ``HISTORY_COLUMNS`` as (vector, norm) structs.

    Vectors are joined once and propagated by the window, which avoids five more joins. A like with no vector
    becomes a struct of nulls, so it keeps its slot. Any ``extra_lookups`` are joined as in ``Frames.rows_with``.
    """
    history_exprs = frames.latest(
        if_liked_sql("struct(vector, norm)"), len(HISTORY_COLUMNS)
    )
    return (
        frames.rows_with(
            movie_id=[select_vectors(movie_vectors, "movie_id")], **extra_lookups
        )
        .withColumn("norm", V.norm("vector"))
        .withColumns(dict(zip(HISTORY_COLUMNS, history_exprs)))
        .transform(frames.finish)
        .withColumn("movie", F.struct("vector", "norm"))
    )


def _cosine(left: str, right: str) -> Column:
    """Return the cosine similarity of two (vector, norm) structs, or 0 if either vector is zero or null."""
    norm_product = F.expr(f"{left}.norm * {right}.norm")
    return F.coalesce(
        F.try_divide(V.dot(f"{left}.vector", f"{right}.vector"), norm_product),
        F.lit(0.0),
    )
