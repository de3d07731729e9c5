"""Feature encoding for ranking samples. Each encoder passes through the ``keep`` columns and adds its own."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recfeat.columns import GENRE_INPUTS, NUMERIC_INPUTS, RECENT_LIKES
from recfeat.functions.draws import DEFAULT_SEED
from recfeat.functions.encoding import (
    MISSING_INDEX,
    GENRES,
    MOVIE_IDS,
    USER_IDS,
    cross_bucket,
    genre_index,
    number_or_zero,
)

SAMPLE_KEY = ("sample_id",)
ID_SPACES = {"user_id": USER_IDS, "movie_id": MOVIE_IDS} | dict.fromkeys(
    RECENT_LIKES, MOVIE_IDS
)
# Every history slot except the first is predicted from the adjacent slot and needs a negative sample.
NEGATIVES = {f"negative_movie{slot}": f"user_rated_movie{slot}" for slot in range(2, 6)}


def encode_genres(samples: DataFrame, keep: Sequence[str] = SAMPLE_KEY) -> DataFrame:
    """Encode each of the eight genre columns as a vocabulary index."""
    return samples.select(
        *keep, *[genre_index(name).alias(f"{name}_index") for name in GENRE_INPUTS]
    )


def encode_id_buckets(
    samples: DataFrame, keep: Sequence[str] = SAMPLE_KEY
) -> DataFrame:
    """Map the user, movie and history IDs to buckets, and count the out-of-range IDs."""
    out_of_range_count = sum(
        F.when(~space.contains(name), 1).otherwise(0)
        for name, space in ID_SPACES.items()
    )
    return samples.select(
        *keep,
        USER_IDS.bucket("user_id").alias("user_bucket"),
        MOVIE_IDS.bucket("movie_id").alias("movie_bucket"),
        F.array(*map(MOVIE_IDS.bucket, RECENT_LIKES)).alias("history_buckets"),
        out_of_range_count.alias("out_of_range_count"),
    )


def concat_one_hot_indexes(fields: Sequence[tuple[Column, int]]) -> tuple[Column, int]:
    """Concatenate one-hot (index, size) fields. Return the active indices in ascending order and the total size."""
    *offsets, total_size = accumulate((size for _, size in fields), initial=0)
    indices = [
        F.when(index != MISSING_INDEX, index + offset)
        for (index, _), offset in zip(fields, offsets)
    ]
    return F.array_compact(F.array(*indices)), total_size


def encode_first_order_features(
    samples: DataFrame, keep: Sequence[str] = SAMPLE_KEY
) -> DataFrame:
    """Encode the movie, user and their first genres as one sparse binary vector (``size`` and ``active`` indices)."""
    active_indices, size = concat_one_hot_indexes(
        [
            (MOVIE_IDS.bucket("movie_id"), MOVIE_IDS.size),
            (USER_IDS.bucket("user_id"), USER_IDS.size),
            (genre_index("user_genre1"), len(GENRES)),
            (genre_index("movie_genre1"), len(GENRES)),
        ]
    )
    return samples.select(
        *keep, F.lit(size).alias("size"), active_indices.alias("active")
    )


def hash_movie_cross(samples: DataFrame, keep: Sequence[str] = SAMPLE_KEY) -> DataFrame:
    """Compute the hashed feature cross of the candidate movie and the last liked movie."""
    buckets_df = samples.select(
        *keep,
        MOVIE_IDS.bucket("movie_id").alias("movie_bucket"),
        MOVIE_IDS.bucket("user_rated_movie1").alias("history_bucket"),
    )
    return buckets_df.withColumn(
        "cross_bucket", cross_bucket("movie_bucket", "history_bucket")
    )


def assemble_numeric_features(
    samples: DataFrame, keep: Sequence[str] = SAMPLE_KEY
) -> DataFrame:
    """Assemble the seven numeric features into one array, without scaling."""
    return samples.select(
        *keep, F.array(*map(number_or_zero, NUMERIC_INPUTS)).alias("features")
    )


def sample_negative_history(
    samples: DataFrame, keep: Sequence[str] = SAMPLE_KEY, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Pair each of history slots 2 to 5 with a random negative movie. ``keep`` must uniquely identify a sample."""
    history_df = samples.select(*keep, *NEGATIVES.values()).fillna(
        0, subset=list(NEGATIVES.values())
    )
    negatives = {
        name: MOVIE_IDS.other_than(F.col(slot), f"{seed} {slot}", *keep)
        for name, slot in NEGATIVES.items()
    }
    return history_df.withColumns(negatives)


def count_invalid_inputs(samples: DataFrame) -> DataFrame:
    """Count null and out-of-vocabulary values per split and categorical input.

    Runs in a single pass. Only valid values are collected, so each set is bounded by its vocabulary size.
    """
    rules = {"label": "label IN (0, 1)"}
    rules |= {
        name: f"{name} BETWEEN 0 AND {space.size - 1}"
        for name, space in ID_SPACES.items()
    }
    rules |= {name: f"{name} IN {tuple(GENRES)}" for name in GENRE_INPUTS}
    count_exprs = [
        f"""struct(
            '{name}' AS feature, count(*) AS row_count, count(*) - count({name}) AS null_count,
            count({name}) - count(valid_{name}) AS invalid_count,
            bigint(size(collect_set(valid_{name}))) AS distinct_valid_count)"""
        for name in rules
    ]
    validated_df = samples.selectExpr(
        "*",
        *[f"if({rule}, {name}, NULL) AS valid_{name}" for name, rule in rules.items()],
    )
    counts_df = validated_df.groupBy("split").agg(
        F.array(*map(F.expr, count_exprs)).alias("features")
    )
    return counts_df.select("split", F.inline("features"))
