"""DuckDB reference SQL for the ``recfeat.plans.encoding`` queries that do not use hashing."""

from recfeat.columns import GENRE_INPUTS, RECENT_LIKES
from recfeat.functions.encoding import GENRES

_LAST_IDS = {"user_id": 30000, "movie_id": 1000} | dict.fromkeys(RECENT_LIKES, 1000)
_ALLOWED = (
    {"label": "IN (0, 1)"}
    | {name: f"BETWEEN 0 AND {max_id}" for name, max_id in _LAST_IDS.items()}
    | dict.fromkeys(GENRE_INPUTS, f"IN {tuple(GENRES)}")
)


def _genre_index_sql(name: str) -> str:
    return f"(list_position({GENRES}, {name}) - 1)"


def _id_bucket_sql(name: str) -> str:
    return f"if({name} {_ALLOWED[name]}, {name}, 0)::INT"


GENRE_VOCABULARY_INDEX = f"""
SELECT sample_id, {", ".join(f"coalesce({_genre_index_sql(name)}, -1) AS {name}_index" for name in GENRE_INPUTS)}
FROM ranking_samples
"""

IDENTITY_BUCKETS = f"""
SELECT sample_id, {_id_bucket_sql("user_id")} AS user_bucket, {_id_bucket_sql("movie_id")} AS movie_bucket,
       [{", ".join(map(_id_bucket_sql, RECENT_LIKES))}] AS history_buckets,
       {" + ".join(f"if({name} NOT {_ALLOWED[name]}, 1, 0)" for name in _LAST_IDS)} AS out_of_range_count
FROM ranking_samples
"""

FIRST_ORDER_ONE_HOT = f"""
SELECT sample_id, 31040 AS size,
       list_filter(
           [{_id_bucket_sql("movie_id")}, 1001 + {_id_bucket_sql("user_id")},
            31002 + {_genre_index_sql("user_genre1")}, 31021 + {_genre_index_sql("movie_genre1")}],
           lambda place: place IS NOT NULL
       ) AS active
FROM ranking_samples
"""

NUMERIC_FEATURE_VECTOR = """
SELECT sample_id, split, label,
       list_transform(
           [release_year, movie_rating_count, movie_avg_rating, movie_rating_stddev,
            user_rating_count, user_avg_rating, user_rating_stddev],
           lambda number: coalesce(number, 0)
       ) AS features
FROM ranking_samples
"""

RANKING_INPUT_VALIDATION = " UNION ALL ".join(f"""
    SELECT split, '{name}' AS feature, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(*) FILTER ({name} NOT {allowed}) AS invalid_count,
           count(DISTINCT {name}) FILTER ({name} {allowed}) AS distinct_valid_count
    FROM ranking_samples GROUP BY split""" for name, allowed in _ALLOWED.items())
