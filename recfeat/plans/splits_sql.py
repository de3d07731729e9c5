"""DuckDB SQL equivalents of the non-random queries in ``recfeat.plans.splits``."""

RATINGS_TIME_SPLIT = """
WITH timed AS (
    SELECT *, count(*) OVER (ORDER BY rated_at) AS so_far, count(*) OVER () AS total
    FROM ratings WHERE rated_at IS NOT NULL
), cut AS (
    SELECT *, min(rated_at) FILTER (5 * so_far >= 4 * total) OVER () AS cutoff FROM timed
)
SELECT user_id, movie_id, rating, rated_at, if(rated_at <= cutoff, 'train', 'test') AS split, cutoff FROM cut
"""
