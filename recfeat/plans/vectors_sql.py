"""DuckDB SQL equivalents of the exact queries in ``recfeat.plans.vectors``."""

from recfeat.plans.features_sql import RATINGS_WITH_HISTORY

_IS_USABLE = (
    "len(embedding) = 10 AND len(list_filter(embedding, lambda x: isfinite(x))) = 10"
)
_ZEROS = f"{[0] * 10}::DOUBLE[]"


def _elementwise_sql(template: str) -> str:
    """Build a ten-element SQL list by replacing ``#`` in ``template`` with each 1-based index."""
    return (
        "["
        + ", ".join(template.replace("#", str(index)) for index in range(1, 11))
        + "]"
    )


def _cosine(left: str, right: str) -> str:
    norm_product = f"sqrt(list_dot_product({left}, {left})) * sqrt(list_dot_product({right}, {right}))"
    return f"list_dot_product({left}, {right}) / nullif({norm_product}, 0)"


_VECTORS = f"""
    movie AS (SELECT movie_id, embedding::DOUBLE[] AS vector FROM movie_vectors WHERE {_IS_USABLE}),
    viewer AS (SELECT user_id, embedding::DOUBLE[] AS vector FROM user_vectors WHERE {_IS_USABLE})"""

_HISTORY = f"""
    history AS MATERIALIZED ({RATINGS_WITH_HISTORY}),
    slots AS (
        SELECT user_id, position, unnest(liked[:5]) AS liked_id, generate_subscripts(liked[:5], 1) AS slot FROM history
    )"""

MOVIE_VECTOR_EXPORT_VALUES = (
    f"SELECT movie_id, embedding FROM movie_vectors WHERE {_IS_USABLE}"
)

SIMILAR_MOVIES = f"""
WITH {_VECTORS}, compared AS (
    SELECT movie_id, {_cosine("vector", "given")} AS cosine
    FROM (SELECT *, (SELECT vector FROM movie WHERE movie_id = 158) AS given FROM movie WHERE movie_id <> 158)
)
SELECT (row_number() OVER (ORDER BY round(cosine, 9) DESC, movie_id))::INT AS rank, movie_id, cosine
FROM compared WHERE cosine IS NOT NULL QUALIFY rank <= 20
"""

USER_MOVIE_DOT_SCORES = f"""
WITH {_VECTORS}, pairs AS (
    SELECT user_id, movie_id, coalesce(max(rating) >= 3.5, false)::INT AS label FROM ratings GROUP BY ALL
)
SELECT user_id, movie_id, label, list_dot_product(viewer.vector, movie.vector) AS score
FROM pairs LEFT JOIN viewer USING (user_id) LEFT JOIN movie USING (movie_id)
"""

HISTORY_ACTIVATION_INPUTS = f"""
WITH {_VECTORS}, {_HISTORY}, compared AS (
    SELECT user_id, slot, history.movie_id, liked_id,
           coalesce(earlier.vector, {_ZEROS}) AS earlier, coalesce(rated.vector, {_ZEROS}) AS rated
    FROM history JOIN slots USING (user_id, position)
    LEFT JOIN movie earlier ON earlier.movie_id = liked_id
    LEFT JOIN movie rated ON rated.movie_id = history.movie_id
    WHERE position = last_position
)
SELECT user_id, slot::INT AS slot, movie_id, liked_id AS history_movie_id,
       {_elementwise_sql("earlier[#] - rated[#]")} AS difference, {_elementwise_sql("earlier[#] * rated[#]")} AS product
FROM compared
"""

HISTORY_POOLING = f"""
WITH {_VECTORS}, {_HISTORY}, weighed AS (
    SELECT user_id, position, history.movie_id, rating, rated_at, earlier.vector,
           {_cosine("earlier.vector", "rated.vector")} AS weight
    FROM history LEFT JOIN slots USING (user_id, position)
    LEFT JOIN movie earlier ON earlier.movie_id = liked_id
    LEFT JOIN movie rated ON rated.movie_id = history.movie_id
)
SELECT user_id, movie_id, rating, rated_at, {_elementwise_sql("coalesce(sum(vector[#]), 0)")} AS pooled,
       {_elementwise_sql("coalesce(sum(weight * vector[#]), 0)")} AS weighted
FROM weighed GROUP BY user_id, position, movie_id, rating, rated_at
"""

FM_SECOND_ORDER = f"""
WITH {_VECTORS}, {_HISTORY}, fields AS (
    SELECT user_id, position, vector FROM history JOIN viewer USING (user_id)
    UNION ALL SELECT user_id, position, vector FROM history JOIN movie USING (movie_id)
    UNION ALL SELECT user_id, position, vector FROM slots JOIN movie ON movie_id = liked_id
)
SELECT user_id, movie_id, rating, rated_at, count(vector)::INT AS vector_count,
       {_elementwise_sql("coalesce(sum(vector[#]) * sum(vector[#]) - sum(vector[#] * vector[#]), 0)")} AS interaction
FROM history LEFT JOIN fields USING (user_id, position) GROUP BY user_id, position, movie_id, rating, rated_at
"""

USER_TASTE_VECTORS = f"""
WITH {_VECTORS}
SELECT user_id, count(*) AS vector_count, {_elementwise_sql("sum(vector[#])")} AS sum_vector,
       {_elementwise_sql("avg(vector[#])")} AS mean_vector
FROM ratings JOIN movie USING (movie_id) WHERE rating >= 3.5 GROUP BY user_id
"""
