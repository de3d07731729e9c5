"""DuckDB SQL equivalents of the queries in ``recfeat.plans.features``."""

HISTORY_ORDER = "rated_at NULLS FIRST, movie_id, rating NULLS FIRST"
_SPACE = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _trim_sql(text: str) -> str:
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _array_to_columns_sql(values: str, name: str, num_columns: int) -> str:
    return ", ".join(
        f"{values}[{index}] AS {name}{index}" for index in range(1, num_columns + 1)
    )


def _top_genres_sql(table: str, key: str) -> str:
    """Build SQL that ranks each row's distinct ``liked_tokens`` by frequency, then by first occurrence."""
    return f"""
    SELECT {key}, list(token ORDER BY occurrences DESC, first_place) AS favourites
    FROM (
        SELECT {key}, token, count(*) AS occurrences, min(place) AS first_place
        FROM (SELECT {key}, unnest(liked_tokens) AS token, generate_subscripts(liked_tokens, 1) AS place FROM {table})
        GROUP BY ALL
    ) GROUP BY ALL"""


_CATALOG = f"""
    SELECT movie_id, stripped, string_split(genres, '|') AS tokens,
           CASE WHEN length(stripped) >= 6 AND regexp_full_match(stripped[-5:-2], '[0-9]{{4}}')
                THEN try_cast(stripped[-5:-2] AS INT) ELSE 1990 END AS year
    FROM (SELECT *, {_trim_sql("title")} AS stripped FROM movies)"""

MOVIE_STATS = """
    SELECT movie_id, count(*) AS movie_rating_count, sum(rating) / count(rating) AS movie_avg_rating,
           coalesce(stddev_samp(rating), 0) AS movie_rating_stddev
    FROM ratings GROUP BY movie_id"""

_NUMBERED = f"""
    SELECT *, coalesce(rating >= 3.5, false)::INT AS label,
           row_number() OVER (PARTITION BY user_id ORDER BY {HISTORY_ORDER}) AS position,
           count(*) OVER (PARTITION BY user_id) AS last_position
    FROM ratings"""

_FRAME = "frame AS (PARTITION BY user_id ORDER BY position ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)"

RATINGS_WITH_HISTORY = f"""
    SELECT *, count(*) OVER frame AS user_rating_count, avg(rating) OVER frame AS user_avg_rating,
           stddev_samp(rating) OVER frame AS user_rating_stddev,
           list_reverse(coalesce(list(movie_id) FILTER (label = 1) OVER frame, [])) AS liked
    FROM ({_NUMBERED}) WINDOW {_FRAME}"""

_WITH_CATALOG_HISTORY = f"""
    SELECT *, trunc(avg(release_year) OVER frame)::INT AS user_avg_release_year,
           stddev_samp(release_year) OVER frame AS user_release_year_stddev,
           flatten(list(tokens) FILTER (label = 1) OVER frame) AS liked_tokens
    FROM (
        SELECT history.*, tokens, coalesce(year, 1990) AS release_year
        FROM ({RATINGS_WITH_HISTORY}) history LEFT JOIN ({_CATALOG}) USING (movie_id)
    ) WINDOW {_FRAME}"""

_RATING = "user_id, movie_id, rating, rated_at"
_MOVIE_FEATURES = f"{_array_to_columns_sql('tokens', 'movie_genre', 3)}, movie_rating_count, movie_avg_rating, movie_rating_stddev"
_RECENT_LIKES = _array_to_columns_sql("liked", "user_rated_movie", 5)
_USER_STATS = "user_rating_count, user_avg_release_year, user_release_year_stddev, user_avg_rating, user_rating_stddev"
_USER_GENRES = _array_to_columns_sql("favourites", "user_genre", 5)

TRAINING_SAMPLES = f"""
WITH framed AS MATERIALIZED ({_WITH_CATALOG_HISTORY})
SELECT {_RATING}, label, release_year, {_MOVIE_FEATURES}, {_RECENT_LIKES}, {_USER_STATS}, {_USER_GENRES}
FROM framed
JOIN ({MOVIE_STATS}) USING (movie_id)
LEFT JOIN ({_top_genres_sql("framed", "user_id, position")}) USING (user_id, position)
WHERE user_rating_count >= 2
"""

MOVIE_CATALOG_FEATURES = f"""
SELECT movie_id, year AS release_year, {_trim_sql("left(stripped, -6)")} AS clean_title,
       {_array_to_columns_sql("tokens", "movie_genre", 3)}
FROM ({_CATALOG})
"""

MOVIE_RATING_STATS = f"""
SELECT *, format('{{:,.2f}}', movie_avg_rating) AS avg_text, format('{{:,.2f}}', movie_rating_stddev) AS stddev_text
FROM ({MOVIE_STATS})
"""

RATINGS_WITH_MOVIE_FEATURES = f"""
SELECT {_RATING}, coalesce(rating >= 3.5, false)::INT AS label, coalesce(year, 1990) AS release_year, {_MOVIE_FEATURES}
FROM ratings JOIN ({MOVIE_STATS}) USING (movie_id) LEFT JOIN ({_CATALOG}) USING (movie_id)
"""

USER_RECENT_LIKES = f"SELECT {_RATING}, len(liked) AS like_count, {_RECENT_LIKES} FROM ({RATINGS_WITH_HISTORY})"

USER_WINDOW_STATS = f"SELECT {_RATING}, {_USER_STATS} FROM ({_WITH_CATALOG_HISTORY}) WHERE user_rating_count >= 2"

USER_TOP_GENRES = f"""
WITH framed AS MATERIALIZED ({_WITH_CATALOG_HISTORY})
SELECT {_RATING}, {_USER_GENRES}
FROM framed LEFT JOIN ({_top_genres_sql("framed", "user_id, position")}) USING (user_id, position)
"""

USER_TIMELINE = f"""
SELECT position, movie_id, rating, rated_at, label, user_rating_count, user_avg_rating, liked[1] AS user_rated_movie1
FROM ({RATINGS_WITH_HISTORY}) WHERE user_id = 1 AND user_rating_count >= 2
"""

USER_SERVING_FEATURES = f"""
WITH latest AS MATERIALIZED (
    SELECT user_id, count(*) AS user_rating_count, avg(rating) AS user_avg_rating,
           stddev_samp(rating) AS user_rating_stddev,
           list(movie_id ORDER BY position DESC) FILTER (label = 1) AS liked,
           flatten(list(tokens ORDER BY position) FILTER (label = 1)) AS liked_tokens
    FROM ({_NUMBERED}) LEFT JOIN ({_CATALOG}) USING (movie_id)
    WHERE position > last_position - 100 GROUP BY user_id
)
SELECT user_id, user_rating_count, user_avg_rating, user_rating_stddev, {_RECENT_LIKES}, {_USER_GENRES}
FROM latest LEFT JOIN ({_top_genres_sql("latest", "user_id")}) USING (user_id)
"""

USER_LIKE_SEQUENCES = """
SELECT user_id, count(*) AS like_count, list(movie_id ORDER BY rated_at NULLS FIRST, movie_id) AS movie_ids
FROM ratings WHERE rating >= 3.5 GROUP BY user_id
"""

LIKE_CONTEXT_PAIRS = """
WITH frequent AS (
    SELECT * FROM ratings WHERE rating >= 3.5 QUALIFY count(*) OVER (PARTITION BY movie_id) >= 5
), placed AS MATERIALIZED (
    SELECT user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY rated_at NULLS FIRST, movie_id) AS place
    FROM frequent
), reaching AS (
    SELECT user_id, movie_id, place + unnest([-5, -4, -3, -2, -1, 1, 2, 3, 4, 5]) AS place FROM placed
)
SELECT reaching.movie_id, placed.movie_id AS context_movie_id, count(*) AS pair_count
FROM reaching JOIN placed USING (user_id, place) GROUP BY ALL
"""
