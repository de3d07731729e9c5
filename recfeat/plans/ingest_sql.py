"""DuckDB SQL equivalents of the queries in ``recfeat.plans.ingest``."""

RATINGS_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           min({name})::DOUBLE AS min_value, max({name})::DOUBLE AS max_value
    FROM ratings""" for name in ("user_id", "movie_id", "rating", "rated_at"))

RATING_DISTRIBUTION = """
SELECT rating, count(*) AS rating_count, count(*) / (SELECT count(*) FROM ratings) AS share
FROM ratings GROUP BY rating
"""

RATING_CSV_INGEST = r"""
WITH split AS (
    SELECT DISTINCT file_name, line_no,
           list_transform(
               string_split(regexp_replace(line, '\r$', ''), ','),
               lambda field: regexp_replace(field, '(?s)^"(.*)"$', '\1')
           ) AS fields
    FROM rating_lines WHERE line_no <> 1
), judged AS (
    SELECT *, coalesce(
        len(fields) = 4
        AND regexp_full_match(fields[1], '[0-9]{1,18}')
        AND regexp_full_match(fields[2], '[0-9]{1,18}')
        AND (fields[3] = '' OR regexp_full_match(fields[3], '[0-9]+(\.[0-9]+)?'))
        AND (fields[4] = '' OR regexp_full_match(fields[4], '[0-9]{1,18}')), false) AS accepted
    FROM split
)
SELECT file_name, line_no, accepted,
       CASE WHEN accepted THEN try_cast(fields[1] AS BIGINT) END AS user_id,
       CASE WHEN accepted THEN try_cast(fields[2] AS BIGINT) END AS movie_id,
       CASE WHEN accepted THEN try_cast(fields[3] AS DOUBLE) END AS rating,
       CASE WHEN accepted THEN try_cast(fields[4] AS BIGINT) END AS rated_at
FROM judged
"""

MOVIE_CSV_ROUNDTRIP = "SELECT movie_id, nullif(title, '') AS title, nullif(genres, '') AS genres FROM movies"
