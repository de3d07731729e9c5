"""The column groups of a labelled sample, shared by the jobs that write it and the models that read it."""

MOVIE_GENRES = ["movie_genre1", "movie_genre2", "movie_genre3"]
MOVIE_STATS = ["movie_rating_count", "movie_avg_rating", "movie_rating_stddev"]
MOVIE_FEATURES = ["release_year", *MOVIE_GENRES, *MOVIE_STATS]

RECENT_LIKES = [f"user_rated_movie{slot}" for slot in range(1, 6)]
USER_GENRES = [f"user_genre{slot}" for slot in range(1, 6)]
USER_RATING_STATS = ["user_rating_count", "user_avg_rating", "user_rating_stddev"]
USER_STATS = [
    "user_rating_count",
    "user_avg_release_year",
    "user_release_year_stddev",
    "user_avg_rating",
    "user_rating_stddev",
]
USER_FEATURES = [*RECENT_LIKES, *USER_STATS, *USER_GENRES]

MODEL_INPUTS = [
    "movie_id",
    "user_id",
    *MOVIE_FEATURES,
    *RECENT_LIKES,
    *USER_RATING_STATS,
    *USER_GENRES,
]
GENRE_INPUTS = [*MOVIE_GENRES, *USER_GENRES]
NUMERIC_INPUTS = ["release_year", *MOVIE_STATS, *USER_RATING_STATS]
