"""Rating definitions: the threshold for a like and the sort order of a user's history."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at"]
# Ascending, nulls first. Rows that tie on all three columns are identical, so the history is deterministic.
HISTORY_ORDER = ["rated_at", "movie_id", "rating"]
LIKE_THRESHOLD = 3.5


def is_like(rating: str = "rating", threshold: float = LIKE_THRESHOLD) -> Column:
    """Return whether the rating is at least ``threshold``; null for a null rating."""
    return F.col(rating) >= threshold


def if_liked_sql(value: str) -> str:
    """Return a SQL expression that evaluates to ``value`` for a like and null otherwise."""
    return f"if(rating >= {LIKE_THRESHOLD}, {value}, NULL)"


def like_label(rating: str = "rating", threshold: float = LIKE_THRESHOLD) -> Column:
    """Return 1 for a like and 0 for any other rating, including null."""
    return F.when(is_like(rating, threshold), 1).otherwise(0)
