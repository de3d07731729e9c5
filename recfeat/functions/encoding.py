"""Encoding of ids and genres as lookup indices for the ranking models."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from recfeat.functions.draws import random_below

# The genre vocabulary of the ranking models, in index order.
GENRES = [
    "Film-Noir",
    "Action",
    "Adventure",
    "Horror",
    "Romance",
    "War",
    "Comedy",
    "Western",
    "Documentary",
    "Sci-Fi",
    "Drama",
    "Thriller",
    "Crime",
    "Fantasy",
    "Animation",
    "IMAX",
    "Mystery",
    "Children",
    "Musical",
]
MISSING_INDEX = -1
CROSS_BUCKETS = 10_000


@dataclass(frozen=True)
class IdSpace:
    """Identity encoding of one kind of id into ``size`` buckets.

    An in-range id is its own bucket index. Missing and out-of-range ids map to bucket 0.
    """

    size: int

    def contains(self, column: str) -> Column:
        """Return whether the id is in range; null for a null id."""
        return F.expr(f"{column} BETWEEN 0 AND {self.size - 1}")

    def bucket(self, column: str) -> Column:
        """Return the id's bucket index."""
        return F.expr(f"int(if({column} BETWEEN 0 AND {self.size - 1}, {column}, 0))")

    def other_than(
        self, excluded: Column, seed: int | str, *key: Column | str
    ) -> Column:
        """Sample uniformly from all buckets except ``excluded``, independently for each seed and key."""
        sampled = random_below(self.size - 1, seed, *key)
        shifted = sampled + (sampled >= excluded).cast("int")
        return F.when(excluded.between(0, self.size - 1), shifted).otherwise(
            random_below(self.size, seed, *key)
        )


MOVIE_IDS = IdSpace(1001)
USER_IDS = IdSpace(30001)


def genre_index(column: str) -> Column:
    """Return the genre's index in ``GENRES`` by exact match, or ``MISSING_INDEX`` if null or out of vocabulary."""
    vocabulary = ", ".join(f"'{genre}'" for genre in GENRES)
    return F.expr(
        f"int(coalesce(array_position(array({vocabulary}), {column}) - 1, {MISSING_INDEX}))"
    )


def cross_bucket(*columns: Column | str, num_buckets: int = CROSS_BUCKETS) -> Column:
    """Hash a feature cross into one of ``num_buckets`` buckets. Column order matters."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast("int")


def number_or_zero(column: str) -> Column:
    """Cast a numeric input to double, filling nulls with 0."""
    return F.expr(f"coalesce(double({column}), 0D)")
