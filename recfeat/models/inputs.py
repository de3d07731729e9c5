"""Feature encoding that converts the columns of a labelled sample into ranking model inputs."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recfeat.arrow import Arrays
from recfeat.columns import GENRE_INPUTS, NUMERIC_INPUTS, RECENT_LIKES
from recfeat.functions.draws import DEFAULT_SEED, random_long
from recfeat.functions.encoding import MOVIE_IDS, USER_IDS, cross_bucket, genre_index

ARRAY_WIDTHS = {
    "numbers": len(NUMERIC_INPUTS),
    "history": len(RECENT_LIKES),
    "negatives": len(RECENT_LIKES) - 1,
}


@dataclass(frozen=True)
class SampleEncoder:
    """Standardises a model's numeric inputs with fitted means and standard deviations, and encodes its ids.

    Unless ``is_linear`` is set, the statistics exclude missing values and the results are transformed with
    ``asinh``, which preserves order but keeps outliers, such as a missing year or a blockbuster, from dominating.
    With ``own_ids``, ids pass through unchanged; otherwise ids outside the fixed ranges are treated as missing.
    """

    means: list[float]
    deviations: list[float]
    own_ids: bool = False
    is_linear: bool = False

    @classmethod
    def fit(
        cls, samples: DataFrame, own_ids: bool = False, is_linear: bool = False
    ) -> "SampleEncoder":
        """Compute the mean and standard deviation of each numeric input in a single pass."""
        value_exprs = [
            f"{'coalesce' if is_linear else 'nullif'}(double({name}), 0)"
            for name in NUMERIC_INPUTS
        ]
        means_sql = ", ".join(f"coalesce(avg({expr}), 0)" for expr in value_exprs)
        stddevs_sql = ", ".join(
            f"coalesce(nullif(stddev_pop({expr}), 0), 1)" for expr in value_exprs
        )
        stats = samples.selectExpr(
            f"array({means_sql})", f"array({stddevs_sql})"
        ).first()
        # Round to single precision to mask floating-point differences caused by partition summation order.
        return cls(*np.float32(stats).tolist(), own_ids, is_linear)

    def columns(self, names: Sequence[str]) -> list[Column]:
        """Return a non-null column expression for each named input.

        ``movie_id``, ``user_id`` and the genre columns are encoded as indices, with 0 for a missing value. ``history``
        holds the indices of the recent likes, ``negatives`` a negative sample for each like except the oldest,
        ``cross`` the feature cross bucket of the movie and latest like, and ``numbers`` the standardised numeric inputs.
        """
        return [self._column(name).alias(name) for name in names]

    def _column(self, name: str) -> Column:
        if name in GENRE_INPUTS:
            return genre_index(name) + 1
        match name:
            case "movie_id" | "user_id":
                return self._place(name)
            case "history":
                return F.array(*map(self._place, RECENT_LIKES))
            case "negatives":
                return F.array(*map(self._negative, RECENT_LIKES[:-1]))
            case "cross":
                return cross_bucket(
                    self._place("movie_id"), self._place(RECENT_LIKES[0])
                )
            case "numbers":
                return F.array(
                    *map(
                        self._standardised, NUMERIC_INPUTS, self.means, self.deviations
                    )
                )
        raise ValueError(f"unknown model input: {name}")

    def _place(self, column: str) -> Column:
        if self.own_ids:
            return F.expr(f"coalesce(bigint({column}), 0)")
        return (USER_IDS if column == "user_id" else MOVIE_IDS).bucket(column)

    def _standardised(self, column: str, mean: float, stddev: float) -> Column:
        z_score = F.expr(f"(coalesce({column}, 0) - {mean!r}D) / {stddev!r}D")
        return (
            z_score if self.is_linear else F.signum(z_score) * F.asinh(F.abs(z_score))
        ).cast("float")

    def _negative(self, column: str) -> Column:
        """Sample a negative movie. With ``own_ids``, return a random number that a shard maps to one of its movies."""
        seed = f"{DEFAULT_SEED} {column}"
        keys = map(self._place, ("user_id", "movie_id"))
        if self.own_ids:
            return random_long(seed, *keys)
        return MOVIE_IDS.other_than(self._place(column), seed, *keys).cast("int")


def make_dummy_batch(names: Sequence[str]) -> Arrays:
    """Return a batch containing one all-zero example with the shapes of the named inputs."""
    return {
        name: np.zeros((1, ARRAY_WIDTHS[name]) if name in ARRAY_WIDTHS else 1, np.int32)
        for name in names
    }
