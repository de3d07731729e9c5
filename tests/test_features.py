"""Tests for movie and user feature logic, using inputs small enough to verify by hand."""

import statistics

import pytest
from pyspark.sql import functions as F
from recfeat.functions.text import format_two_decimals
from recfeat.operators import profiling
from tests.support import assert_rows, table


def make_user_history(spark, *ratings):
    """Build a ratings DataFrame for one user who rates movies 0, 1, ... in chronological order."""
    return table(
        spark, "ratings", [(1, i, rating, i) for i, rating in enumerate(ratings)]
    )


def test_format_two_decimals_rounds_exact_value_half_to_even(spark):
    numbers = [0.125, 0.375, 2.135, 2.675, 1234567.891, 0.0]
    formatted = (
        spark.range(1)
        .select(*[format_two_decimals(F.lit(number)) for number in numbers])
        .first()
    )
    assert list(formatted) == [f"{number:,.2f}" for number in numbers]


def test_profiles_empty_table(spark):
    empty_df = make_user_history(spark)
    assert_rows(
        profiling.profile_numeric_columns(empty_df),
        [(name, 0, 0, None, None) for name in empty_df.columns],
    )
