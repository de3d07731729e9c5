"""Tests that each query with a SQL equivalent returns the same schema and rows as DuckDB."""

import pytest

from recfeat.plans import (
    digits_sql,
    encoding_sql,
    evaluation_sql,
    features_sql,
    ingest_sql,
    logs_sql,
    splits_sql,
    streams_sql,
    vectors_sql,
)
from recfeat.plans.catalog import get_named_queries
from tests.support import assert_matches_sql, get_sample_data_dir

QUERIES = get_named_queries()


def build_sql_cases(*modules):
    return [
        pytest.param(query, getattr(module, name.upper()), id=name)
        for module in modules
        for name, query in QUERIES.items()
        if hasattr(module, name.upper())
    ]


SIZE_DEPENDENT_CASES = build_sql_cases(
    features_sql, vectors_sql, evaluation_sql, logs_sql
)
ALL_CASES = SIZE_DEPENDENT_CASES + build_sql_cases(
    ingest_sql, splits_sql, encoding_sql, streams_sql, digits_sql
)


@pytest.mark.parametrize("query, sql", ALL_CASES)
def test_matches_sql_on_sample_data(spark, query, sql):
    data_dir = get_sample_data_dir("sf0.001")
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("query, sql", ALL_CASES)
def test_matches_sql_on_edge_case_data(spark, odd_tables, query, sql):
    assert_matches_sql(query(spark, odd_tables), odd_tables, sql)


@pytest.mark.parametrize("query, sql", SIZE_DEPENDENT_CASES)
def test_matches_sql_with_hot_key_splitting(spark, odd_tables, as_if_large, query, sql):
    assert_matches_sql(query(spark, odd_tables), odd_tables, sql)
