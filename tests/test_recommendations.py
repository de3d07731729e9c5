"""Tests for jobs that consume ratings: sample generation, embeddings, ALS, recommendations and model release."""

import re
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from recfeat.jobs.release import get_published_model_path, release_recommender
from recfeat.jobs.samples import SAMPLE_FOLDERS, write_sample_folders
from recfeat.models.factors import train_als
from recfeat.models.ranking import Ranker
from recfeat.operators.embeddings import labelled_pairs
from recfeat.operators.splits import filter_by_split
from recfeat.plans.features_sql import TRAINING_SAMPLES, USER_LIKE_SEQUENCES
from recfeat.plans.splits_sql import RATINGS_TIME_SPLIT
from recfeat.sources.csv_files import (
    ROUNDED_SAMPLE_COLUMNS,
    read_csv,
    read_samples,
    write_csv,
)
from recfeat.sources.tables import read_table
from tests.support import (
    assert_binomial,
    assert_matches_sql,
    assert_rows,
    roc_auc,
    run_sql,
    table,
    collect_tuples,
    write_table,
)

LIKE_COUNTS_SQL = """
SELECT movie_id, count(*) AS like_count FROM ratings WHERE rating >= 3.5 GROUP BY ALL HAVING count(*) >= 5
"""


def write_rating_files(spark, data_dir, output_dir):
    for name in "ratings", "movies":
        write_csv(read_table(spark, data_dir, name), f"{output_dir}/source/{name}.csv")
    return f"{output_dir}/source"


def load_pair_labels(data_dir):
    """Return the training and held-out labels, each keyed by (user_id, movie_id)."""
    sql = "SELECT user_id, movie_id, coalesce(max(rating) >= 3.5, false)::INT FROM ratings GROUP BY ALL"
    labels = {
        (user_id, movie_id): label
        for user_id, movie_id, label in collect_tuples(run_sql(data_dir, sql))
    }
    return [
        {
            pair: label
            for pair, label in labels.items()
            if (sum(pair) % 5 == 0) == is_held_out
        }
        for is_held_out in (False, True)
    ]


def compute_similarity_gap(data_dir, embeddings_df):
    """Return the mean cosine similarity of consecutively liked movies minus the mean over all movie pairs."""
    unit_vectors = {
        movie_id: np.array(vector) / np.linalg.norm(vector)
        for movie_id, vector in collect_tuples(embeddings_df)
    }
    consecutive_pairs = [
        pair
        for _, _, movie_ids in collect_tuples(run_sql(data_dir, USER_LIKE_SEQUENCES))
        for pair in pairwise(movie_ids)
    ]
    consecutive_similarity = np.mean(
        [
            unit_vectors[a] @ unit_vectors[b]
            for a, b in consecutive_pairs
            if a != b and a in unit_vectors and b in unit_vectors
        ]
    )
    vector_sum = sum(unit_vectors.values())
    count = len(unit_vectors)
    return consecutive_similarity - (vector_sum @ vector_sum - count) / (
        count * (count - 1)
    )


@pytest.mark.parametrize("by_time", [False, True])
def test_sample_job_output_matches_sampled_splits(spark, odd_tables, tmp_path, by_time):
    source_dir = write_rating_files(spark, odd_tables, tmp_path)
    options = {"camel_case": by_time, "keep_all": True}
    first_run, second_run = (
        write_sample_folders(spark, source_dir, str(tmp_path), by_time, **options)
        for _ in range(2)
    )
    assert (
        "Window"
        not in second_run.samples._jdf.queryExecution().executedPlan().toString()
    )
    samples_df = second_run.samples.checkpoint()
    assert_rows(samples_df, collect_tuples(first_run.samples))
    assert_matches_sql(samples_df.drop("split", "cutoff"), odd_tables, TRAINING_SAMPLES)
    assert second_run.count == samples_df.count()

    for split, folder in SAMPLE_FOLDERS.items():
        written_df = read_csv(
            spark,
            f"{tmp_path}/{folder}",
            samples_df.drop("split", "cutoff").schema,
            nullValue="none",
        )
        expected = [
            [
                round(v, 2) if v and name in ROUNDED_SAMPLE_COLUMNS else v
                for name, v in zip(written_df.columns, row)
            ]
            for row in collect_tuples(filter_by_split(samples_df, split))
        ]
        assert_rows(written_df, expected)

    eligible_df = samples_df.filter("rated_at IS NOT NULL") if by_time else samples_df
    selected_df = samples_df.filter("split IS NOT NULL")
    assert_binomial(selected_df.count(), eligible_df.count(), 0.1)
    if by_time:
        assert selected_df.filter(
            "NOT split <=> if(rated_at <= cutoff, 'train', 'test') OR rated_at IS NULL"
        ).isEmpty()
        train_fraction, before_cutoff_fraction = selected_df.selectExpr(
            "avg(int(rated_at <= cutoff))", "avg(int(rated_at < cutoff))"
        ).first()
        assert (
            train_fraction >= 0.75
            and before_cutoff_fraction <= 0.85
            and before_cutoff_fraction < train_fraction
        )
    else:
        assert_binomial(
            filter_by_split(selected_df, "train").count(), selected_df.count(), 0.8
        )


@pytest.mark.parametrize("implicit", [False, True])
def test_als_factors_solve_normal_equations_regardless_of_hot_key_splitting(
    spark, learnable, tmp_path, request, implicit
):
    labelled_df = labelled_pairs(read_table(spark, learnable, "ratings"))

    def fit_factors(run_name):
        return [
            dict(collect_tuples(factors_df))
            for factors_df in train_als(
                labelled_df, f"{tmp_path}/{run_name}", implicit, iterations=1
            )
        ]

    baseline_user_factors, _ = fit_factors("undivided")
    request.getfixturevalue("as_if_large")
    user_factors, movie_factors = fit_factors("divided")
    assert all(
        np.allclose(vector, baseline_user_factors[user_id], atol=1e-5)
        for user_id, vector in user_factors.items()
    )

    rated_movie_ids, labels = zip(
        *collect_tuples(
            labelled_df.filter(F.col("user_id") == 2**33).select("movie_id", "label")
        )
    )
    rated_vectors = np.array([movie_factors[m] for m in rated_movie_ids])
    labels = np.array(labels)
    all_vectors = np.array([*movie_factors.values()])
    observed_vectors = rated_vectors[labels == 1] if implicit else rated_vectors
    normal_matrix = (
        observed_vectors.T @ observed_vectors
        + implicit * all_vectors.T @ all_vectors
        + 0.1 * len(observed_vectors) * np.eye(10)
    )
    assert np.allclose(
        user_factors[2**33],
        np.linalg.solve(normal_matrix, (1 + implicit) * labels @ rated_vectors),
        atol=1e-5,
    )


def test_release_is_gated_by_accuracy_and_always_writes_embeddings(
    spark, learnable, tmp_path
):
    output_dir = str(tmp_path)
    source_dir = write_rating_files(spark, learnable, tmp_path)
    strict_summary = release_recommender(
        spark, source_dir, output_dir, "strict", "ranker"
    ).first()
    samples_per_user = collect_tuples(
        run_sql(
            learnable, "SELECT greatest(count(*) - 2, 0) FROM ratings GROUP BY user_id"
        )
    )
    assert strict_summary.sample_count == np.sum(samples_per_user)
    assert_binomial(strict_summary.train_count, strict_summary.sample_count, 0.08)
    assert_binomial(strict_summary.test_count, strict_summary.sample_count, 0.02)
    assert (
        strict_summary.roc_auc > 0.65
        and strict_summary.accuracy
        == strict_summary.correct_count / strict_summary.test_count
        < 0.9
    )
    assert (
        strict_summary.vector_count
        == spark.read.text(f"{output_dir}/embedding").count()
    )
    assert strict_summary.vector_count == len(run_sql(learnable, LIKE_COUNTS_SQL))
    assert (
        not strict_summary.published
        and "low accuracy"
        in spark.read.parquet(f"{output_dir}/runs/strict").first().reason
    )
    with pytest.raises(FileNotFoundError):
        get_published_model_path(spark, output_dir, "ranker")

    lenient_summary = release_recommender(
        spark, source_dir, output_dir, "lenient", "ranker", min_accuracy=0.6
    ).first()
    assert lenient_summary.asDict() == pytest.approx(
        strict_summary.asDict() | {"published": True}
    )
    published_model = Ranker.load(
        spark, get_published_model_path(spark, output_dir, "ranker")
    )
    scored_df = published_model.score(
        read_samples(spark, f"{output_dir}/{SAMPLE_FOLDERS['test']}")
    )
    assert (
        scored_df.filter("int(score > 0.5) = label").count()
        == strict_summary.correct_count
    )

    assert (
        not release_recommender(spark, source_dir, output_dir, "lenient", "ranker")
        .first()
        .published
    )
    with pytest.raises(FileNotFoundError):
        get_published_model_path(spark, output_dir, "ranker")
