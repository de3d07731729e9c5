"""Tests for ranking metrics and log metric extraction, using hand-built edge cases."""

import numpy as np
import pyarrow as pa
import pytest

from recfeat.operators import logs, ranking_quality
from recfeat.operators.ranking_quality import AUC_COLUMNS, AUC_TOLERANCE
from tests.support import assert_rows, table, collect_tuples


def make_labelled_scores(spark, rows):
    return spark.createDataFrame(
        pa.table(dict(zip(["model_name", "score", "label"], zip(*rows))))
    )


def test_exact_auc_handles_ties_and_missing_classes(spark):
    tied = [("tied", 0.9, 1), ("tied", 0.5, 1), ("tied", 0.5, 0), ("tied", 0.1, 0)]
    metrics = ranking_quality.compute_exact_metrics(
        make_labelled_scores(spark, [*tied, ("good", 0.3, 1), ("bad", 0.3, 0)])
    )
    expected = [
        ("tied", 2, 2, 3.5 / 4, (1 + 2 / 3) / 2),
        ("good", 1, 0, None, 1.0),
        ("bad", 0, 1, None, None),
    ]
    assert_rows(metrics.select(AUC_COLUMNS), expected)


def test_approximate_auc_is_within_tolerance_across_score_distributions(spark):
    rng = np.random.default_rng(0)
    probs = rng.random(3000)
    labels = (rng.random(3000) < probs).astype(int).tolist()
    distributions = {
        "even": probs,
        "tied": probs.round(1),
        "near 0": probs * 1e-30,
        "near 1": 1 - (1 - probs) * 1e-12,
        "near half": 0.5 + probs * 1e-9,
        "constant": probs * 0,
    }
    rows = [
        (name, *row)
        for name, scores in distributions.items()
        for row in zip(scores.tolist(), labels)
    ]
    rows = make_labelled_scores(spark, [*rows, ("good", 0.3, 1), ("bad", 1.0, 0)])
    exact = sorted(
        collect_tuples(ranking_quality.compute_exact_metrics(rows).select(AUC_COLUMNS))
    )
    for estimate, expected in zip(
        sorted(collect_tuples(ranking_quality.compute_approximate_auc(rows))),
        exact,
        strict=True,
    ):
        assert estimate == pytest.approx(expected, abs=AUC_TOLERANCE)


def test_metric_patterns_are_configurable(spark):
    lines = ["f1=0.5 f1=0.6", "F1 is 7e-1", "f1=nan F1 is 0.2", "accuracy=0.9;", None]
    job_logs = table(
        spark,
        "job_logs",
        [(1, line_no, None, line) for line_no, line in enumerate(lines)] * 2,
    )
    metrics = logs.extract_distinct_metrics(
        job_logs, {"validation.f1": [r"f1=(\S+)", r"F1 is (\S+)"]}
    )
    assert_rows(metrics, [(1, 0, "validation.f1", 0.5), (1, 1, "validation.f1", 0.7)])
