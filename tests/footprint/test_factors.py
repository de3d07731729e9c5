"""Tests for the shuffle footprint of an alternating least squares (ALS) step."""

from recfeat.models.factors import train_als
from recfeat.operators.embeddings import labelled_pairs
from recfeat.workspace import Scratch
from tests.footprint.support import make_dense_ratings


def test_als_step_shuffles_only_factor_vectors(spark, tmp_path, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plans, original = [], Scratch.table

    def record_plan(scratch, rows, name):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return original(scratch, rows, name)

    monkeypatch.setattr(Scratch, "table", record_plan)
    user_factors, movie_factors = train_als(
        labelled_pairs(make_dense_ratings(spark, 40, 30)), str(tmp_path), iterations=1
    )
    assert (user_factors.count(), movie_factors.count()) == (40, 30)
    assert plans[-1].count("Exchange ") == 1 and "Join" not in plans[-1]
