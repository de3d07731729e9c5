"""Tests for ranking models, evaluated on held-out samples."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from recfeat.columns import NUMERIC_INPUTS
from recfeat.functions.metrics import classify_gradient
from recfeat.jobs.experiments import check_gradients
from recfeat.jobs.training import train_ranker
from recfeat.models.ranking import (
    HeldOutMetrics,
    Ranker,
    RankerTrainer,
    report_test_metrics,
)
from recfeat.models.training import Schedule
from recfeat.operators.logs import (
    METRIC_PATTERNS,
    extract_final_test_results,
    extract_distinct_metrics,
)
from recfeat.operators.splits import filter_by_split
from recfeat.plans import rankers
from recfeat.sources.csv_files import write_csv
from recfeat.sources.tables import read_table
from tests.support import as_job_log, assert_rows, roc_auc, collect_tuples


@pytest.fixture(scope="module")
def samples(spark, learnable):
    return read_table(spark, learnable, "ranking_samples")


@pytest.fixture(scope="module")
def auc_to_beat(samples):
    """Return the baseline ROC AUC of ranking by average movie rating, plus a 0.02 margin."""
    return (
        roc_auc(
            *zip(
                *collect_tuples(
                    filter_by_split(samples, "test").select(
                        "label", F.nvl("movie_avg_rating", F.lit(0))
                    )
                )
            )
        )
        + 0.02
    )


@pytest.mark.parametrize(
    "query, ids_only",
    [
        (rankers.wide_linear_model, False),
        (rankers.factorization_machine_model, False),
        (rankers.embedding_mlp_model, False),
        (rankers.deep_fm_model, False),
        (rankers.projected_deep_fm_model, False),
        (rankers.attention_history_model, False),
        (rankers.interest_evolution_model, False),
        (rankers.neural_cf_model, True),
        (rankers.two_tower_model, True),
    ],
)
def test_models_meet_auc_threshold_and_log_test_auc(
    spark, learnable, samples, auc_to_beat, capsys, query, ids_only
):
    ids, labels, scores = zip(*collect_tuples(query(spark, learnable)))
    assert_rows(
        zip(ids, labels),
        collect_tuples(filter_by_split(samples, "test").select("sample_id", "label")),
    )
    assert all(0 <= score <= 1 for score in scores)
    assert roc_auc(labels, scores) >= (0.65 if ids_only else auc_to_beat)

    log_df = as_job_log(spark, capsys.readouterr().out)
    assert extract_final_test_results(log_df).first().test_roc_auc == pytest.approx(
        roc_auc(labels, scores)
    )


def test_sharded_training_beats_baseline_and_is_deterministic_across_clusters(
    samples, auc_to_beat, on_clusters
):
    schedule = Schedule(2, 64, 0.01, shard_rows=300, merges_per_epoch=2)

    def train_and_score():
        model = RankerTrainer(
            filter_by_split(samples, "train"), "wide_and_deep", schedule=schedule
        ).fit()
        return collect_tuples(
            model.score(filter_by_split(samples, "test")).select(
                "sample_id", "label", "score"
            )
        )

    small_cluster_rows, large_cluster_rows = on_clusters(train_and_score)
    assert_rows(small_cluster_rows, large_cluster_rows)
    assert roc_auc(*list(zip(*small_cluster_rows))[1:]) >= auc_to_beat


@pytest.mark.parametrize("architecture", ["deep_fm", "interest_evolution"])
def test_each_id_has_distinct_embedding(
    spark, samples, auc_to_beat, tmp_path, architecture
):
    large_ids_df = samples.withColumn(
        "user_id", F.expr("try_add(user_id, 1099511627776)")
    )
    train_df = filter_by_split(large_ids_df, "train").filter("label IN (0, 1)")
    test_df = filter_by_split(large_ids_df, "test")
    RankerTrainer(train_df, architecture, size_ids=True).fit().save(
        spark, str(tmp_path)
    )
    model = Ranker.load(spark, str(tmp_path))
    user_embeddings = collect_tuples(
        model.ids.filter("name = 'user_id'").select("id", "vector")
    )
    assert_rows(
        [row[:1] for row in user_embeddings],
        collect_tuples(train_df.select("user_id").dropna().distinct()),
    )
    assert len({tuple(vector) for _, vector in user_embeddings}) == len(user_embeddings)
    assert all(
        len(weight) == 1
        for name, weight in model.weights.items()
        if name.startswith(("user_id", "movie_id"))
    )
    assert (
        roc_auc(*zip(*collect_tuples(model.score(test_df).select("label", "score"))))
        >= auc_to_beat
    )


def test_id_only_model_with_embedding_table_meets_auc_threshold(samples):
    model = RankerTrainer(
        filter_by_split(samples, "train"), "neural_cf", size_ids=True
    ).fit()
    assert (
        roc_auc(
            *zip(
                *collect_tuples(
                    model.score(filter_by_split(samples, "test")).select(
                        "label", "score"
                    )
                )
            )
        )
        >= 0.65
    )


def test_learning_curve_is_logged_in_parseable_format(
    spark, learnable, samples, auc_to_beat, capsys
):
    curve = rankers.ranker_learning_curve(spark, learnable).orderBy("epoch").collect()
    stdout = capsys.readouterr().out
    assert stdout.splitlines() == [row.line for row in curve] and [
        row.epoch for row in curve
    ] == [1, 2, 3, 4, 5]
    assert (
        curve[-1].log_loss < curve[0].log_loss and curve[-1].roc_auc > curve[0].roc_auc
    )
    assert max(row.test_roc_auc for row in curve) >= auc_to_beat
    expected = [
        (row.epoch - 1, name, round(row[name], 4))
        for row in curve
        for name in METRIC_PATTERNS
    ]
    assert_rows(
        extract_distinct_metrics(as_job_log(spark, stdout)).drop("job_id"), expected
    )


def test_epoch_metrics_match_metrics_computed_from_scores(samples):
    ((epoch, model),) = RankerTrainer(
        samples, "deep_fm", schedule=Schedule(1, 256, 1e-12)
    ).epochs()
    expected = report_test_metrics(model.score(samples))
    assert epoch.areas == pytest.approx((expected.roc_auc, expected.pr_auc), abs=0.002)
    assert (epoch.quality.loss, epoch.quality.accuracy) == pytest.approx(
        (expected.log_loss, expected.accuracy), abs=1e-3
    )


def test_scores_are_independent_of_ratings_test_labels_and_partitioning(
    spark, odd_tables, tmp_path
):
    overrides = {"rating": F.lit(1.0), "label": F.expr("if(split = 'train', label, 0)")}
    modified_df = read_table(spark, odd_tables, "ranking_samples").withColumns(
        overrides
    )
    modified_df.repartition(5).write.parquet(f"{tmp_path}/ranking_samples.parquet")
    expected_df, actual_df = (
        rankers.interest_evolution_model(spark, path)
        for path in (odd_tables, str(tmp_path))
    )
    assert (
        expected_df.filter("score BETWEEN 0 AND 1").count()
        == filter_by_split(modified_df, "test").count()
    )
    assert_rows(actual_df.drop("label"), collect_tuples(expected_df.drop("label")))


@pytest.mark.parametrize(
    "architecture", ["wide_linear", "wide_and_deep", "attention_history"]
)
def test_null_and_out_of_vocabulary_values_default_to_zero(samples, architecture):
    model = RankerTrainer(samples.filter("sample_id < 500"), architecture).fit()

    def score_with_overrides(numeric_value, id_value, genre):
        overrides = dict.fromkeys(NUMERIC_INPUTS, F.lit(numeric_value).cast("double"))
        overrides |= dict.fromkeys(
            ["user_id", "user_rated_movie1"], F.lit(id_value).cast("bigint")
        )
        modified_df = samples.withColumns(
            overrides | {"movie_genre1": F.lit(genre).cast("string")}
        )
        return collect_tuples(model.score(modified_df).select("sample_id", "score"))

    assert_rows(
        score_with_overrides(None, 2**32 + 1, "drama"),
        score_with_overrides(0, None, None),
    )


def test_training_job_from_csv_directories(
    spark, samples, auc_to_beat, tmp_path, capsys
):
    for split in "train", "test":
        write_csv(filter_by_split(samples, split).repartition(3), f"{tmp_path}/{split}")
    run = train_ranker(
        spark, f"{tmp_path}/train", f"{tmp_path}/test", f"{tmp_path}/models"
    )
    assert (
        run.train_count
        == filter_by_split(samples, "train").filter("nvl(label, 0) IN (0, 1)").count()
    )
    assert run.metrics.roc_auc >= auc_to_beat
    assert len(re.findall(r"\d% *\|(Good|Bad) Rating", capsys.readouterr().out)) == 12
    assert re.fullmatch(rf"{tmp_path}/models/\d{{20}}", run.path)

    filled_df = samples.fillna({"label": 0})
    expected_df = (
        RankerTrainer(filter_by_split(filled_df, "train"), "wide_and_deep")
        .fit()
        .score(filter_by_split(filled_df, "test"))
    )
    assert_rows(run.scored, collect_tuples(expected_df.select(*run.scored.columns)))


def test_learning_rate_experiment(spark, learnable, samples, auc_to_beat, tmp_path):
    trials = sorted(
        rankers.learning_rate_experiment(spark, learnable, str(tmp_path)).collect()
    )
    assert [trial.learning_rate for trial in trials] == [0.001, 0.01, 0.1]
    assert [trial for trial in trials if trial.is_best] == [
        max(trials, key=lambda trial: trial.accuracy)
    ]
    assert max(trial.roc_auc for trial in trials) >= auc_to_beat
    for trial in trials:
        model = Ranker.load(
            spark, f"{tmp_path}/learning-rates/models/{trial.learning_rate}"
        )
        scored_df = model.score(samples.filter("split = 'test' AND label IN (0, 1)"))
        labels, scores = np.array(collect_tuples(scored_df.select("label", "score"))).T
        assert (trial.test_count, trial.positive_count) == (len(labels), labels.sum())
        assert trial.correct_count == ((scores > 0.5) == labels).sum()


def test_gradient_report_distinguishes_healthy_and_exploding_gradients(
    spark, learnable, samples
):
    healthy_df = rankers.ranker_gradient_report(spark, learnable)
    assert_rows(healthy_df.select("epoch", "alert").distinct(), [(0, None), (1, None)])
    exploding_df = check_gradients(samples, Schedule(1, 32, 1e30), "neural_cf")
    assert_rows(exploding_df.select("alert").distinct(), [("exploding",)])


def test_dead_layer_causes_vanishing_gradients(spark, samples):
    trainer = RankerTrainer(samples, "neural_cf")
    magnitudes = trainer.gradient_sizes(
        trainer.fit().weights | {"deep2.bias": np.full(10, -1e6)}, batch_size=32
    )
    alerts_df = spark.createDataFrame(
        list(magnitudes.items()), ["weight", "mean_gradient"]
    ).select("weight", classify_gradient())
    assert dict(alerts_df.collect()) == dict.fromkeys(magnitudes, "vanishing") | {
        "output.bias": None
    }


def test_handles_empty_training_set_and_invalid_labels(samples):
    scored_df = (
        RankerTrainer(samples.limit(0), "deep_fm")
        .fit()
        .score(samples.withColumn("label", F.lit(7)))
    )
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == samples.count()
    assert report_test_metrics(scored_df) == HeldOutMetrics()
