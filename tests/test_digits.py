"""Tests for digit classifiers against a NumPy reference implementation and a nearest-centroid baseline."""

import re
import shutil

import numpy as np
import pytest

from recfeat.jobs.image_files import export_images
from recfeat.jobs.release import release_digit_classifier
from recfeat.jobs.training import train_digit_classifier
from recfeat.models.digits import DEFAULT_SCHEDULE, DigitClassifier
from recfeat.models.storage import get_latest_version
from recfeat.operators import logs
from recfeat.operators.splits import filter_by_split
from recfeat.plans import digits, streams
from recfeat.sources.tables import read_table
from tests.support import (
    as_job_log,
    assert_rows,
    run_sql,
    get_sample_data_dir,
    collect_tuples,
    write_table,
)


def is_valid_image(pixels):
    return pixels is not None and len(pixels) == 784 and None not in pixels


def load_examples(data_dir, split):
    rows = collect_tuples(
        run_sql(
            data_dir, f"SELECT pixels, label FROM digit_images WHERE split = '{split}'"
        )
    )
    pixels, labels = zip(
        *[row for row in rows if is_valid_image(row[0]) and row[1] in range(10)]
    )
    return np.array(pixels) / 255, np.array(labels)


def load_saved_layers(data_dir):
    rows = collect_tuples(
        run_sql(data_dir, "SELECT weights, bias FROM digit_layers ORDER BY layer_no")
    )
    return [np.array(values) for row in rows for values in row]


def compute_activations(layers, pixels):
    """Run a forward pass and return each layer's input and the softmax probabilities."""
    activations = [pixels]
    for kernel, bias in zip(layers[::2], layers[1::2]):
        logits = activations[-1] @ kernel + bias
        activations.append(np.maximum(logits, 0))
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return activations[:-1], exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def assert_classifies(data_dir, predictions, split):
    """Assert that every valid image is scored and accuracy is at least 75% of the nearest-centroid baseline."""
    images = collect_tuples(
        run_sql(
            data_dir,
            f"SELECT image_id, label, pixels FROM digit_images WHERE split = '{split}'",
        )
    )
    rows = collect_tuples(predictions.select("image_id", "label", "predicted", "probs"))
    assert_rows(
        [row[:2] for row in rows], [row[:2] for row in images if is_valid_image(row[2])]
    )
    assert all(
        sum(probs) == pytest.approx(1) and np.argmax(probs) == digit
        for _, _, digit, probs in rows
    )

    (train, train_labels), (held_out, labels) = load_examples(
        data_dir, "train"
    ), load_examples(data_dir, split)
    centroids = np.array(
        [train[train_labels == digit].mean(axis=0) for digit in range(10)]
    )
    baseline = (
        np.linalg.norm(held_out[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).mean()
    assert (
        np.mean([label == digit for _, label, digit, _ in rows if label in range(10)])
        >= 0.75 * baseline
    )


@pytest.fixture(scope="module")
def images(spark, learnable):
    return read_table(spark, learnable, "digit_images")


@pytest.fixture(scope="module")
def image_folders(images, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("images"))
    export_images(images, output_dir)
    return output_dir


@pytest.fixture
def odd_images(odd_tables, tmp_path):
    """Return a data directory containing the edge-case images and the saved network weights."""
    shutil.copytree(
        f"{odd_tables}/digit_images.parquet", tmp_path / "digit_images.parquet"
    )
    shutil.copyfile(
        f"{get_sample_data_dir('sf0.001')}/digit_layers.parquet",
        tmp_path / "digit_layers.parquet",
    )
    return str(tmp_path)


def test_batch_and_restarted_stream_scoring_match_reference(
    spark, odd_images, tmp_path
):
    streams.digit_scoring_stream(spark, odd_images, f"{tmp_path}/live")
    write_table(tmp_path, "digit_images", [(1000, "test", None, [9] * 784)], "late")
    write_table(tmp_path, "digit_images", [(1001, "test", None, None)], "unusable")

    layers = load_saved_layers(odd_images)
    expected = []
    for image_id, pixels in collect_tuples(
        run_sql(odd_images, "SELECT image_id, pixels FROM digit_images")
    ):
        probs = (
            compute_activations(layers, np.array(pixels) / 255)[1].tolist()
            if is_valid_image(pixels)
            else None
        )
        expected.append((image_id, probs and probs.index(max(probs)), probs))
    assert_rows(digits.digit_batch_scoring(spark, odd_images), expected)
    stream_scores = streams.digit_scoring_stream(spark, odd_images, f"{tmp_path}/live")
    assert_rows(
        stream_scores,
        [(image_id, digit, max(probs)) for image_id, digit, probs in expected if probs],
    )


@pytest.mark.parametrize("rows_per_block", [2, 10_000])
def test_data_parallel_training_matches_single_worker(
    spark, odd_images, tmp_path, configure, rows_per_block
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_block)
    (pixels, labels), (val_pixels, val_labels) = load_examples(
        odd_images, "train"
    ), load_examples(odd_images, "validation")
    layers = load_saved_layers(odd_images)
    adam_m = [0] * 10
    adam_v = [0] * 10
    expected = []
    for step in range(11):
        inputs, probs = compute_activations(layers, pixels)
        accuracy = (
            compute_activations(layers, val_pixels)[1].argmax(axis=1) == val_labels
        ).mean()
        expected.append(
            (step, -np.log(probs[np.arange(len(labels)), labels]).mean(), accuracy)
        )
        final_layers = list(layers)
        delta = (probs - np.eye(10)[labels]) / len(labels)
        grads = []
        for activations, kernel in zip(inputs[::-1], layers[-2::-2]):
            grads = [activations.T @ delta, delta.sum(axis=0), *grads]
            delta = delta @ kernel.T * (activations > 0)
        for i, grad in enumerate(grads):
            adam_m[i], adam_v[i] = (
                0.9 * adam_m[i] + 0.1 * grad,
                0.999 * adam_v[i] + 0.001 * grad**2,
            )
            m_hat = adam_m[i] / (1 - 0.9 ** (step + 1))
            v_hat = adam_v[i] / (1 - 0.999 ** (step + 1))
            layers[i] = layers[i] - 0.001 * m_hat / (np.sqrt(v_hat) + 1e-7)

    assert_rows(
        digits.digit_data_parallel_training(spark, odd_images, f"{tmp_path}/models"),
        expected,
    )
    saved_model = DigitClassifier.load(
        spark, get_latest_version(spark, f"{tmp_path}/models")
    )
    assert np.allclose(
        saved_model.weights["layer1.kernel"], final_layers[0], rtol=0, atol=1e-9
    )


def test_small_network(spark, learnable, capsys):
    assert_classifies(learnable, digits.digit_small_network(spark, learnable), "test")
    assert re.search(
        r"Test Loss \d\.\d+, Test Accuracy \d\.\d+", capsys.readouterr().out
    )


def test_training_job_emits_parseable_logs(
    spark, learnable, images, image_folders, tmp_path, capsys
):
    input_dirs = f"{image_folders}/train", f"{image_folders}/validation"
    model_path = train_digit_classifier(spark, *input_dirs, str(tmp_path), log_every=3)
    model = DigitClassifier.load(spark, model_path)
    assert model.hidden_sizes == [256, 128, 64, 32]
    assert_classifies(
        learnable, model.classify(filter_by_split(images, "validation")), "validation"
    )

    job_logs = as_job_log(spark, capsys.readouterr().out)
    losses = [
        row.last_loss_ce
        for row in logs.compute_loss_curves(job_logs).orderBy("epoch").collect()
    ]
    assert (
        len(losses) == logs.extract_distinct_metrics(job_logs).count() == 5
        and losses[-1] < losses[0]
    )
    assert logs.compute_loss_curves(job_logs).filter("line_count < 3").isEmpty()


def test_step_losses_cover_each_image_once_and_match_across_clusters(
    spark, learnable, on_clusters, capsys
):
    serial, parallel = on_clusters(
        lambda: sorted(
            collect_tuples(digits.digit_step_losses(spark, learnable, log_every=1))
        )
    )
    assert_rows([row[:5] for row in serial], [row[:5] for row in parallel])
    full_batches, remainder = divmod(
        len(load_examples(learnable, "train")[1]), DEFAULT_SCHEDULE.batch_size
    )
    batch_sizes = [DEFAULT_SCHEDULE.batch_size] * full_batches + [remainder] * (
        remainder > 0
    )
    assert [row[:3] for row in serial] == [
        (epoch, *batch) for epoch in range(5) for batch in enumerate(batch_sizes)
    ]
    assert all(
        0 <= mse <= cross_entropy / 10 for _, _, _, mse, cross_entropy, _ in serial
    )
    assert np.mean([row[4] for row in serial if row[0] == 4]) < serial[0][4] / 2
    logged_losses = logs.extract_step_losses(
        as_job_log(spark, capsys.readouterr().out)
    ).drop("job_id", "line_no")
    assert_rows(logged_losses, [(*row[:2], *row[3:5]) for row in serial + parallel])


def test_release_is_idempotent(spark, learnable, images, image_folders, tmp_path):
    for _ in range(2):
        model = release_digit_classifier(
            spark, image_folders, str(tmp_path), "monday", "digits"
        )
    assert_classifies(
        learnable, model.classify(filter_by_split(images, "test")), "test"
    )
    assert [path.name for path in (tmp_path / "published/digits").iterdir()] == [
        "monday"
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/runs/monday"),
        [("monday", "digits", "Completed", None)],
    )


def test_failed_stage_aborts_release(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        release_digit_classifier(
            spark, f"{tmp_path}/missing", str(tmp_path), "monday", "digits"
        )
    assert [path.name for path in tmp_path.iterdir()] == ["runs"]
    assert spark.read.parquet(f"{tmp_path}/runs/monday").first().status == "Failed"


@pytest.mark.parametrize(
    "query", [digits.digit_tuning_job, digits.digit_bayesian_search]
)
def test_tuning_ranks_trials_and_saves_best_model(
    spark, learnable, images, tmp_path, query
):
    trials = query(spark, learnable, str(tmp_path)).orderBy("rank").collect()
    assert (
        [trial.rank for trial in trials]
        == sorted(trial.trial_no for trial in trials)
        == list(range(1, 16))
    )
    assert trials == sorted(trials, key=lambda trial: (-trial.accuracy, trial.trial_no))
    counts = tuple(
        len(load_examples(learnable, split)[1]) for split in ("train", "validation")
    )
    assert {(trial.train_count, trial.validation_count) for trial in trials} == {counts}

    predictions = DigitClassifier.load(spark, f"{tmp_path}/best_model").classify(
        filter_by_split(images, "validation")
    )
    assert predictions.filter("predicted = label").count() == trials[0].correct_count
    assert_classifies(learnable, predictions, "validation")
