"""Tests for training components: gradients, sharding and hyperparameter search."""

import numpy as np
import pytest

from recfeat.models import shards as shards_module
from recfeat.models.architectures import ARCHITECTURES, Fields
from recfeat.models.inputs import make_dummy_batch
from recfeat.models.layers import Layers
from recfeat.models.shards import Shards
from recfeat.models.tensors import cross_entropy
from recfeat.models.training import Schedule, init_weights
from recfeat.models.tuning import SearchSpace, suggest_points, random_points


@pytest.mark.parametrize("name", ARCHITECTURES)
def test_gradients_match_finite_differences(name):
    architecture = ARCHITECTURES[name]
    rng = np.random.default_rng(0)
    dummy_batch = make_dummy_batch(
        [*architecture.inputs, *architecture.training_inputs]
    )
    batch = {
        column: rng.integers(4, size=(9, *placeholder.shape[1:]))
        for column, placeholder in dummy_batch.items()
    }
    labels = rng.integers(2, size=9)

    def forward(layers, inputs):
        return architecture.forward(
            layers, Fields(layers, inputs, {"movie_id": 4, "user_id": 4, "cross": 4})
        )

    def compute_loss(weights):
        layers = Layers(weights)
        main_loss = cross_entropy(forward(layers, batch), labels)
        return (
            layers,
            main_loss,
            float(
                main_loss.value
                + sum(aux_loss.value for aux_loss in layers.extra_losses)
            ),
        )

    weights = {
        key: 0.2 * rng.normal(size=w.shape)
        for key, w in init_weights(forward, batch, 0).items()
    }
    layers, main_loss, _ = compute_loss(weights)
    gradients = list(layers.gradients(main_loss))
    assert {key for key, _, _ in gradients} == set(weights)
    for key, row_indices, gradient in gradients:
        perturbation = 1e-6 * rng.normal(size=weights[key].shape)
        loss_plus, loss_minus = (
            compute_loss(weights | {key: weights[key] + sign * perturbation})[2]
            for sign in (1, -1)
        )
        assert (gradient * perturbation[row_indices]).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4, abs=1e-13
        ), key


def test_shards_are_balanced_and_complete_with_many_duplicates(spark, monkeypatch):
    get_shard_count = Schedule(1, 1, 0.1, shard_rows=300).shard_count
    monkeypatch.setattr(shards_module, "FAN_IN", 3)
    examples_df = (
        spark.range(3000)
        .selectExpr("if(id % 3 = 0, 1, id) AS value")
        .selectExpr("value", "array(1, 2) AS pair")
    )

    def summarize(_, shard):
        size_histogram = np.bincount([len(shard["value"])], minlength=3001)
        return {
            "sizes": size_histogram,
            "total": shard["value"].sum(),
            "order": shard["value"] @ np.arange(size_histogram.argmax()),
        }

    sums, repartitioned_sums = (
        Shards.deal(df, get_shard_count).sum(summarize)
        for df in (examples_df, examples_df.repartition(5))
    )
    shard_sizes = np.repeat(np.arange(3001), sums["sizes"])
    assert shard_sizes.sum() == 3000 and len(shard_sizes) >= 10
    assert (
        np.abs(shard_sizes - shard_sizes.mean()).max() < 3 * shard_sizes.mean() ** 0.5
    )
    assert sums["total"] == 1000 + sum(value for value in range(3000) if value % 3)
    assert sums["order"] == repartitioned_sums["order"]


def test_search_space_covers_its_ranges_evenly():
    schedules = [
        SearchSpace().schedule(point, 0)
        for point in random_points(5000, np.random.default_rng(0))
    ]
    assert {schedule.epochs for schedule in schedules} == set(range(1, 6))
    assert {schedule.batch_size for schedule in schedules} == set(range(64, 257))
    learning_rates = np.array([schedule.learning_rate for schedule in schedules])
    assert 0.001 <= learning_rates.min() and learning_rates.max() <= 0.2
    assert np.median(learning_rates) == pytest.approx((0.001 * 0.2) ** 0.5, rel=0.1)


def test_guided_search_outperforms_random_search():
    def objective(points):
        return -((points - [0.7, 0.2, 0.5]) ** 2).sum(axis=1)

    best_guided_scores, best_random_scores = [], []
    for seed in range(20):
        rng = np.random.default_rng(seed)
        trial_points = random_points(5, rng)
        for _ in range(2):
            trial_points = np.vstack(
                [
                    trial_points,
                    suggest_points(trial_points, objective(trial_points), 5, rng),
                ]
            )
        assert len(np.unique(trial_points, axis=0)) == 15
        best_guided_scores.append(objective(trial_points).max())
        best_random_scores.append(objective(random_points(15, rng)).max())
    assert np.mean(best_guided_scores) > np.mean(best_random_scores) / 2


def test_schedule_rejects_zero_epochs():
    with pytest.raises(ValueError):
        Schedule(epochs=0, batch_size=8, learning_rate=0.1)
