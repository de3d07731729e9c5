"""Data-parallel training of classifiers over ``Shards``.

Each pass is one Spark job: the weights are sent to the tasks, which return an aggregate the same size as
the weights. Tasks are stateless between passes, so any of them can be retried on any executor.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from recfeat.arrow import Arrays
from recfeat.functions.draws import DEFAULT_SEED
from recfeat.functions.metrics import EPSILON
from recfeat.models.layers import Adam, Layers, Network
from recfeat.models.shards import Shards, total
from recfeat.models.tensors import cross_entropy, log_softmax

TALLY = "tally"
HELD_OUT_TALLY = "held-out tally"
HISTOGRAM = "histogram"
STEP = "step "
WARM_UP_EPOCHS = 0.25
# Score histogram bins are evenly spaced in arcsinh(logit).
SCORE_BINS, BINS_PER_UNIT = 8192, 1024

# Maps (shard ID, examples, initial weights) to weight deltas and metric sums, which are summed across shards.
LocalSteps = Callable[[int, Arrays, Arrays], Arrays]


@dataclass(frozen=True)
class Schedule:
    """Training hyperparameters and sharding settings. Together with the data, they fully determine the model.

    Examples are partitioned into ``min_shards`` shards, or more if needed to limit each to about ``shard_rows``
    rows. Each shard trains on its own mini-batches, and the models are averaged ``merges_per_epoch`` times per epoch.
    """

    epochs: int
    batch_size: int
    learning_rate: float
    seed: int = DEFAULT_SEED
    shard_rows: int = 16_000
    min_shards: int = 4
    merges_per_epoch: int = 1

    def __post_init__(self) -> None:
        if min(value for name, value in vars(self).items() if name != "seed") <= 0:
            raise ValueError(f"all settings but the seed must be positive: {self}")

    def shard_count(self, num_rows: int) -> int:
        """Return the number of shards for ``num_rows`` examples."""
        return max(self.min_shards, math.ceil(num_rows / self.shard_rows))

    def rate_after(self, epochs: float) -> float:
        """Return the learning rate: linear warm-up keeps the shards aligned early on, then it decays linearly to 0."""
        return (
            self.learning_rate
            * min(1, epochs / WARM_UP_EPOCHS)
            * (1 - epochs / self.epochs)
        )


@dataclass(frozen=True)
class Quality:
    """Evaluation metrics for a set of examples. The means are None if the set is empty."""

    rows: int = 0
    correct: int = 0
    accuracy: float | None = None
    loss: float | None = None
    squared_error: float | None = None

    @classmethod
    def of(cls, sums: Arrays, key: str = TALLY) -> "Quality":
        """Compute the metrics from the sums stored under ``key``."""
        if key not in sums or not sums[key].any():
            return cls()
        num_rows, *totals = sums[key].tolist()
        return cls(
            int(num_rows),
            int(totals[0]),
            *[metric_sum / num_rows for metric_sum in totals],
        )


@dataclass(frozen=True)
class Epoch:
    """An epoch's zero-based ``number``, final ``weights``, and metric sums measured before each batch's update."""

    number: int
    weights: Arrays
    tallies: Arrays

    @property
    def quality(self) -> Quality:
        """Training metrics over all examples."""
        return Quality.of(self.tallies)

    @property
    def steps(self) -> dict[int, Quality]:
        """Metrics for each logged step, in order. Step numbers are assigned round-robin across shards."""
        logged_steps = sorted(
            int(name.removeprefix(STEP))
            for name in self.tallies
            if name.startswith(STEP)
        )
        return {
            step: Quality.of(self.tallies, f"{STEP}{step}") for step in logged_steps
        }

    @property
    def areas(self) -> tuple[float | None, float | None]:
        """ROC AUC and average precision for a binary classifier. Each is None if undefined."""
        negatives, positives = self.tallies.get(HISTOGRAM, np.zeros((2, 1)))[:, ::-1]
        if not positives.any():
            return None, None
        true_positives = positives.cumsum()
        pos_frac = positives / positives.sum()
        roc_auc = (
            float(negatives @ (pos_frac.cumsum() - pos_frac / 2) / negatives.sum())
            if negatives.any()
            else None
        )
        return roc_auc, float(
            pos_frac @ (true_positives / (true_positives + negatives.cumsum()).clip(1))
        )


def init_weights(network: Network, dummy_batch: Arrays, seed: int) -> Arrays:
    """Randomly initialize the weights by running a forward pass on a dummy batch with the expected shapes."""
    layers = Layers({}, np.random.default_rng(seed))
    network(layers, dummy_batch)
    return layers.weights


def train(
    network: Network,
    weights: Arrays,
    shards: Shards,
    schedule: Schedule,
    log_every: int | None = None,
    run: Callable[[LocalSteps, Arrays], Arrays] | None = None,
) -> Iterator[Epoch]:
    """Train the network and yield each completed epoch, with metrics recorded every ``log_every`` steps.

    Every shard runs mini-batch Adam from the same weights, and the deltas are averaged (Zinkevich et al.,
    2010). Each weight row is averaged only over the shards that updated it, so the embedding of a rare ID
    is not diluted by shards that never saw it. ``run`` overrides the default sum across shards for models
    that store additional weights in tables.
    """

    def default_run(train_fn: LocalSteps, initial_weights: Arrays) -> Arrays:
        return shards.sum(
            lambda shard_id, examples: train_fn(shard_id, examples, initial_weights)
        )

    for epoch in range(schedule.epochs):
        metric_sums: Arrays = {}
        for merge_round in range(schedule.merges_per_epoch):
            shard_trainer = _make_shard_trainer(
                network, schedule, epoch, merge_round, shards.count, log_every
            )
            if sums := (run or default_run)(shard_trainer, weights):
                deltas = {
                    name: sums.pop(name) / sums.pop(update_count_key(name)).clip(1)
                    for name in weights
                }
                weights = {
                    name: (weight + deltas[name]).astype(weight.dtype)
                    for name, weight in weights.items()
                }
            metric_sums = total([metric_sums, sums])
        yield Epoch(epoch, weights, metric_sums)


def update_count_key(name: str) -> str:
    """Return the key of the sum that counts how many shards updated each row of a weight array."""
    return f"{name} movers"


def train_full_batch(
    network: Network, weights: Arrays, shards: Shards, learning_rate: float
) -> Iterator[tuple[Arrays, Quality, Quality]]:
    """Run full-batch Adam on all examples not marked ``is_held_out``.

    Yield the weights after 0, 1, 2, ... steps, along with their training and held-out metrics.
    This sums gradients instead of averaging models, so partitioning does not affect the result.
    """
    optimizer = Adam(
        {name: weight.astype(np.float64) for name, weight in weights.items()}
    )
    while True:
        weights = {name: weight.copy() for name, weight in optimizer.weights.items()}
        sums = shards.sum(_make_gradient_fn(network, weights))
        train_metrics = Quality.of(sums)
        yield weights, train_metrics, Quality.of(sums, HELD_OUT_TALLY)
        if train_metrics.rows:
            optimizer.step(
                ((name, ..., sums[name] / train_metrics.rows) for name in weights),
                learning_rate,
            )


def evaluate(network: Network, weights: Arrays, shards: Shards) -> Quality:
    """Evaluate the network on all examples."""
    sums = shards.sum(
        lambda _, batch: {
            TALLY: _compute_metric_sums(
                network(Layers(weights), batch).value, batch["label"]
            )
        }
    )
    return Quality.of(sums)


def gradient_sizes(
    network: Network, weights: Arrays, shards: Shards, batch_size: int
) -> dict[str, float]:
    """Return each weight array's mean absolute gradient over all mini-batches, counting only the rows they use."""

    def sum_abs_gradients(_: int, examples: Arrays) -> Arrays:
        sums = {name: np.zeros(2) for name in weights}
        for indices in _minibatch_indices(
            examples, batch_size, np.random.default_rng(DEFAULT_SEED)
        ):
            layers = Layers(weights)
            batch = _take(examples, indices)
            for name, _, grad in layers.gradients(
                cross_entropy(network(layers, batch), batch["label"])
            ):
                sums[name] += np.abs(grad).sum(), grad.size
        return sums

    return {
        name: float(abs_sum / count)
        for name, (abs_sum, count) in shards.sum(sum_abs_gradients).items()
    }


def _make_shard_trainer(
    network: Network,
    schedule: Schedule,
    epoch: int,
    merge_round: int,
    num_shards: int,
    log_every: int | None,
) -> LocalSteps:
    def train_shard(shard_id: int, examples: Arrays, initial_weights: Arrays) -> Arrays:
        batches = _minibatch_indices(
            examples,
            schedule.batch_size,
            np.random.default_rng([schedule.seed, epoch, shard_id]),
        )
        rng = np.random.default_rng([schedule.seed, epoch, shard_id, merge_round + 1])
        optimizer = Adam(
            {name: weight.copy() for name, weight in initial_weights.items()}
        )
        sums, batch_outputs = {}, []
        for step in np.array_split(np.arange(len(batches)), schedule.merges_per_epoch)[
            merge_round
        ].tolist():
            layers = Layers(optimizer.weights, rng)
            batch = _take(examples, batches[step])
            logits = network(layers, batch)
            learning_rate = schedule.rate_after(epoch + (step + 0.5) / len(batches))
            optimizer.step(
                layers.gradients(cross_entropy(logits, batch["label"])), learning_rate
            )
            batch_outputs.append((logits.value, batch["label"]))
            if (
                log_every
                and (step_number := step * num_shards + shard_id) % log_every == 0
            ):
                sums[f"{STEP}{step_number}"] = _compute_metric_sums(
                    *batch_outputs[-1], clipped=True
                )
        if batch_outputs:
            all_logits, labels = map(np.concatenate, zip(*batch_outputs))
            sums |= {
                TALLY: _compute_metric_sums(all_logits, labels, clipped=True)
            } | _score_histogram(all_logits, labels)
        for name, weight in optimizer.weights.items():
            # Sum deltas in float64 so they round to the same float32 values regardless of reduction order.
            sums[name] = delta = weight.astype(np.float64) - initial_weights[name]
            sums[update_count_key(name)] = delta.any(axis=-1, keepdims=True).astype(
                weight.dtype
            )
        return sums

    return train_shard


def _make_gradient_fn(network: Network, weights: Arrays) -> Callable[[Arrays], Arrays]:
    def compute_gradients(_: int, batch: Arrays) -> Arrays:
        train_batch, held_out = (
            _take(batch, batch["is_held_out"] == is_held_out)
            for is_held_out in (False, True)
        )
        sums = {
            HELD_OUT_TALLY: _compute_metric_sums(
                network(Layers(weights), held_out).value, held_out["label"]
            )
        }
        if len(labels := train_batch["label"]):
            layers = Layers(weights)
            logits = network(layers, train_batch)
            sums |= {
                name: grad
                for name, _, grad in layers.gradients(
                    cross_entropy(logits, labels) * len(labels)
                )
            }
            sums[TALLY] = _compute_metric_sums(logits.value, labels)
        return sums

    return compute_gradients


def _minibatch_indices(
    examples: Arrays, batch_size: int, rng: np.random.Generator
) -> list[np.ndarray]:
    indices = rng.permutation(len(examples["label"]))
    return np.split(indices, range(batch_size, len(indices), batch_size))


def _take(examples: Arrays, rows: np.ndarray) -> Arrays:
    return {name: column[rows] for name, column in examples.items()}


def _compute_metric_sums(
    logits: np.ndarray, labels: np.ndarray, clipped: bool = False
) -> np.ndarray:
    log_probs = log_softmax(logits.astype(np.float64))
    label_mask = np.arange(log_probs.shape[1]) == labels[:, None]
    losses = (
        -log_probs[label_mask].clip(*np.log([EPSILON, 1 - EPSILON]))
        if clipped
        else -log_probs[label_mask]
    )
    squared_errors = ((np.exp(log_probs) - label_mask) ** 2).mean(axis=1)
    num_correct = np.count_nonzero(log_probs.argmax(axis=1) == labels)
    return np.array(
        [len(labels), num_correct, losses.sum(), squared_errors.sum()], np.float64
    )


def _score_histogram(logits: np.ndarray, labels: np.ndarray) -> Arrays:
    """Build a score histogram per label for a single-logit classifier."""
    if logits.shape[1] > 1:
        return {}
    bins = (
        np.nan_to_num(np.arcsinh(logits[:, 0])) * BINS_PER_UNIT + SCORE_BINS / 2
    ).clip(0, SCORE_BINS - 1)
    counts = np.bincount(
        labels * SCORE_BINS + bins.astype(int), minlength=2 * SCORE_BINS
    )
    return {HISTOGRAM: counts.reshape(2, -1).astype(np.float64)}
