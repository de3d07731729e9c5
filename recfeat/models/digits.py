"""Feed-forward digit classifiers: training, scoring, saving and loading."""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recfeat import reporting
from recfeat.arrow import Arrays, split_batches, to_list_array, to_numpy
from recfeat.functions.arrays import argmax
from recfeat.models import training
from recfeat.models.layers import Layers, Network
from recfeat.models.shards import Shards
from recfeat.models.storage import load_weights, save_weights
from recfeat.models.tensors import Tensor, log_softmax
from recfeat.models.training import Epoch, Quality, Schedule
from recfeat.operators.images import (
    NUM_CLASSES,
    MAX_PIXEL_VALUE,
    PIXEL_COUNT,
    has_digit_label,
    is_valid_image,
)
from recfeat.operators.splits import TRAIN, VALIDATION, filter_by_split
from recfeat.workspace import run_concurrently, repartition_small_scan

DEEP_LAYERS = (256, 128, 64, 32)
SMALL_LAYERS, SMALL_DROPOUT = (128,), 0.2
DEFAULT_SCHEDULE = Schedule(epochs=5, batch_size=64, learning_rate=0.01)
LOGGING_INTERVAL = 100
# Inference batch size, capped because the network keeps every layer's activations in memory.
SCORED_AT_ONCE = 256


@dataclass(frozen=True)
class DigitClassifier:
    """A multilayer perceptron with ReLU activations and a softmax over the ten digits."""

    weights: Arrays

    @classmethod
    def from_layers(cls, layers: DataFrame) -> "DigitClassifier":
        """Build a classifier from a table with one row per layer: ``layer_no``, ``weights`` and ``bias``."""
        weights = {}
        for layer_no, kernel, bias in zip(
            *layers.select("layer_no", "weights", "bias").toArrow().columns
        ):
            weights |= {
                f"layer{layer_no}.kernel": to_numpy(kernel.values),
                f"layer{layer_no}.bias": to_numpy(bias.values),
            }
        return cls(weights)

    @property
    def hidden_sizes(self) -> list[int]:
        """The number of units in each hidden layer."""
        return [
            len(self.weights[f"layer{layer_no}.bias"])
            for layer_no in range(1, len(self.weights) // 2)
        ]

    def classify(self, images: DataFrame, keep_unusable: bool = False) -> DataFrame:
        """Replace the grayscale ``pixels`` column with ``predicted`` and ``probs``, computed in double precision.

        Invalid images are dropped, or get null predictions if ``keep_unusable`` is set. Supports streaming input.
        """
        network = _network(self.hidden_sizes, np.float64(MAX_PIXEL_VALUE))
        weights = self.weights
        passthrough = images.drop("pixels")

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, SCORED_AT_ONCE):
                is_valid = to_numpy(batch["pixels"].is_valid())
                probs = np.zeros((batch.num_rows, NUM_CLASSES))
                if is_valid.any():
                    logits = network(
                        Layers(weights),
                        {"pixels": to_numpy(batch["pixels"].drop_null())},
                    )
                    probs[is_valid] = np.exp(log_softmax(logits.value))
                yield batch.drop_columns("pixels").append_column(
                    "probs", to_list_array(probs, is_null=~is_valid)
                )

        predictions = (
            images.withColumn("pixels", F.when(is_valid_image(), F.col("pixels")))
            .mapInArrow(
                predict,
                passthrough.withColumn(
                    "probs", F.lit(None).cast("array<double>")
                ).schema,
            )
            .select(*passthrough.columns, argmax("probs").alias("predicted"), "probs")
        )
        return (
            predictions if keep_unusable else predictions.filter(F.isnotnull("probs"))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, overwriting any existing model at ``path``."""
        save_weights(spark, path, self.weights, {"hidden_sizes": self.hidden_sizes})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DigitClassifier":
        """Load a saved model."""
        weights, _ = load_weights(spark, path)
        return cls(weights)


class DigitTrainer:
    """A trainer that shards the valid, labelled training and validation images once and reuses them across runs.

    Set ``normalized`` if the pixels are already scaled to [0, 1]. ``schedule`` determines the sharding for all runs.
    With ``whole_batches``, which requires ``image_id``, only the last batch of an epoch can be partial, rather than
    the last batch of every shard.
    """

    def __init__(
        self,
        train: DataFrame,
        validation: DataFrame | None = None,
        normalized: bool = False,
        schedule: Schedule = DEFAULT_SCHEDULE,
        whole_batches: bool = False,
    ) -> None:
        def shard_training_data() -> Shards:
            if whole_batches:
                images = _select_valid_examples(train, F.col("image_id"))
                return Shards.deal_batches(
                    images, schedule.shard_count, "image_id", schedule.batch_size
                )
            return Shards.deal(_select_valid_examples(train), schedule.shard_count)

        self.schedule = schedule
        self._white = np.float32(1 if normalized else MAX_PIXEL_VALUE)
        self._train, self._validation = run_concurrently(
            train.sparkSession,
            shard_training_data,
            lambda: validation and Shards.pack(_select_valid_examples(validation)),
        )
        self.example_count = self._train.example_count

    def fit(
        self, schedule: Schedule | None = None, **options: object
    ) -> DigitClassifier:
        """Train from scratch and return the final model. ``options`` are passed to ``epochs``."""
        (last_epoch,) = deque(self.epochs(schedule, **options), maxlen=1)
        return DigitClassifier(last_epoch.weights)

    def epochs(
        self,
        schedule: Schedule | None = None,
        hidden_sizes: Sequence[int] = DEEP_LAYERS,
        dropout: float = 0.0,
        log_every: int | None = LOGGING_INTERVAL,
    ) -> Iterator[Epoch]:
        """Train from scratch and yield each epoch.

        Before yielding, log the losses at ``log_every``-step intervals and the validation accuracy. Set ``log_every``
        to None to disable logging.
        """
        schedule = schedule or self.schedule
        network = _network(hidden_sizes, self._white, dropout)
        initial_weights = training.init_weights(
            network, {"pixels": np.zeros((1, PIXEL_COUNT))}, schedule.seed
        )
        for epoch in training.train(
            network, initial_weights, self._train, schedule, log_every
        ):
            if log_every:
                val_metrics = self._validation and self.validate(
                    DigitClassifier(epoch.weights)
                )
                _log_progress(epoch.number, epoch.steps, val_metrics)
            yield epoch

    def validate(self, model: DigitClassifier) -> Quality:
        """Evaluate a model on the validation set."""
        return training.evaluate(
            _network(model.hidden_sizes, self._white), model.weights, self._validation
        )


def continue_training(
    model: DigitClassifier, images: DataFrame, num_steps: int, learning_rate: float
) -> tuple[DigitClassifier, list[dict]]:
    """Run synchronous full-batch gradient descent on the training split. Results do not depend on the worker count.

    Returns the updated model and a history of zero-based step number, training loss and validation accuracy.
    """
    is_held_out = (F.col("split") == VALIDATION).alias("is_held_out")
    shards = Shards.pack(
        _select_valid_examples(
            repartition_small_scan(filter_by_split(images, TRAIN, VALIDATION)),
            is_held_out,
        )
    )
    updates = training.train_full_batch(
        _network(model.hidden_sizes, np.float64(MAX_PIXEL_VALUE)),
        model.weights,
        shards,
        learning_rate,
    )
    history = []
    for step, (weights, train_metrics, val_metrics) in enumerate(
        islice(updates, num_steps + 1)
    ):
        _log_progress(step, {step: train_metrics}, val_metrics)
        history.append(
            {
                "step": step,
                "train_loss": train_metrics.loss,
                "validation_accuracy": val_metrics.accuracy,
            }
        )
    return DigitClassifier(weights), history


def format_loss_line(epoch: int, step: int, metrics: Quality) -> str:
    """Format a step's losses as a line that the log queries can parse."""
    return f"epoch:{epoch}\t step:{step}\t loss_mse:{metrics.squared_error}\t loss_ce:{metrics.loss}\t"


def _select_valid_examples(images: DataFrame, *extra_columns: Column) -> DataFrame:
    return images.filter(is_valid_image() & has_digit_label()).select(
        "label", "pixels", *extra_columns
    )


def _network(
    hidden_sizes: Sequence[int], pixel_max: np.floating, dropout: float = 0.0
) -> Network:
    """Build a network that divides the pixels by ``pixel_max``, whose dtype also sets the compute precision."""

    def forward(layers: Layers, batch: Arrays) -> Tensor:
        hidden = layers.hidden(
            "layer",
            np.divide(batch["pixels"], pixel_max, dtype=pixel_max.dtype),
            hidden_sizes,
        )
        return layers.dense(
            f"layer{len(hidden_sizes) + 1}",
            layers.dropout(hidden, dropout),
            NUM_CLASSES,
        )

    return forward


def _log_progress(
    epoch: int, step_metrics: dict[int, Quality], val_metrics: Quality | None
) -> None:
    for step, metrics in step_metrics.items():
        reporting.log(format_loss_line(epoch, step, metrics))
    if val_metrics:
        reporting.log(f"accuracy={val_metrics.accuracy};")
