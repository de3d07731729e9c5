"""Ranking models: training on labelled samples, scoring, saving and loading."""

from collections import deque
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recfeat import reporting
from recfeat.arrow import Arrays, batch_to_numpy
from recfeat.functions.encoding import CROSS_BUCKETS, MOVIE_IDS, USER_IDS
from recfeat.models import id_tables
from recfeat.models.architectures import ARCHITECTURES, Fields
from recfeat.models.inputs import SampleEncoder, make_dummy_batch
from recfeat.models.layers import Layers, Network
from recfeat.models.shards import Shards
from recfeat.models.storage import load_ids, load_weights, save_weights
from recfeat.models.tensors import sigmoid
from recfeat.models.training import Epoch, Schedule, gradient_sizes, init_weights, train
from recfeat.operators.ranking_quality import MODEL, compute_exact_metrics, has_label


@dataclass(frozen=True)
class Ranker:
    """A trained network that predicts the probability of a positive rating for a sample.

    If the model uses per-id embeddings, they are stored in the ``ids`` table rather than in ``weights``.
    """

    architecture: str
    encoder: SampleEncoder
    weights: Arrays
    ids: DataFrame | None = None

    def score(
        self, samples: DataFrame, keys_from: DataFrame | None = None
    ) -> DataFrame:
        """Add a ``score`` column. Only the encoded inputs leave the JVM, in Arrow batches.

        If ``samples`` is expensive to compute, pass a cheaper DataFrame with the same ids as ``keys_from``.
        """
        network = _network(self.architecture, self.encoder)
        weights = self.weights
        own_ids = self.encoder.own_ids

        @F.arrow_udf("double")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights_f64 = {
                name: weight.astype(np.float64) for name, weight in weights.items()
            }
            for batch in map(pa.RecordBatch.from_struct_array, batches):
                batch_weights, examples = (
                    id_tables.unpack_id_vectors(weights_f64, batch)
                    if own_ids
                    else (weights_f64, batch_to_numpy(batch))
                )
                yield pa.array(
                    sigmoid(network(Layers(batch_weights), examples)).value.ravel()
                )

        names = ARCHITECTURES[self.architecture].inputs
        df = (
            id_tables.with_id_vectors(samples, self.ids, names, keys_from)
            if own_ids
            else samples
        )
        vector_cols = df.columns[len(samples.columns) :]
        return df.withColumn(
            "score", predict(F.struct(*self.encoder.columns(names), *vector_cols))
        ).drop(*vector_cols)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, overwriting any existing model at ``path``."""
        settings = {"architecture": self.architecture, "encoder": asdict(self.encoder)}
        save_weights(spark, path, self.weights, settings, self.ids)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Ranker":
        """Load a saved model."""
        weights, settings = load_weights(spark, path)
        encoder = SampleEncoder(**settings["encoder"])
        return cls(
            settings["architecture"],
            encoder,
            weights,
            load_ids(spark, path) if encoder.own_ids else None,
        )


class RankerTrainer:
    """Trains rankers on the labelled rows of ``samples``, which are encoded and sharded once and reused across runs.

    With ``size_ids``, every movie and user gets its own embedding, regardless of the cardinality or range of the ids.
    ``schedule`` defaults to the architecture's schedule and determines the sharding for all runs.
    """

    def __init__(
        self,
        samples: DataFrame,
        architecture: str,
        size_ids: bool = False,
        schedule: Schedule | None = None,
    ) -> None:
        labelled_df = samples.filter(has_label())
        self.architecture = architecture
        self._design = ARCHITECTURES[architecture]
        self.schedule = schedule or self._design.schedule
        self.encoder = SampleEncoder.fit(labelled_df, size_ids, self._design.is_linear)
        self._network = _network(architecture, self.encoder)
        input_cols = self.encoder.columns(
            [*self._design.inputs, *self._design.training_inputs]
        )
        self._shards = Shards.deal(
            labelled_df.select("label", *input_cols), self.schedule.shard_count
        )
        self.example_count = self._shards.example_count

    def fit(self, schedule: Schedule | None = None) -> Ranker:
        """Train from scratch and return the final model."""
        ((_, model),) = deque(self.epochs(schedule), maxlen=1)
        return model

    def epochs(
        self, schedule: Schedule | None = None
    ) -> Iterator[tuple[Epoch, Ranker]]:
        """Train from scratch, logging each epoch's metrics and yielding the epoch with the current model."""
        schedule = schedule or self.schedule
        weights = init_weights(
            self._network, make_dummy_batch(self._design.inputs), schedule.seed
        )
        id_table = (
            id_tables.IdEmbeddingTable(self._shards, weights, schedule.seed)
            if self.encoder.own_ids
            else None
        )
        for epoch in train(
            self._network,
            weights,
            self._shards,
            schedule,
            run=id_table and id_table.run,
        ):
            reporting.log(format_epoch_line(epoch, schedule))
            yield epoch, Ranker(
                self.architecture,
                self.encoder,
                epoch.weights,
                id_table and id_table.ids,
            )

    def gradient_sizes(self, weights: Arrays, batch_size: int) -> dict[str, float]:
        """Return each weight array's mean mini-batch gradient magnitude over all examples (fixed id ranges only)."""
        return gradient_sizes(self._network, weights, self._shards, batch_size)


def format_epoch_line(epoch: Epoch, schedule: Schedule) -> str:
    """Format an epoch's training metrics as the line parsed by the log queries."""
    metrics = zip(
        ("loss", "accuracy", "auc", "auc_1"),
        (epoch.quality.loss, epoch.quality.accuracy, *epoch.areas),
    )
    formatted_metrics = [
        f"{name}: {np.nan if value is None else value:.4f}" for name, value in metrics
    ]
    return " - ".join(
        [f"Epoch {epoch.number + 1}/{schedule.epochs}", *formatted_metrics]
    )


@dataclass(frozen=True)
class HeldOutMetrics:
    """Evaluation metrics for the labelled samples. Undefined metrics are None."""

    score_count: int = 0
    positive_count: int = 0
    correct_count: int = 0
    accuracy: float | None = None
    log_loss: float | None = None
    roc_auc: float | None = None
    pr_auc: float | None = None


def report_test_metrics(scored_df: DataFrame) -> HeldOutMetrics:
    """Evaluate one model's ``score`` against ``label``, log a result line and return the metrics."""
    labelled_df = scored_df.filter(has_label()).withColumn(MODEL, F.lit(""))
    metrics = HeldOutMetrics(
        *compute_exact_metrics(labelled_df).select(*asdict(HeldOutMetrics())).first()
        or ()
    )
    reporting.log(
        f"Test Loss {metrics.log_loss}, Test Accuracy {metrics.accuracy}, "
        f"Test ROC AUC {metrics.roc_auc}, Test PR AUC {metrics.pr_auc}"
    )
    return metrics


def _network(architecture: str, encoder: SampleEncoder) -> Network:
    forward = ARCHITECTURES[architecture].forward
    # With an id embedding table, the shared weights hold only the row for missing or unknown ids.
    movie_vocab_size, user_vocab_size = (
        (1, 1) if encoder.own_ids else (MOVIE_IDS.size, USER_IDS.size)
    )
    vocab_sizes = {
        "movie_id": movie_vocab_size,
        "user_id": user_vocab_size,
        "cross": CROSS_BUCKETS,
    }
    return lambda layers, batch: forward(layers, Fields(layers, batch, vocab_sizes))
