"""Neural network layers and the Adam optimiser that updates their weights."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from types import EllipsisType

import numpy as np

from recfeat.arrow import Arrays
from recfeat.models.tensors import Operand, Tensor, affine, relu

# A weight's name, the indices of the rows used by a batch, and the gradient for those rows.
Gradient = tuple[str, np.ndarray | slice | EllipsisType, np.ndarray]
# A forward function that maps the layers and an input batch to one row of logits per example.
Network = Callable[["Layers", Arrays], Tensor]

EMBEDDING_INIT_STDDEV = 0.05


class Layers:
    """Layer operations for a single forward pass of a batch through named ``weights``.

    Passing ``rng`` enables training mode: dropout is applied and missing weights are initialised.
    """

    def __init__(self, weights: Arrays, rng: np.random.Generator | None = None) -> None:
        self.weights = weights
        self.random = rng
        self.extra_losses: list[Tensor] = []
        self._whole: dict[str, Tensor] = {}
        self._looked_up: dict[str, list[tuple[np.ndarray, Tensor]]] = defaultdict(list)

    def dense(
        self, name: str, inputs: Operand, units: int, deviation: float | None = None
    ) -> Tensor:
        """Apply a fully connected layer without activation, using Glorot normal initialisation by default."""
        input_dim = getattr(inputs, "value", inputs).shape[1]
        deviation = (
            math.sqrt(2 / (input_dim + units)) if deviation is None else deviation
        )
        kernel = self._tensor(f"{name}.kernel", (input_dim, units), deviation)
        return affine(inputs, kernel, self._tensor(f"{name}.bias", (units,), 0.0))

    def hidden(self, name: str, inputs: Operand, layer_sizes: Sequence[int]) -> Tensor:
        """Apply a stack of dense ReLU layers, numbered from 1."""
        for layer_number, units in enumerate(layer_sizes, 1):
            inputs = relu(self.dense(f"{name}{layer_number}", inputs, units))
        return inputs

    def embed(self, name: str, ids: np.ndarray, vocab_size: int, dim: int) -> Tensor:
        """Look up ``ids`` in an embedding matrix with ``vocab_size`` rows. Only the selected rows get a gradient."""
        embeddings = Tensor(
            self._weight(
                name, (vocab_size, dim), EMBEDDING_INIT_STDDEV if dim > 1 else 0.0
            )[ids]
        )
        self._looked_up[name].append((ids, embeddings))
        return embeddings

    def dropout(self, inputs: Tensor, rate: float) -> Tensor:
        """In training, zero each value with probability ``rate`` and scale the rest by ``1 / (1 - rate)``."""
        if self.random is None or not rate:
            return inputs
        keep_mask = self.random.random(inputs.value.shape, np.float32) >= rate
        return inputs * (keep_mask / np.float32(1 - rate))

    def gradients(self, loss: Tensor) -> Iterator[Gradient]:
        """Yield the gradient of ``loss`` plus the extra losses for every weight used in this pass."""
        grads = sum(self.extra_losses, loss).gradients()
        for name, tensor in self._whole.items():
            yield name, ..., grads[tensor]
        for name, lookups in self._looked_up.items():
            ids = np.concatenate([ids for ids, _ in lookups])
            order = ids.argsort(kind="stable")
            group_starts = np.flatnonzero(np.diff(ids[order], prepend=-1))
            sorted_grads = np.concatenate(
                [grads[embeddings] for _, embeddings in lookups]
            )[order]
            yield name, ids[order[group_starts]], np.add.reduceat(
                sorted_grads, group_starts
            )

    def _tensor(self, name: str, shape: tuple[int, ...], deviation: float) -> Tensor:
        return self._whole.setdefault(
            name, Tensor(self._weight(name, shape, deviation))
        )

    def _weight(
        self, name: str, shape: tuple[int, ...], deviation: float
    ) -> np.ndarray:
        if name not in self.weights:
            self.weights[name] = (
                self.random.standard_normal(shape, np.float32) * deviation
            )
        return self.weights[name]


class Adam:
    """The Adam optimiser (Kingma and Ba). Updates ``weights`` in place and skips rows without a gradient."""

    MEAN_DECAY, SQUARE_DECAY, EPSILON = 0.9, 0.999, 1e-7
    # A step makes many passes over each weight, so large arrays are processed in chunks that fit in the CPU cache.
    PIECE_WEIGHTS = 30_000

    def __init__(self, weights: Arrays) -> None:
        self.weights = weights
        self.steps = 0
        self._moments = {
            name: np.zeros((2, *weight.shape), weight.dtype)
            for name, weight in weights.items()
        }

    def step(self, gradients: Iterator[Gradient], learning_rate: float) -> None:
        """Apply one optimisation step to the weights."""
        self.steps += 1
        # The moments are stored as exponentially decayed sums; these factors convert them to bias-corrected means.
        mean_scale = (1 - self.MEAN_DECAY) / (1 - self.MEAN_DECAY**self.steps)
        rms_scale = math.sqrt(
            (1 - self.SQUARE_DECAY) / (1 - self.SQUARE_DECAY**self.steps)
        )
        for name, rows, grad in self._pieces(gradients):
            first_moment, second_moment = moments = self._moments[name][:, rows]
            first_moment *= self.MEAN_DECAY
            first_moment += grad
            second_moment *= self.SQUARE_DECAY
            second_moment += grad * grad
            self._moments[name][:, rows] = moments
            update = first_moment / (np.sqrt(second_moment) + self.EPSILON / rms_scale)
            update *= learning_rate * mean_scale / rms_scale
            self.weights[name][rows] -= update

    def _pieces(self, gradients: Iterator[Gradient]) -> Iterator[Gradient]:
        for name, rows, grad in gradients:
            if rows is ... and grad.size > self.PIECE_WEIGHTS:
                chunk_rows = math.ceil(len(grad) * self.PIECE_WEIGHTS / grad.size)
                for start in range(0, len(grad), chunk_rows):
                    yield name, slice(start, start + chunk_rows), grad[
                        start : start + chunk_rows
                    ]
            else:
                yield name, rows, grad
