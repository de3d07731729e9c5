"""Reverse-mode automatic differentiation on NumPy arrays, used to compute mini-batch gradients within a task."""

from collections.abc import Callable
from itertools import accumulate, pairwise

import numpy as np


class Tensor:
    """A computation graph node that holds an array and a backward function for each of its input tensors."""

    # Make NumPy defer ``array * tensor`` to the reflected operators below.
    __array_ufunc__ = None

    def __init__(self, value: np.ndarray, *sources: tuple["Operand", Callable]) -> None:
        self.value = value
        self.sources = [
            (source, grad_fn)
            for source, grad_fn in sources
            if isinstance(source, Tensor)
        ]

    def __add__(self, other: "Operand") -> "Tensor":
        return Tensor(
            self.value + _value(other),
            (self, lambda grad: grad),
            (other, lambda grad: grad),
        )

    def __sub__(self, other: "Operand") -> "Tensor":
        return Tensor(
            self.value - _value(other), (self, lambda grad: grad), (other, np.negative)
        )

    def __mul__(self, other: "Operand") -> "Tensor":
        left, right = self.value, _value(other)
        return Tensor(
            left * right,
            (self, lambda grad: grad * right),
            (other, lambda grad: grad * left),
        )

    __radd__, __rmul__ = __add__, __mul__

    def gradients(self) -> dict["Tensor", np.ndarray]:
        """Backpropagate to compute the gradient of this scalar with respect to every tensor it depends on."""
        visited: dict[Tensor, None] = {}
        self._visit(visited)
        grads = {self: np.ones_like(self.value)}
        for tensor in reversed(visited):
            for source, grad_fn in tensor.sources:
                grad = grad_fn(grads[tensor])
                if grad.shape != source.value.shape:
                    grad = grad.sum(axis=1, keepdims=True)
                grads[source] = grads[source] + grad if source in grads else grad
        return grads

    def _visit(self, visited: dict["Tensor", None]) -> None:
        if self not in visited:
            for source, _ in self.sources:
                source._visit(visited)
            visited[self] = None


# Operands have one row per example. A single column is broadcast to the width of the other operand.
Operand = Tensor | np.ndarray | float


def affine(inputs: Operand, kernel: Tensor, bias: Tensor) -> Tensor:
    """Compute ``inputs @ kernel + bias``."""
    input_values = _value(inputs)
    return Tensor(
        input_values @ kernel.value + bias.value,
        (inputs, lambda grad: grad @ kernel.value.T),
        (kernel, lambda grad: input_values.T @ grad),
        (bias, lambda grad: grad.sum(axis=0)),
    )


def concat(*operands: Operand) -> Tensor:
    """Concatenate the operands column-wise."""
    values = [_value(operand) for operand in operands]
    spans = pairwise(accumulate((value.shape[1] for value in values), initial=0))
    grad_fns = [
        lambda grad, start=start, end=end: grad[:, start:end] for start, end in spans
    ]
    return Tensor(np.concatenate(values, axis=1), *zip(operands, grad_fns))


def dot(left: Tensor, right: Operand) -> Tensor:
    """Return the row-wise dot product as a single column."""
    product = left * right
    width = product.value.shape[1]
    return Tensor(
        product.value.sum(axis=1, keepdims=True),
        (product, lambda grad: grad.repeat(width, axis=1)),
    )


def relu(inputs: Tensor) -> Tensor:
    """Apply the ReLU activation, replacing negative values with 0."""
    return Tensor(
        np.maximum(inputs.value, 0), (inputs, lambda grad: grad * (inputs.value > 0))
    )


def tanh(inputs: Tensor) -> Tensor:
    """Apply the tanh activation, mapping values to (-1, 1)."""
    value = np.tanh(inputs.value)
    return Tensor(value, (inputs, lambda grad: grad * (1 - value * value)))


def sigmoid(inputs: Tensor) -> Tensor:
    """Apply the sigmoid activation, mapping values to (0, 1)."""
    value = (1 + np.tanh(inputs.value / 2)) / 2
    return Tensor(value, (inputs, lambda grad: grad * value * (1 - value)))


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Return the class log probabilities. A single logit is treated as the log-odds of class 1 versus class 0."""
    if logits.shape[1] == 1:
        logits = np.concatenate([np.zeros_like(logits), logits], axis=1)
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def cross_entropy(logits: Tensor, labels: np.ndarray) -> Tensor:
    """Return the mean negative log-likelihood of the labels."""
    log_probs = log_softmax(logits.value)
    one_hot = np.arange(log_probs.shape[1]) == labels[:, None]
    errors = (np.exp(log_probs) - one_hot)[:, -logits.value.shape[1] :]
    return Tensor(
        -log_probs[one_hot].mean(), (logits, lambda grad: errors * (grad / len(labels)))
    )


def _value(operand: Operand) -> np.ndarray | float:
    return operand.value if isinstance(operand, Tensor) else operand
