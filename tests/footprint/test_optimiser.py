"""Tests for the memory footprint of an optimiser step."""

import tracemalloc

import numpy as np

from recfeat.models.layers import Adam


def test_adam_step_allocates_less_than_weight_size():
    gradient = np.random.default_rng(0).normal(size=(1000, 256)).astype(np.float32)
    dense_adam, sparse_adam = (
        Adam({"kernel": np.ones_like(gradient)}) for _ in range(2)
    )
    sparse_adam.step([("kernel", np.arange(len(gradient)), gradient)], 0.01)
    tracemalloc.start()
    dense_adam.step([("kernel", ..., gradient)], 0.01)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < gradient.nbytes
    assert np.array_equal(dense_adam.weights["kernel"], sparse_adam.weights["kernel"])
