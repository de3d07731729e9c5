"""Hyperparameter tuning with random search or Bayesian optimization."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from recfeat.models.training import Schedule

CANDIDATE_COUNT = 2_000
LENGTH_SCALE = 0.35
NOISE_VARIANCE = 0.01


@dataclass(frozen=True)
class SearchSpace:
    """Inclusive hyperparameter ranges. Each point in the unit cube maps to one schedule."""

    learning_rate: tuple[float, float] = (0.001, 0.2)
    epochs: tuple[int, int] = (1, 5)
    batch_size: tuple[int, int] = (64, 256)

    def schedule(self, point: Sequence[float], seed: int) -> Schedule:
        """Map a point to a schedule, using a log scale for the learning rate and linear scales for the integers."""
        rate, epochs, batch_size = map(float, point)
        min_rate, max_rate = self.learning_rate
        return Schedule(
            _scale_to_integer(epochs, *self.epochs),
            _scale_to_integer(batch_size, *self.batch_size),
            min_rate * (max_rate / min_rate) ** rate,
            seed,
        )


def random_points(num_points: int, rng: np.random.Generator) -> np.ndarray:
    """Sample points uniformly from the unit cube."""
    return rng.random((num_points, 3))


def suggest_points(
    trial_points: np.ndarray,
    objectives: Sequence[float],
    num_points: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return the points with the highest expected improvement under a Gaussian process fitted to ``trial_points``.

    Each selected point's predicted mean is treated as observed before selecting the next, keeping the batch diverse.
    """
    values = (objectives - np.mean(objectives)) / (np.std(objectives) or 1)
    candidates = random_points(CANDIDATE_COUNT, rng)
    for _ in range(num_points):
        cross_cov = _rbf_kernel(trial_points, candidates)
        weights = np.linalg.solve(
            _rbf_kernel(trial_points, trial_points)
            + NOISE_VARIANCE * np.eye(len(trial_points)),
            cross_cov,
        )
        means = values @ weights
        stds = np.sqrt(np.clip(1 - (weights * cross_cov).sum(axis=0), 1e-12, None))
        z = (means - values.max()) / stds
        cdf = (1 + np.vectorize(math.erf)(z / math.sqrt(2))) / 2
        best_index = np.argmax(
            stds * (z * cdf + np.exp(-(z**2) / 2) / math.sqrt(2 * math.pi))
        )
        trial_points = np.vstack([trial_points, candidates[best_index]])
        values = np.append(values, means[best_index])
        candidates = np.delete(candidates, best_index, axis=0)
    return trial_points[-num_points:]


def _scale_to_integer(fraction: float, low: int, high: int) -> int:
    return low + math.floor(fraction * (high - low + 1))


def _rbf_kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.exp(-((left[:, None] - right) ** 2).sum(axis=2) / (2 * LENGTH_SCALE**2))
