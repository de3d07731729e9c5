"""K-means on a bounded sample, used to partition vectors into clusters."""

from collections.abc import Iterator

import numpy as np

# Maximum number of entries in a distance matrix.
MAX_MATRIX_ENTRIES = 1 << 21
ITERATIONS = 8


def row_chunks(num_rows: int, num_cols: int) -> Iterator[slice]:
    """Yield row slices sized to keep a matrix with ``num_cols`` columns within ``MAX_MATRIX_ENTRIES``."""
    chunk_size = max(1, MAX_MATRIX_ENTRIES // max(num_cols, 1))
    return (
        slice(start, min(start + chunk_size, num_rows))
        for start in range(0, num_rows, chunk_size)
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per point and one column per centroid."""
    sq_distances = points @ (-2 * centroids.T)
    sq_distances += (points**2).sum(axis=1)[:, None]
    sq_distances += (centroids**2).sum(axis=1)
    return np.maximum(sq_distances, 0, out=sq_distances)


def nearest_centres(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    half_sq_norms = (centroids**2).sum(1) / 2
    chunks = row_chunks(len(points), len(centroids))
    return np.concatenate(
        [(points[chunk] @ centroids.T - half_sq_norms).argmax(1) for chunk in chunks]
    )


def kmeans(points: np.ndarray, initial_centroids: np.ndarray) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm, dropping empty clusters."""
    centroids = initial_centroids
    for _ in range(ITERATIONS):
        assignments = nearest_centres(points, centroids)
        sizes = np.bincount(assignments)
        sums = np.column_stack(
            [np.bincount(assignments, values) for values in points.T]
        )
        centroids = (sums[sizes > 0] / sizes[sizes > 0, None]).astype(points.dtype)
    return centroids
