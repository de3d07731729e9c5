"""Per-prediction evaluation expressions. Metrics are the means of these expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Probabilities are clipped this far from 0 and 1 to keep logarithms finite.
EPSILON = 1e-7
DECISION_THRESHOLD = 0.5
SMALLEST_GRADIENT, LARGEST_GRADIENT = 1e-7, 1e3


def clip(probability: Column | str) -> Column:
    """Clip a probability to [``EPSILON``, 1 - ``EPSILON``]."""
    return F.greatest(F.least(probability, F.lit(1 - EPSILON)), F.lit(EPSILON))


def log_loss(score: str = "score", label: str = "label") -> Column:
    """Return the negative log-likelihood of a binary label given the predicted score."""
    probability = clip(score)
    return -F.log(F.when(F.col(label) == 1, probability).otherwise(1 - probability))


def is_correct(score: str = "score", label: str = "label") -> Column:
    """Return whether the thresholded score matches the label."""
    return (F.col(score) > DECISION_THRESHOLD) == (F.col(label) == 1)


def cross_entropy(probs: str = "probs", label: str = "label") -> Column:
    """Return the negative log-probability of the true class."""
    return -F.log(clip(F.expr(f"double(get({probs}, {label}))")))


def squared_error(
    num_classes: int, probs: str = "probs", label: str = "label"
) -> Column:
    """Return the mean squared error between the class probabilities and the one-hot label."""
    errors = [
        f"pow(double(get({probs}, {index})) - int({label} = {index}), 2)"
        for index in range(num_classes)
    ]
    return F.expr(" + ".join(errors)) / num_classes


def classify_gradient(column: str = "mean_gradient") -> Column:
    """Return ``exploding`` for a very large or NaN gradient, ``vanishing`` for one near 0, and null otherwise."""
    magnitude = F.col(column)
    return F.when(magnitude > LARGEST_GRADIENT, "exploding").when(
        magnitude < SMALLEST_GRADIENT, "vanishing"
    )
