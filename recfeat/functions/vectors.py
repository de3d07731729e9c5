"""Double-precision arithmetic on short vectors.

A vector is the name of an array column, or a sequence of numbers. Expressions are unrolled element by element so
that Spark can compile them; higher-order function lambdas are interpreted, which is several times slower.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Vector = str | Sequence[float]

EMBEDDING_SIZE = 10


def is_finite_vector(column: str, size: int = EMBEDDING_SIZE) -> Column:
    """Return whether an array holds exactly ``size`` finite numbers; never null."""
    # Spark orders NaN above all numbers, and array_contains returns null if there is no match and any element is null.
    bounded = f"array_min({column}) > float('-Infinity') AND array_max({column}) < float('Infinity')"
    complete = f"size({column}) = {size} AND NOT array_contains({column}, float('NaN'))"
    return F.expr(f"coalesce({complete} AND {bounded}, false)")


def zeros_if_null(column: str) -> Column:
    """Replace a null vector with the zero vector."""
    return F.expr(f"coalesce({column}, array_repeat(0F, {EMBEDDING_SIZE}))")


def subtract(left: Vector, right: Vector) -> Column:
    """Return the element-wise difference."""
    return _to_array_column(_elementwise_exprs(left, "-", right))


def multiply(left: Vector, right: Vector) -> Column:
    """Return the element-wise product."""
    return _to_array_column(_elementwise_exprs(left, "*", right))


def divide(vector: Vector, divisor: str, size: int = EMBEDDING_SIZE) -> Column:
    """Divide the vector by a scalar column."""
    return _to_array_column(
        f"{element} / {divisor}" for element in _element_exprs(vector, size)
    )


def dot(left: Vector, right: Vector) -> Column:
    """Return the dot product."""
    return F.expr(_sum_expr(_elementwise_exprs(left, "*", right)))


def norm(vector: Vector, size: int = EMBEDDING_SIZE) -> Column:
    """Return the Euclidean (L2) norm."""
    return F.sqrt(
        F.expr(
            _sum_expr(
                f"{element} * {element}" for element in _element_exprs(vector, size)
            )
        )
    )


def distance(left: Vector, right: Vector) -> Column:
    """Return the Euclidean distance."""
    return F.sqrt(
        F.expr(
            _sum_expr(
                f"pow({diff}, 2)" for diff in _elementwise_exprs(left, "-", right)
            )
        )
    )


def sum_pool(vectors: Sequence[Vector], weights: Sequence[str] | None = None) -> Column:
    """Sum the vectors element-wise, optionally weighting each by its column in ``weights``."""
    dimensions = zip(*map(_element_exprs, vectors))
    return _to_array_column(
        _sum_expr(map("{} * {}".format, terms, weights) if weights else terms)
        for terms in dimensions
    )


def pairwise_interaction(vectors: Sequence[Vector]) -> Column:
    """Return the element-wise square of the vectors' sum minus the sum of their squares.

    This equals the sum of products over all ordered pairs: the second-order term of a factorisation machine.
    """
    dimensions = zip(*map(_element_exprs, vectors))
    return _to_array_column(
        f"pow({_sum_expr(terms)}, 2) - {_sum_expr(f'pow({term}, 2)' for term in terms)}"
        for terms in dimensions
    )


def aggregate_elements(
    function: str, column: str, size: int = EMBEDDING_SIZE
) -> Column:
    """Apply a SQL aggregate element-wise to a group's vectors, allowing partial aggregation before the shuffle."""
    return _to_array_column(
        f"{function}({element})" for element in _element_exprs(column, size)
    )


def _element_exprs(vector: Vector, size: int = EMBEDDING_SIZE) -> list[str]:
    if isinstance(vector, str):
        return [f"double(get({vector}, {index}))" for index in range(size)]
    return [f"({float(value)!r}D)" for value in vector]


def _elementwise_exprs(left: Vector, operator: str, right: Vector) -> list[str]:
    return [
        f"({a} {operator} {b})"
        for a, b in zip(_element_exprs(left), _element_exprs(right), strict=True)
    ]


def _sum_expr(terms: Iterable[str]) -> str:
    return f"({' + '.join(terms)})"


def _to_array_column(elements: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(elements)})")
