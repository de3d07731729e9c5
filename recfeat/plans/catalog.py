"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from recfeat.plans import (
    digits,
    encoding,
    evaluation,
    features,
    ingest,
    logs,
    rankers,
    recommendations,
    splits,
    streams,
    vectors,
)

MODULES = [
    ingest,
    features,
    splits,
    encoding,
    vectors,
    evaluation,
    logs,
    streams,
    rankers,
    recommendations,
    digits,
]


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
