"""Registry of the predefined queries, used by the CLI to look them up by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from loanlens.plans import (
    chains,
    evaluation,
    export,
    features,
    monitoring,
    profiles,
    scoring,
    streams,
    training,
)

QUERY_MODULES = (
    export,
    profiles,
    features,
    training,
    chains,
    evaluation,
    scoring,
    monitoring,
    streams,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
