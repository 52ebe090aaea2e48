"""Registry of named queries from all packages, for the CLI and other callers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stockwright.demand import queries as demand
from stockwright.incremental import queries as incremental
from stockwright.models import queries as models
from stockwright.operators import queries as operators
from stockwright.plans import queries as plans
from stockwright.plans import traces
from stockwright.purchasing import queries as purchasing
from stockwright.quality import queries as quality
from stockwright.sources import queries as sources
from stockwright.sourcing import queries as sourcing
from stockwright.streaming import queries as streaming
from stockwright.supply import queries as supply

_MODULES = (
    sources,
    operators,
    plans,
    traces,
    purchasing,
    supply,
    demand,
    quality,
    sourcing,
    models,
    incremental,
    streaming,
)


def get_query_registry() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Each maps a session and a table directory to a DataFrame."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
