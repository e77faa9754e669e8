"""Registry of built-in queries: the public functions of each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from houselights.analytics import queries as analytics_queries
from houselights.graphs import queries as graph_queries
from houselights.models import queries as model_queries
from houselights.operators import queries as operator_queries
from houselights.plans import queries as job_queries
from houselights.views import DataSource

Query = Callable[[SparkSession, DataSource], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_builtin_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    return discover_queries(
        job_queries, operator_queries, analytics_queries, graph_queries, model_queries
    )
