"""Query registry used by the CLI to look up queries by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from roadflow.plans import (
    catalog,
    comparisons,
    editions,
    estimates,
    indices,
    ingest,
    maintenance,
    preparation,
    quality,
    report,
    seasons,
    series,
)
from roadflow.plans.views import indices as index_views
from roadflow.plans.views import register as register_views
from roadflow.plans.views import traffic as traffic_views

MODULES = (
    preparation,
    report,
    editions,
    ingest,
    catalog,
    series,
    indices,
    comparisons,
    seasons,
    maintenance,
    quality,
    estimates,
    register_views,
    traffic_views,
    index_views,
)

Query = Callable[..., DataFrame]


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Find a module's public functions that take ``(spark, data_dir)`` and return a DataFrame."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and _is_query(function)
    }


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in :data:`MODULES` order."""
    return {
        name: query
        for module in MODULES
        for name, query in discover_queries(module).items()
    }


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_query_params and signature.return_annotation is DataFrame
