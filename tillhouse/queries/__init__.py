"""Predefined queries: each takes a SparkSession and a dataset directory and returns a DataFrame.

Queries never modify the dataset. A query that runs a job uses a new scratch store and returns the
job's output from it; to persist the tables, call the job directly with your own store.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Discover all queries in this package and return them keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature_matches = list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]
            if (
                signature_matches
                and function.__module__ == module.__name__
                and name[0] != "_"
            ):
                queries[name] = function
    return queries
