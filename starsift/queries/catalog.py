"""Discovery of the predefined jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsift.queries import (
    features,
    loading,
    naive_bayes,
    sampling,
    scoring,
    svm,
    trees,
    validation,
    words,
)

QUERY_MODULES = (
    loading,
    words,
    sampling,
    features,
    naive_bayes,
    svm,
    trees,
    validation,
    scoring,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name, in definition order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
