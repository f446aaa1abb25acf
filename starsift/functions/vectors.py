"""Spark SQL helpers for reading sparse MLlib vectors and plain arrays without densifying them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def indices(vector: Column | str) -> Column:
    """Return the active indices of a sparse vector in ascending order."""
    return F.unwrap_udt(vector)["indices"]


def values(vector: Column | str) -> Column:
    """Return the stored values of a sparse vector, aligned with its ``indices``."""
    return F.unwrap_udt(vector)["values"]


def value_at(vector: Column | str, index: Column) -> Column:
    """Return the element of a sparse vector at ``index``, or 0 if it is not stored."""
    position = F.array_position(indices(vector), index).cast("int")
    return F.coalesce(F.get(values(vector), position - 1), F.lit(0.0))


def array_sum(array: Column | str) -> Column:
    return F.aggregate(array, F.lit(0.0), lambda acc, x: acc + x)
