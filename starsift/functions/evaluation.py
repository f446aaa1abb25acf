"""Helpers that control how often Spark evaluates an expression."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so it is evaluated once per row, regardless of downstream filters or joins.

    Predicate pushdown inlines a projected expression into every pushed filter, but filters on a generator's
    output are not pushed down. Use at most one such column per ``select``.
    """
    return F.explode(F.array(expr))


def constant_array(elements: Iterable, element_type: str) -> Column:
    """Encode a short list as a single literal to keep query plans and generated code small."""
    return F.from_json(F.lit(json.dumps(list(elements))), f"ARRAY<{element_type}>")
