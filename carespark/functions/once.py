"""Optimizer barrier that prevents an expensive expression from being evaluated more than once per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column | str, name: str) -> Column:
    """Wrap a column or SQL expression so that a ``select`` evaluates it exactly once per row.

    Predicate pushdown inlines a projected expression into the filter once per reference. Exploding a
    single-element array leaves the rows unchanged and blocks pushdown of filters on the result.
    """
    return F.explode(F.array(F.expr(expr) if isinstance(expr, str) else expr)).alias(
        name
    )
