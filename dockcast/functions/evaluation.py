"""Helpers that prevent the optimizer from evaluating expensive expressions more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(*column_names: str) -> Column:
    """Select the given columns through a generator to block predicate pushdown.

    The optimizer inlines a column's expression into every filter that references it, which would
    reparse a payload for each filtered field. It cannot push those filters through a generator.
    """
    return F.inline(F.array(F.struct(*column_names)))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once even if ``func`` references it repeatedly."""
    return F.transform(F.array(expr), func)[0]
