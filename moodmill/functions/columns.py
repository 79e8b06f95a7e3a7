"""Helpers for quoting column names and evaluating expensive expressions only once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name. Names read from files may contain dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that it is evaluated once per row as a separate column.

    Predicate pushdown inlines projected expressions into the filter, which repeats expensive work
    such as parsing or stemming. Spark never inlines a generator's output.
    """
    return F.explode_outer(F.array(expr))


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating ``expr`` once however often ``func`` references it."""
    return F.transform(F.array(expr), lambda x: func(x))[0]
