"""Binding a value once per row inside a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    The optimizer may inline a projected column into every place that uses it,
    including the body of a higher-order function, where it would run once per
    array element; a one-element lambda keeps it to a single evaluation.
    """
    return F.transform(F.array(value), body)[0]
