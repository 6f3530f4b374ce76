"""Helpers that prevent an expensive expression from being evaluated repeatedly per row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def pushdown_barrier(expr: Column) -> Column:
    """Wrap a `withColumn` expression to block pushdown of downstream filters on it.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference, so a filter on five parsed fields would parse the row five more times. It does not
    push such a filter through a generator, even one that produces a single row.
    """
    return explode(array(expr))


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` only once per row.

    Higher-order array functions re-evaluate every expression in their lambda for each element. Even
    a plain binary column is copied each time, which makes iterating over a long value quadratic.
    """
    return transform(array(expr), func)[0]
