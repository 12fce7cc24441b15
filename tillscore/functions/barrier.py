"""Optimisation barrier that stops Catalyst from re-evaluating an expensive expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` so that it is evaluated once per row, regardless of downstream filters.

    Catalyst pushes a filter through a projection by inlining the projected expressions into the predicate.
    For an expression over many columns, the constraints it then infers grow without bound. A generator blocks
    both the pushdown and the constraint inference, so the expression is exploded from a single-element array.
    """
    return F.explode(F.array(expr))
