"""Expressions that affect Spark's query plan without changing the result."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def with_pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so that filtering on `expr` does not recompute it.

    Spark inlines every referenced expression when it pushes a filter down. For long expressions
    this multiplies the work and makes the generated method too large for the JVM to compile. A
    filter on a generator's output cannot be pushed below it, even for a single-row explode.
    """
    return explode(array(expr))
