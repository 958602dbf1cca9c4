"""Column expression helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression on every call of a lambda that references it.
    """
    return transform(array(value), body)[0]
