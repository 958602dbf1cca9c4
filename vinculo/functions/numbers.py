"""Column expressions for amounts and counts."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from vinculo.functions.text import as_column


def is_finite(number: Column | str) -> Column:
    """Return false for +/-infinity and for NaN, which Spark orders above positive infinity."""
    number = as_column(number)
    return (number > -math.inf) & (number < math.inf)


def finite_or_null(number: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(number), as_column(number))


def total(count: Column | str, condition: Column | None = None) -> Column:
    """Sum counts, optionally filtered by a condition. Unlike ``sum``, return 0 for no rows."""
    filtered_count = (
        as_column(count) if condition is None else when(condition, as_column(count))
    )
    return coalesce(F.sum(filtered_count), lit(0))
