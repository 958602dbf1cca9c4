"""Temporal operators: as-of join and validity periods.

Windows run over one row per key and date, so partition size is bounded by the number of distinct
dates, regardless of how many rows a key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    first,
    lag,
    last,
    lead,
    row_number,
    struct,
)

from vinculo.operators.aggregates import union_by_name


def as_of(
    dates: DataFrame,
    versions: DataFrame,
    key_col: str,
    date_col: str,
    valid_from_col: str,
) -> DataFrame:
    """Join each distinct ``key_col`` and ``date_col`` to the key's latest version as of that date.

    Dates before the first version get the earliest one, and keys without versions get nulls.
    ``versions`` must have one row per key and ``valid_from_col``. Uses a union and a window instead
    of a range join, which would pair each date with every version of its key.
    """
    payload = struct(*(name for name in versions.columns if name != key_col))
    timeline = union_by_name(
        versions.select(
            key_col, col(valid_from_col).alias(date_col), payload.alias("_version")
        ),
        dates.select(key_col, date_col),
    )
    is_lookup_row = col("_version").isNull()
    date_window = Window.partitionBy(key_col).orderBy(date_col, is_lookup_row)
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    as_of_version = coalesce(
        last("_version", ignorenulls=True).over(running_window),
        first("_version", ignorenulls=True).over(full_window),
    )
    return (
        timeline.withColumn("_chosen", as_of_version)
        .filter(is_lookup_row)
        .select(key_col, date_col, "_chosen.*")
    )


def build_validity_periods(
    versions: DataFrame, key_col: str, date_col: str, value_col: str, count_col: str
) -> DataFrame:
    """Collapse each key's consecutive rows with the same ``value_col`` into validity periods.

    ``valid_to`` is the next period's ``valid_from``, or null for the last period. ``count_col``
    names the output column that holds the number of dates collapsed into the period.
    """
    date_window = Window.partitionBy(key_col).orderBy(date_col)
    period_starts = versions.select(
        key_col,
        date_col,
        value_col,
        row_number().over(date_window).alias("_place"),
        count("*").over(Window.partitionBy(key_col)).alias("_places"),
        equal_null(value_col, lag(value_col).over(date_window)).alias("_unchanged"),
    ).filter((col("_place") == 1) | ~col("_unchanged"))
    next_start_row = coalesce(lead("_place").over(date_window), col("_places") + 1)
    return period_starts.select(
        key_col,
        col(date_col).alias("valid_from"),
        lead(date_col).over(date_window).alias("valid_to"),
        value_col,
        (next_start_row - col("_place")).alias(count_col),
    )
