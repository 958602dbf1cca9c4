"""Deduplication to one complete row per key, selected by an explicit ordering.

These operators are aggregations, so they benefit from map-side partial aggregation: even a hot key
with a third of the table's rows shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    aggregates: Mapping[str, Column] | None = None,
    *,
    packed: bool = False,
) -> DataFrame:
    """Return the row with the lowest ``order_by`` for each key, preserving its null values.

    Null is treated as a regular key. ``order_by`` must be non-null and may tie only between exact
    duplicates. ``aggregates`` adds or replaces columns with aggregates over all rows of the key.
    ``packed`` shuffles each row as a single struct, which is faster for wide rows but prevents
    column pruning.
    """
    return _keep_one_per_key(
        lambda col: min_by(col, order_by), df, keys, aggregates or {}, packed
    )


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Column | str,
    aggregates: Mapping[str, Column] | None = None,
    *,
    packed: bool = False,
) -> DataFrame:
    """Return the row with the highest ``order_by`` for each key. See ``keep_first``."""
    return _keep_one_per_key(
        lambda col: max_by(col, order_by), df, keys, aggregates or {}, packed
    )


def _keep_one_per_key(
    agg_fn: Callable[[Column | str], Column],
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    packed: bool,
) -> DataFrame:
    retained_cols = [name for name in df.columns if name not in aggregates]
    value_cols = [name for name in retained_cols if name not in keys]
    row_aggs = (
        {"_row": agg_fn(struct(*value_cols))}
        if packed
        else {c: agg_fn(c) for c in value_cols}
    )
    agg_exprs = (expr.alias(name) for name, expr in {**row_aggs, **aggregates}.items())
    result = df.groupBy(*keys).agg(*agg_exprs)
    return (result.select("*", "_row.*") if packed else result).select(
        *retained_cols, *aggregates
    )
