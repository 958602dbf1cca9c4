"""Counts, proportions, rankings and medians that never shuffle a whole group to a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, row_number, when

from vinculo.operators.joins import salted_join
from vinculo.runtime.scratch import materialize_if_expensive

_SKETCH_ACCURACY = 10_000


def count_by(df: DataFrame, *keys: Column | str, name: str = "n") -> DataFrame:
    """Count rows per key, treating null as its own group."""
    return df.groupBy(*keys).agg(count("*").alias(name))


def with_proportion(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Add ``prop``, each ``n`` divided by its group total. Intended for groups with few rows."""
    return counts.withColumn(
        "prop", col("n") / F.sum("n").over(Window.partitionBy(*group_cols))
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge single-row DataFrames with different columns into one row, without a join."""
    combined = union_by_name(*summaries)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their row number in ``position``.

    Spark applies the ``row_number`` limit in each task before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a hot key shuffles ``k`` rows per task.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= k)


def exact_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    name: str,
    *,
    spread_by: str,
) -> DataFrame:
    """Compute the exact median of each group's finite values, omitting groups with no values.

    Spark's ``median`` holds all distinct values of a group in one buffer. Instead, a quantile
    sketch first bounds the median, with a margin for sketch error. Values outside the bounds are
    collapsed into one count on each side, so only about 0.1% of a group is ever sorted.
    See ``salted_join`` for ``spread_by``.
    """
    non_null_df = df.filter(col(value_col).isNotNull())
    margin = 5 / _SKETCH_ACCURACY
    bounds = percentile_approx(
        value_col, [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY
    )
    bounds_df = materialize_if_expensive(
        non_null_df.groupBy(*group_cols).agg(bounds.alias("_bracket"))
    )
    collapsed = (
        when(col(value_col) < col("_bracket")[0], -math.inf)
        .when(col(value_col) > col("_bracket")[1], math.inf)
        .otherwise(col(value_col))
    )
    joined_df = salted_join(
        non_null_df, bounds_df, group_cols, spread_by=spread_by, match_nulls=True
    )
    histogram = count_by(joined_df, *group_cols, collapsed.alias("_value"), name="_n")

    window = Window.partitionBy(*group_cols)
    cumulative_df = histogram.withColumns(
        {
            "_up_to": F.sum("_n").over(window.orderBy("_value")),
            "_all": F.sum("_n").over(window),
        }
    )
    lower = F.min(when(2 * col("_up_to") >= col("_all"), col("_value")))
    upper = F.min(when(2 * col("_up_to") > col("_all"), col("_value")))
    return cumulative_df.groupBy(*group_cols).agg((lower / 2 + upper / 2).alias(name))
