"""Least squares with fixed effects for every unit and every level of the given factors.

Unit effects, of which there may be millions, are absorbed exactly: subtracting each unit's totals
from the cross products gives the within-unit normal equations (Frisch-Waugh-Lovell theorem). These
equations are sparse and grow with the number of levels, not rows or units. One task per group
solves them by conjugate gradients, and a second pass over the cells computes the residuals.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from vinculo.operators.aggregates import union_by_name
from vinculo.operators.joins import salted_join
from vinculo.operators.regression import level_of
from vinculo.runtime.scratch import materialize

# Pickle this module by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Below this residual sum of squares, the fixed effects explain x and the slope is not identified.
MIN_VARIATION = 1e-6

_X, _Y = 0, 1
_TOLERANCE = 1e-22


def fit_within_estimator(
    df: DataFrame,
    group_col: str,
    unit_col: str,
    factors: Sequence[str],
    *,
    widest_product: int = 512,
) -> DataFrame:
    """Estimate the effect of ``x`` on ``y`` for each group.

    Returns ``n_rows``, ``n_units``, ``effect`` and ``std_error``. The standard error is clustered
    by unit, with no small-sample correction. Both estimates are null if the fixed effects leave no
    variation in ``x``. Null is treated as a regular group, unit or level.

    For a unit with more levels than ``widest_product``, the totals are passed to the solver as a
    vector instead of an outer product, so the cost stays linear in the number of levels. This does
    not affect the result.
    """
    level_cols = [f"level_{i}" for i in range(len(factors))]
    cells = materialize(
        df.groupBy(group_col, unit_col, *factors, "x")
        .agg(count("*").alias("n"), avg("y").alias("y"))
        .select(
            group_col,
            unit_col,
            *(xxhash64(level_of(name)) for name in factors),
            "x",
            "y",
            "n",
        )
        .toDF("group", "unit", *level_cols, "x", "y", "n")
    )
    schema = StructType.fromDDL("term long, x double, y double").add(
        cells.schema["group"]
    )
    offsets = materialize(
        _build_normal_equations(cells, level_cols, widest_product)
        .groupBy("group")
        .applyInArrow(_solve_normal_equations, schema)
        .select("group", "term", struct("x", "y").alias("shift"))
    )
    for level_col in level_cols:
        lookup = offsets.withColumnRenamed("term", level_col)
        hashed = cells.withColumn("cell", xxhash64("unit", *level_cols))
        cells = (
            salted_join(
                hashed, lookup, ["group", level_col], spread_by="cell", match_nulls=True
            )
            .withColumns({name: col(name) + col("shift")[name] for name in "xy"})
            .drop("shift")
        )
    return _estimate_slopes(cells).withColumnRenamed("group", group_col)


def _build_normal_equations(
    cells: DataFrame, level_cols: Sequence[str], widest_product: int
) -> DataFrame:
    """Build the normal equations as sparse (``term``, ``other``, ``value``) entries.

    Entries that belong to a wide unit's vector have a null ``gross``.
    """

    def make_entry(term: Column, value: Column) -> Column:
        return struct(
            term.cast("bigint").alias("term"), value.cast("double").alias("value")
        )

    entries = [make_entry(lit(_X), col("x")), make_entry(lit(_Y), col("y"))]
    entries += [make_entry(col(level_col), lit(1)) for level_col in level_cols]
    n, value = col("n"), col("value")
    vectors = cells.select("group", "unit", "n", array(*entries).alias("entries"))
    unit_totals = materialize(
        vectors.select("group", "unit", "n", inline("entries"))
        .groupBy("group", "unit", "term")
        .agg(F.sum(n * value).alias("value"), F.sum(n).alias("n"))
        .groupBy("group", "unit")
        .agg(
            (-1 / F.max(n)).alias("n"),
            collect_list(struct("term", "value")).alias("entries"),
        )
    )
    is_wide = size("entries") > widest_product
    product = n * value * col("factor")
    cross_products = (
        union_by_name(vectors, unit_totals.filter(~is_wide))
        .select("group", "n", "entries", inline("entries"))
        .select(
            "group", "n", "term", "value", inline("entries").alias("other", "factor")
        )
        .filter(col("term") <= col("other"))
        .groupBy("group", "term", "other")
        .agg(
            F.sum(product).alias("value"),
            F.sum(product * (n > 0).cast("int")).alias("gross"),
        )
    )
    wide = unit_totals.filter(is_wide).select("group", "unit", "n", inline("entries"))
    scaled = (value * sqrt(-n)).alias("value")
    return union_by_name(
        cross_products,
        wide.select("group", "term", xxhash64("unit").alias("other"), scaled),
    )


def _solve_normal_equations(equations: pa.Table) -> pa.Table:
    """Return the per-level offsets to add to ``x`` and ``y`` to minimize their sums of squares."""
    other, value = equations["other"].to_numpy(), equations["value"].to_numpy()
    terms, row = np.unique(equations["term"].to_numpy(), return_inverse=True)
    gross = equations["gross"].to_numpy()
    is_wide = np.isnan(gross)
    wide_row = row[is_wide]
    wide_value = value[is_wide]
    _, wide_unit = np.unique(other[is_wide], return_inverse=True)
    row, column, value = (
        row[~is_wide],
        np.searchsorted(terms, other[~is_wide]),
        value[~is_wide],
    )
    scale = np.bincount(row, gross[~is_wide] * (row == column), len(terms))

    def matvec(vector: np.ndarray) -> np.ndarray:
        upper = np.bincount(row, value * vector[column], len(terms))
        lower = np.bincount(column, value * vector[row] * (row != column), len(terms))
        per_unit = np.bincount(wide_unit, wide_value * vector[wide_row])
        return (
            upper
            + lower
            - np.bincount(wide_row, wide_value * per_unit[wide_unit], len(terms))
        )

    is_level = ~np.isin(terms, (_X, _Y))
    x, y = (
        _minimize_quadratic(matvec, (terms == term).astype(float), is_level, scale)
        for term in (_X, _Y)
    )
    group = pa.repeat(equations["group"][0], len(terms))
    return pa.table({"term": terms, "x": x, "y": y, "group": group}).filter(is_level)


def _minimize_quadratic(
    matvec: Callable[[np.ndarray], np.ndarray],
    x: np.ndarray,
    free_mask: np.ndarray,
    scale: np.ndarray,
) -> np.ndarray:
    """Minimize ``x @ matvec(x)`` over the coordinates in ``free_mask`` by conjugate gradients."""
    preconditioner = free_mask / np.where(free_mask, scale, 1)
    tolerance = _TOLERANCE * (scale @ x)
    gradient = matvec(x)
    direction = -preconditioner * gradient
    grad_norm_sq = gradient @ (preconditioner * gradient)
    for _ in range(100 + 20 * len(x)):
        hessian_product = matvec(direction)
        curvature = direction @ hessian_product
        # Levels are collinear, so the last direction may have zero curvature up to rounding error.
        if grad_norm_sq <= tolerance or curvature <= 1e-14 * (scale @ direction**2):
            return x
        x = x + grad_norm_sq / curvature * direction
        gradient = gradient + grad_norm_sq / curvature * hessian_product
        prev_grad_norm_sq = grad_norm_sq
        grad_norm_sq = gradient @ (preconditioner * gradient)
        direction = (
            grad_norm_sq / prev_grad_norm_sq * direction - preconditioner * gradient
        )
    raise ArithmeticError("the intercepts did not converge")


def _estimate_slopes(cells: DataFrame) -> DataFrame:
    """Estimate each group's slope from cells with all but the unit effects partialled out."""
    n, x, xx, xy = map(col, ("n", "x", "xx", "xy"))
    centred_products = (
        (
            F.sum(n * x * col(name)) - F.sum(n * x) * F.sum(n * col(name)) / F.sum(n)
        ).alias(f"x{name}")
        for name in "xy"
    )
    unit_stats = cells.groupBy("group", "unit").agg(
        F.sum(n).alias("n"), *centred_products
    )
    variation = when(F.sum(xx) >= MIN_VARIATION, F.sum(xx))
    effect = F.sum(xy) / variation
    score_sum_sq = (
        F.sum(xy * xy) - 2 * effect * F.sum(xy * xx) + effect * effect * F.sum(xx * xx)
    )
    return unit_stats.groupBy("group").agg(
        F.sum(n).alias("n_rows"),
        count("*").alias("n_units"),
        effect.alias("effect"),
        (sqrt(greatest(score_sum_sq, lit(0.0))) / variation).alias("std_error"),
    )
