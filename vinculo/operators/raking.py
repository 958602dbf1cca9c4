"""Raking: calibrate weights so that observed counts match known totals on several margins."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, explode, lit

from vinculo.operators.regression import level_of, with_effects
from vinculo.runtime.scratch import materialize

_MAX_PASSES = 100
# The margins are collinear; a small ridge penalty makes the Newton step unique.
_RIDGE = 1e-10


def rake(
    cells: DataFrame,
    margins: Sequence[str],
    target: str,
    observed: str,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Add each cell's ``weight``, a product of one factor per margin.

    ``cells`` has one row per combination of margins, with positive counts. Within every level of
    every margin, the weighted sum of ``observed`` equals the sum of ``target``.

    Iterative proportional fitting (Deming and Stephan, 1940) always makes progress, but converges
    slowly when margins are nearly collinear. Newton steps on the same equations do not slow down
    in that case, so the two methods are alternated.
    """
    cells = cells.withColumn("weight", lit(1.0))
    for _ in range(_MAX_PASSES):
        cells = _scale_to_margins(cells, margins, target, observed).withColumn(
            "_before", col("weight")
        )
        cells = materialize(_scale_to_margins(cells, margins, target, observed))
        if cells.filter(
            F.abs(col("weight") / col("_before") - 1) > tolerance
        ).isEmpty():
            return cells.drop("_before")
        cells = _newton_step(cells, margins, target, observed)
    raise ArithmeticError(f"the weights did not settle in {_MAX_PASSES} passes")


def _scale_to_margins(
    cells: DataFrame, margins: Sequence[str], target: str, observed: str
) -> DataFrame:
    """Scale the weights to match each margin's target totals in turn."""
    for margin in margins:
        window = Window.partitionBy(margin)
        weighted_sum = F.sum(col("weight") * col(observed)).over(window)
        cells = cells.withColumn(
            "weight", col("weight") * F.sum(target).over(window) / weighted_sum
        )
    return cells


def _newton_step(
    cells: DataFrame, margins: Sequence[str], target: str, observed: str
) -> DataFrame:
    """Update the factors of all levels with one Newton step.

    Spark aggregates the sparse linear system, which has one entry per pair of co-occurring levels.
    """
    weighted_count = col("weight") * col(observed)
    levels = array(*map(level_of, margins))
    system = (
        cells.withColumn("_one", explode(levels))
        .withColumn("_other", explode(levels))
        .groupBy("_one", "_other")
        .agg(F.sum(weighted_count), F.sum(col(target) - weighted_count))
    )
    row_levels, col_levels, entries, residuals = (
        column.to_numpy() for column in system.toArrow().columns
    )
    level_names, row_indices = np.unique(row_levels, return_inverse=True)
    rhs = np.bincount(row_indices, residuals * (row_levels == col_levels))
    steps = _conjugate_gradients(
        row_indices, np.searchsorted(level_names, col_levels), entries, rhs
    )

    with_steps = materialize(
        with_effects(cells, margins, level_names.tolist(), steps, "_step")
    )
    max_step = with_steps.agg(F.max(F.abs("_step"))).first()[0]
    new_weight = col("weight") * exp(col("_step") / max(max_step, 1.0))
    return with_steps.withColumn("weight", new_weight).drop("_step")


def _conjugate_gradients(
    rows: np.ndarray, columns: np.ndarray, entries: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a sparse symmetric positive semidefinite system with a Jacobi preconditioner.

    Iteration stops at a relative residual of 1e-6.
    """
    diagonal = np.bincount(rows, entries * (rows == columns))
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs / diagonal
    error = initial_error = residual @ direction
    while error > 1e-12 * initial_error:
        matvec = (
            np.bincount(rows, entries * direction[columns])
            + _RIDGE * diagonal * direction
        )
        step_size = error / (direction @ matvec)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec
        error, prev_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / prev_error * direction
    return solution
