"""Additive models on categorical factors.

Rows with the same factor values are equivalent to such a model, so it is fitted on *cells*: one row
per combination of factors, with the ``mean`` outcome of its ``n_train`` training rows. Only the
aggregation into cells scales with the input size. Cells without training rows are also scored.

Every level seen in training has its own effect. Cells are encoded as sparse vectors and the solver
is L-BFGS, so memory use is linear in the number of levels.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    equal_null,
    exp,
    explode,
    greatest,
    least,
    lit,
    struct,
    to_json,
    when,
    zeroifnull,
)

from vinculo.functions.numbers import total
from vinculo.operators.joins import join_on
from vinculo.runtime.scratch import materialize

_PROBABILITY_EPSILON = 1e-6
_HAS_TRAINING_ROWS = "n_train > 0"


def build_training_cells(
    df: DataFrame, factors: Sequence[str], outcome: Column, is_training: Column
) -> DataFrame:
    """Aggregate rows into materialized cells, averaging only rows where ``is_training`` is true."""
    train_outcome = when(is_training, outcome.cast("double"))
    cells = df.groupBy(*factors).agg(
        count(train_outcome).alias("n_train"), avg(train_outcome).alias("mean")
    )
    return materialize(cells)


def fit_probability(
    cells: DataFrame, factors: Sequence[str], output_col: str
) -> DataFrame:
    """Add each cell's probability from a ridge logistic regression, strictly between 0 and 1."""
    n, n_positive, is_constant = _summarize_training_cells(cells)
    if is_constant:
        return cells.withColumn(output_col, lit((n_positive + 1) / (n + 2)))
    label_fraction = when(col("label") == 1, col("mean")).otherwise(1 - col("mean"))
    train_df = (
        cells.filter(_HAS_TRAINING_ROWS)
        .withColumn("label", explode(lit([0.0, 1.0])))
        .withColumn("n_train", col("n_train") * label_fraction)
    )
    # This regularization strength is equivalent to a standard normal prior on each level's effect.
    estimator = LogisticRegression(
        regParam=1 / n, standardization=False, weightCol="n_train", tol=1e-5
    )
    probability = 1 / (1 + exp(-col("prediction")))
    epsilon = lit(_PROBABILITY_EPSILON)
    clipped = least(greatest(probability, epsilon), 1 - epsilon)
    return _fit_and_predict(cells, factors, estimator, train_df).select(
        *cells.columns, clipped.alias(output_col)
    )


def fit_mean(cells: DataFrame, factors: Sequence[str], output_col: str) -> DataFrame:
    """Add each cell's least squares prediction, or null if there are no training rows."""
    n, outcome_sum, is_constant = _summarize_training_cells(cells)
    if is_constant:
        return cells.withColumn(
            output_col, lit(outcome_sum / n if n else None).cast("double")
        )
    # The levels of a factor are collinear; a small ridge penalty makes the solution unique.
    estimator = LinearRegression(
        solver="l-bfgs", regParam=1e-3, labelCol="mean", weightCol="n_train"
    )
    scored = _fit_and_predict(
        cells, factors, estimator, cells.filter(_HAS_TRAINING_ROWS)
    )
    return scored.select(*cells.columns, col("prediction").alias(output_col))


def level_of(factor: str) -> Column:
    """Encode a factor's level as a string that is unique across factors, including for null."""
    return to_json(struct(factor), {"ignoreNullFields": "false"})


def with_effects(
    cells: DataFrame,
    factors: Sequence[str],
    levels: Sequence[str],
    effects: np.ndarray,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of the effects of a cell's levels. Unknown levels count as 0."""
    lookup = cells.sparkSession.createDataFrame(
        pa.table({"_level": levels, "_effect": effects})
    )
    result = cells.withColumn(output_col, lit(0.0))
    for factor in factors:
        joined = join_on(
            result.withColumn("_level", level_of(factor)), lookup, ["_level"]
        )
        result = joined.select(
            *cells.columns, (col(output_col) + zeroifnull("_effect")).alias(output_col)
        )
    return result


def _summarize_training_cells(cells: DataFrame) -> tuple[int, float, bool]:
    """Return the training row count, the outcome sum, and whether all cell means are equal."""
    is_constant = equal_null(F.min("mean"), F.max("mean"))
    outcome_sum = total(col("n_train") * col("mean"))
    return tuple(
        cells.filter(_HAS_TRAINING_ROWS)
        .agg(total("n_train"), outcome_sum, is_constant)
        .first()
    )


def _fit_and_predict(
    cells: DataFrame, factors: Sequence[str], estimator: Estimator, train_df: DataFrame
) -> DataFrame:
    train_df = train_df.withColumn("levels", array(*map(level_of, factors)))
    n_levels = train_df.select(explode("levels")).distinct().count()
    encoder = CountVectorizer(
        inputCol="levels", outputCol="features", vocabSize=n_levels
    )
    encoder_model, model = Pipeline(stages=[encoder, estimator]).fit(train_df).stages
    effects = model.coefficients.toArray()
    scored = with_effects(
        cells, factors, encoder_model.vocabulary, effects, "prediction"
    )
    return materialize(
        scored.withColumn("prediction", col("prediction") + model.intercept)
    )
