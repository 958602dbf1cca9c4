"""A naive Bayes classifier for word sets, implemented with aggregations and joins.

The model is a distributed table with one row per co-occurring word and label, so the vocabulary and
label set can grow with the data without truncation, feature hashing or collecting to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    max_by,
    struct,
    zeroifnull,
)

from vinculo.operators.aggregates import count_by, union_by_name
from vinculo.operators.joins import salted_join
from vinculo.runtime.scratch import materialize


def classify_words(
    df: DataFrame,
    train_df: DataFrame,
    keys: Sequence[str],
    prior_strength: float = 20.0,
) -> DataFrame:
    """Predict each row's most likely ``label``, with its probability as ``confidence``.

    ``keys`` must uniquely identify the rows of ``df``. Both inputs have an array of distinct
    ``words``, and ``train_df`` also has a ``label``. Each word is smoothed with ``prior_strength``
    pseudo-counts that follow the overall label distribution, so the many words seen only once or
    twice carry little weight. If ``train_df`` is empty, both output values are null.
    """
    label_counts = materialize(count_by(train_df, "label"))
    summary = label_counts.agg(
        F.sum("n"), F.max("n"), max_by("label", struct("n", "label"))
    )
    n_train, majority_count, majority_label = summary.first()
    default_label = (
        lit(majority_label).cast(train_df.schema["label"].dataType).alias("label")
    )
    if not n_train:
        return df.select(
            *keys, default_label, lit(None).cast("double").alias("confidence")
        )

    # A word's contribution to a label's log odds, up to a constant shared by all labels.
    lift = log1p(col("n") / (prior_strength * col("prior")))
    priors = label_counts.select("label", (col("n") / n_train).alias("prior"))
    word_counts = count_by(
        train_df.withColumn("word", explode("words")), "word", "label"
    )
    counts_with_priors = salted_join(
        word_counts, priors, ["label"], "inner", spread_by="word"
    )
    model = materialize(counts_with_priors.withColumn("lift", lift))

    # Among labels that share no word with a row, only the majority label can score highest.
    words = df.select(*keys, explode("words").alias("word"))
    evidence = union_by_name(
        salted_join(words, model, ["word"], "inner", spread_by=keys[0]),
        df.select(*keys, default_label, lit(majority_count / n_train).alias("prior")),
    )
    scores = (
        evidence.groupBy(*keys, "label", "prior")
        .agg((zeroifnull(F.sum("lift")) + log("prior")).alias("score"))
        .withColumn("best", F.max("score").over(Window.partitionBy(*keys)))
    )
    unscored_mass = greatest(1 - F.sum("prior"), lit(0.0)) * exp(-col("best"))
    normalizer = F.sum(exp(col("score") - col("best"))) + unscored_mass
    best_label = max_by("label", struct("score", "label")).alias("label")
    return (
        scores.groupBy(*keys, "best")
        .agg(best_label, (1 / normalizer).alias("confidence"))
        .drop("best")
    )
