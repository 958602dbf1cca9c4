"""Deterministic train/test split for the notice models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when, xxhash64

from vinculo import schemas

HOLDOUT_MODULUS = 5


def is_training_row() -> Column:
    """Return whether a notice is in the training set. All notices are scored regardless."""
    return col("src_order") % HOLDOUT_MODULUS != 0


def split() -> Column:
    """Return the ``split`` column, either ``train`` or ``test``."""
    return when(is_training_row(), "train").otherwise("test").alias("split")


def is_training_identity() -> Column:
    """Like ``is_training_row``, but keep all duplicates and versions of a notice in one split.

    This prevents train/test leakage in models that look up individual notices.
    """
    return xxhash64(*schemas.NOTICE_KEY) % HOLDOUT_MODULUS != 0
