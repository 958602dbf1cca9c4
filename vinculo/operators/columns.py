"""Helpers for validating, renaming and adding DataFrame columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode_outer


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing required columns."""


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "the table"
) -> None:
    """Fail fast with a ``MissingColumnsError`` that lists all missing columns."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the columns {', '.join(missing)}"
        )


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, preserving their order. Unlike Spark, raise if a source column is missing."""
    require_columns(df, mapping)
    return df.withColumnsRenamed(dict(mapping))


def add_suffix(df: DataFrame, columns: Iterable[str], suffix: str) -> DataFrame:
    """Append ``suffix`` to the given column names to avoid collisions in a join."""
    return rename_columns(df, {name: name + suffix for name in columns})


def with_column_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column so that downstream filters do not recompute it.

    Predicate pushdown inlines a projected expression into the filter at every reference. Spark
    cannot do that with a generator's output, so the value is exploded from a single-element array.
    """
    return df.withColumn(name, explode_outer(array(expression)))
