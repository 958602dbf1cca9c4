"""Helpers for reading documents and joining operator results back to the input rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from vinculo.llm.spreading import KeyFilter
from vinculo.operators.aggregates import union_by_name
from vinculo.operators.joins import join_on
from vinculo.runtime.scratch import materialize

# The digest distinguishes documents whose IDs are null or duplicated.
DOCUMENT_KEY = ("doc_id", "digest")


def sanitize_text(text: Column | str = "text") -> Column:
    """Prepare text for Python workers: null becomes empty, and malformed UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def digest(*columns: Column | str) -> Column:
    """Compute a 64-bit hash of the columns' values and null flags."""
    return xxhash64(*columns, *map(isnull, columns)).alias("digest")


def join_doc_results(
    docs: DataFrame, results_df: DataFrame, *content_cols: str
) -> DataFrame:
    """Left join documents to ``results_df`` on their ID and the digest of ``content_cols``.

    Each document is packed into a ``row`` struct so the caller's columns cannot collide with the
    operator's. Documents that definitely have no result bypass the join. Join keys are duplicated
    only where entire rows are, and adaptive query execution splits such skewed partitions.
    """
    results_df = materialize(results_df)
    packed_df = docs.select("doc_id", digest(*content_cols), struct("*").alias("row"))
    marked_df = KeyFilter(results_df, "doc_id").mark(packed_df)
    joined_df = join_on(
        marked_df.filter("suspect"), results_df, DOCUMENT_KEY, match_nulls=True
    )
    return union_by_name(joined_df, marked_df.filter(~col("suspect"))).drop("suspect")


def unpack_row(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Expand the ``row`` struct and append ``results``, replacing same-named fields in place."""
    results_struct = struct(
        *(value.alias(name) for name, value in results.items())
    ).alias("found")
    result_cols = {name.lower(): col("found")[name].alias(name) for name in results}
    field_names = df.schema["row"].dataType.names
    row_cols = [
        result_cols.pop(name.lower(), col("row")[name].alias(name))
        for name in field_names
    ]
    return df.select("row", results_struct).select(*row_cols, *result_cols.values())
