"""Compute connected components of linked documents by alternating large-star and small-star.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is an
aggregation and a salted join, so no task has to collect a node's full adjacency list. Edges are
represented as ``(high, low)`` with ``high > low`` and are materialized after every step.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from vinculo.operators.joins import salted_join
from vinculo.runtime.scratch import materialize

_EDGES_PER_TASK = 250_000


def connected_components(links: DataFrame) -> DataFrame:
    """Return the ``component_id`` of each ID, given links between ``doc_id`` and ``other``.

    Null IDs and the smallest ID of each component are omitted from the result.
    """
    edges = _materialize_edges(
        links, greatest("doc_id", "other"), least("doc_id", "other")
    )
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.select(col("high").alias("doc_id"), col("low").alias("component_id"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    return _materialize_edges(
        _join_min_neighbor(edges, "low", "high"), col("high"), coalesce("least", "low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    endpoints = explode(array("high", "low"))
    return _materialize_edges(
        _join_min_neighbor(edges, "high", "low"), endpoints, col("least")
    )


def _join_min_neighbor(edges: DataFrame, join_key: str, salt_col: str) -> DataFrame:
    min_neighbors = edges.groupBy(col("high").alias(join_key)).agg(
        F.min("low").alias("least")
    )
    return salted_join(edges, min_neighbors, [join_key], spread_by=salt_col)


def _materialize_edges(df: DataFrame, high: Column, low: Column) -> DataFrame:
    """Deduplicate and materialize edges, then coalesce: they are tiny compared with the corpus."""
    edges = df.select(high.alias("high"), low.alias("low"))
    materialized_df = materialize(edges.filter(col("high") > col("low")).distinct())
    return materialized_df.coalesce(
        math.ceil(materialized_df.count() / _EDGES_PER_TASK) or 1
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that is the ``high`` endpoint of an edge has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        (F.max("is_high") * count("*")).alias("degree")
    )
    return degrees.filter(col("degree") > 1).isEmpty()
