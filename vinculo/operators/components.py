"""Connected components of nodes linked by shared column values.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014), which converge in few iterations even on long chains.
Between iterations each task also merges the edges in its own partition, which saves iterations
without an extra shuffle.

An edge always points from a ``node`` to a smaller ``parent``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, coalesce, col, explode, lit

from vinculo.functions.numbers import total
from vinculo.operators.aggregates import union_by_name
from vinculo.operators.joins import join_on, salted_join
from vinculo.runtime.scratch import materialize, materialize_if_expensive

# With Arrow's default batch size, a task holds at most a million edges at a time.
_BATCHES_PER_MERGE = 100


def connected_components(
    df: DataFrame, node: str, link_cols: Sequence[str]
) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest node reachable from it.

    Nodes with equal values in all ``link_cols`` are connected. Each gets an edge only to the
    smallest node in its group, so the edge count is linear in the group size. The smallest node of
    each component is omitted from the result.
    """
    df = materialize(df.select(col(node).alias("node"), *link_cols).distinct())
    bounds = df.groupBy(*link_cols).agg(
        F.min("node").alias("parent"), F.max("node").alias("_top")
    )
    parents = bounds.filter(col("parent") < col("_top")).drop("_top")
    edges = _merge_within_partitions(
        salted_join(df, parents, link_cols, "inner", spread_by="node")
    )
    while not _is_star_forest(edges):
        edges = _merge_within_partitions(_small_star(materialize(_large_star(edges))))
    return edges.select(col("node").alias(node), col("parent").alias("component"))


def with_component_totals(
    nodes: DataFrame, components: DataFrame, node: str, count: str
) -> DataFrame:
    """Add each distinct node's ``component``, plus that component's size and sum of ``count``."""
    labelled = join_on(nodes, components, [node])
    labelled = materialize_if_expensive(
        labelled.withColumn("component", coalesce("component", node))
    )
    totals = labelled.groupBy("component").agg(
        F.count("*").alias("component_size"), total(count).alias("component_total")
    )
    return salted_join(labelled, totals, ["component"], spread_by=node)


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach every node to its parent's smallest neighbour, if smaller than the parent."""
    min_parents = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("smallest")
    )
    return salted_join(edges, min_parents, ["parent"], spread_by="node").select(
        "node", coalesce("smallest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node, and all its parents, to the smallest of those parents."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    return salted_join(edges, min_parents, ["node"], spread_by="parent").select(
        explode(array("node", "parent")).alias("node"), col("smallest").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    endpoints = union_by_name(
        edges.select("node", lit(True).alias("is_child")),
        edges.select(col("parent").alias("node"), lit(False).alias("is_child")),
    )
    has_extra_edges = bool_or("is_child") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(has_extra_edges.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _merge_within_partitions(edges: DataFrame) -> DataFrame:
    """Deduplicate the edges, merge them into stars within each partition, and materialize them."""

    # A nested function is pickled by value, so executors don't need this package installed.
    def merge_into_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_MERGE)):
            endpoints = pa.concat_arrays(
                [batch[name] for name in ("node", "parent") for batch in chunk]
            )
            nodes = pc.unique(endpoints).sort()
            edge_indices = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
            root = np.arange(len(nodes))
            while np.diff(edge_roots := root[edge_indices], axis=0).any():
                np.minimum.at(root, edge_roots.max(axis=0), edge_roots.min(axis=0))
                while (root != root[root]).any():
                    root = root[root]
            children = np.flatnonzero(root != np.arange(len(nodes)))
            yield pa.record_batch(
                {"node": nodes.take(children), "parent": nodes.take(root[children])}
            )

    distinct_edges = (
        edges.select("node", "parent").filter(col("node") != col("parent")).distinct()
    )
    return materialize(
        distinct_edges.mapInArrow(merge_into_stars, distinct_edges.schema)
    )
