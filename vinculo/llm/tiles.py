"""Link similar members within groups of any size, preserving connectivity without listing all pairs.

A task compares the members of one *tile* and emits an edge from each member to the smallest id in
its connected component there. A group that fits in memory is a single tile. A larger group is hash
partitioned into blocks, and a few of its members, the anchors, are replicated to every block.
Members that reach the most central anchor are connected through it. Only the remaining members,
flagged ``loose``, need a second pass against every block. That pass is also linear in the group
size as long as they fit in one block. Beyond that it would be quadratic, so callers can supply a
fallback for such *crowded* groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from vinculo.llm import arrays
from vinculo.operators.joins import salted_join
from vinculo.runtime.scratch import materialize

_ANCHORS = 16

# A Measure maps a tile's payloads to a Similarity, which scores one row against a set of rows.
Similarity = Callable[[int, np.ndarray], np.ndarray]
Measure = Callable[[pa.Array], Similarity]


def link_within_groups(
    members: DataFrame,
    measure: Measure,
    threshold: float,
    fallback_linker: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges ``(doc_id, other)`` that connect all pairs with similarity >= ``threshold``.

    ``members`` has an integer ``group``, ``doc_id``, the ``payload`` to compare, the group's member
    count ``size``, and the number of ``blocks`` needed to fit the group in memory.
    ``fallback_linker`` receives the members of crowded groups, with a boolean ``loose`` column.
    """
    members = materialize(members)
    all_blocks = sequence(lit(0), col("blocks") - 1)
    assigned_block = _assign_slot("blocks")
    is_anchor = (col("blocks") > 1) & (_assign_slot("size") < _ANCHORS)
    tile = explode(when(is_anchor, all_blocks).otherwise(array(assigned_block)))
    first_pass = _compare_tiles(
        members.withColumn("tile", tile),
        measure,
        threshold,
        anchor=is_anchor,
        watched=(col("blocks") > 1) & (col("tile") == assigned_block),
    )
    edges = first_pass.select("doc_id", "other")
    loose_members = first_pass.filter("loose").drop("other").distinct()
    if first_pass.filter("loose").isEmpty():
        return edges

    loose_counts = loose_members.groupBy("group").agg(count("*").alias("n_loose"))
    unresolved = materialize(
        salted_join(members, loose_counts, ["group"], "inner", spread_by="doc_id")
        .withColumn("loose_blocks", ceil(col("blocks") * col("n_loose") / col("size")))
        .join(loose_members, ["group", "doc_id"], "left")
        .fillna({"loose": False})
    )
    is_crowded = col("loose_blocks") > 1
    if fallback_linker and not unresolved.filter(is_crowded).isEmpty():
        edges = edges.union(fallback_linker(unresolved.filter(is_crowded)))
        unresolved = unresolved.filter(~is_crowded)

    probe_rows = unresolved.filter("loose").select(
        "*",
        _assign_slot("loose_blocks").alias("visiting"),
        explode(all_blocks).alias("hosting"),
    )
    probe_block = explode(sequence(lit(0), col("loose_blocks") - 1))
    candidate_rows = unresolved.select(
        "*", probe_block.alias("visiting"), assigned_block.alias("hosting")
    )
    tile = col("visiting") * col("blocks") + col("hosting")
    second_pass = _compare_tiles(
        probe_rows.unionByName(candidate_rows).withColumn("tile", tile),
        measure,
        threshold,
    )
    return edges.union(second_pass.select("doc_id", "other"))


def _assign_slot(slot_count_col: str) -> Column:
    """Hash ``doc_id`` modulo ``slot_count_col``, salted so each column gives an independent result."""
    return pmod(xxhash64(lit(slot_count_col), "doc_id"), col(slot_count_col))


def _compare_tiles(
    tiled_members: DataFrame,
    measure: Measure,
    threshold: float,
    anchor: Column | bool = False,
    watched: Column | bool = False,
) -> DataFrame:
    """Materialize each tile's edges.

    ``watched`` members that are not connected to the most central anchor are flagged ``loose``.
    """

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _align_batches_to_tiles(batches):
            ids = batch["doc_id"].to_numpy()
            payloads = batch["payload"]
            is_anchor, is_loose = (
                np.array(batch[name]) for name in ("anchor", "watched")
            )
            roots = np.arange(len(ids))
            for start, end in pairwise(offsets.tolist()):
                similarity = measure(payloads[start:end])
                roots[start:end] = start + _find_component_roots(
                    end - start, similarity, threshold
                )
                if (anchor_rows := np.flatnonzero(is_anchor[start:end])).size:
                    medoid = max(
                        anchor_rows, key=lambda row: similarity(row, anchor_rows).sum()
                    )
                    is_loose[start:end] &= roots[start:end] != roots[start + medoid]
            edges = {
                "group": batch["group"],
                "doc_id": ids,
                "other": ids[roots],
                "loose": is_loose,
            }
            yield pa.record_batch(edges).filter(is_loose | (ids != ids[roots]))

    flags = (lit(anchor).alias("anchor"), lit(watched).alias("watched"))
    return materialize(
        tiled_members.select("group", "tile", "doc_id", "payload", *flags)
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile", "doc_id")
        .mapInArrow(
            link_partition, "group bigint, doc_id bigint, other bigint, loose boolean"
        )
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches that contain only complete tiles, along with their tile offsets."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        offsets = arrays.run_offsets(rows["group"].to_numpy(), rows["tile"].to_numpy())[
            :-1
        ]
        buffered = [rows.slice(offsets[-1])]
        if offsets[-1]:
            yield rows.slice(0, offsets[-1]), offsets
    for rows in buffered:
        yield rows, np.array([0, len(rows)])


def _find_component_roots(
    n_rows: int, similarity: Similarity, threshold: float
) -> np.ndarray:
    """Return the first row of each row's connected component. Visited rows are not compared again."""
    roots = np.arange(n_rows)
    unvisited = np.arange(n_rows)
    while unvisited.size > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        stack = [root]
        while stack and unvisited.size:
            is_similar = similarity(stack.pop(), unvisited) >= threshold
            roots[unvisited[is_similar]] = root
            stack.extend(unvisited[is_similar])
            unvisited = unvisited[~is_similar]
    return roots
