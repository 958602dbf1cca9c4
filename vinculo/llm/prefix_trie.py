"""Build a trie of conversation prefixes and measure the savings from deduplicating them.

1. Each distinct turn is assigned an id, which encodes a conversation as a short list of integers.
2. The lists are sorted and range-partitioned into shards of bounded size. A frequent prefix or a
   heavily duplicated conversation simply spans many shards.
3. Each shard is loaded into a ternary search tree, whose nodes are aggregated in one traversal.
4. Nodes on a shard's first or last path may be shared with adjacent shards, and are merged.

Texts are read once and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from vinculo.llm import arrays
from vinculo.llm.spreading import add_salt, with_key_totals
from vinculo.llm.ternary_tree import NODE_SCHEMA, Path, TernaryTree
from vinculo.operators.aggregates import union_by_name
from vinculo.operators.joins import salted_join
from vinculo.runtime.scratch import materialize

_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def build_prefix_trie(
    messages: DataFrame,
    conversations: DataFrame | None = None,
    *,
    tokens: Column | None = None,
    shard_turns: int = 1 << 17,
) -> DataFrame:
    """Return a row per distinct prefix of ``messages`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node is keyed by ``depth`` and ``conv_id``, the smallest id among the ``n_convs``
    conversations with that prefix. The root has depth 0 and a null ``parent_conv_id``.
    ``n_children`` counts direct children, while ``n_leaves`` and ``saved_tokens`` cover the whole
    subtree. Each turn saves its ``tokens`` for all but one of the conversations that share it.
    ``tokens`` defaults to the text's length in UTF-8 bytes, and must depend only on role and text.
    ``ends_sha256`` hashes the ascending, comma-joined ids of the conversations ending at the node.

    ``conversations`` may list additional ids, which end at the root if they have no messages. A
    null role or text is treated as empty, and null turns sort first. Ties on ``turn`` are broken by
    content hash, and duplicate rows count as separate turns. Rows with a null id and any other
    columns are ignored. With no conversations, the result is empty and has no root. A task holds
    about ``shard_turns`` turn ids at a time, or one whole conversation if that is longer.
    """
    paths = _build_paths(_encode_turns(messages, tokens), conversations)
    nodes = materialize(_build_shard_nodes(materialize(paths), shard_turns))
    boundary_nodes = materialize(_merge_boundary_nodes(nodes.where(isnotnull("node"))))
    interior_nodes = nodes.where(isnull("node")).withColumn(
        "ends_sha256", sha2(_format_end_list(), 256)
    )

    parents = boundary_nodes.select(
        col("node").alias("parent"), col("conv_id").alias("parent_conv_id")
    )
    unresolved = union_by_name(
        boundary_nodes, interior_nodes.where(isnotnull("parent")).drop("parent_conv_id")
    )
    resolved = salted_join(unresolved, parents, ["parent"], spread_by="conv_id")
    return union_by_name(interior_nodes.where(isnull("parent")), resolved).select(
        "conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS, "ends_sha256", "tokens"
    )


def _encode_turns(messages: DataFrame, tokens: Column | None) -> DataFrame:
    """Add ``turn_id``, the smallest materialized row id among messages with the same content."""
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    content = concat_ws(":", octet_length(role).cast("string"), role, text)
    token_count = octet_length(text) if tokens is None else zeroifnull(tokens)
    hashed_turns = materialize(
        messages.where(isnotnull("conv_id")).select(
            col("conv_id").cast("bigint"),
            "turn",
            unhex(sha2(content, 256)).alias("content"),
            token_count.cast("bigint").alias("tokens"),
            monotonically_increasing_id().alias("number"),
        )
    )
    return with_key_totals(
        add_salt(hashed_turns, "number"), ["content"], turn_id=(F.min, "number")
    )


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    steps = turns.select(
        "conv_id", struct("turn", "content", "turn_id", "tokens").alias("step")
    )
    if conversations is not None:
        steps = union_by_name(
            steps, conversations.select(col("conv_id").cast("bigint")).dropna()
        )
    return (
        steps.groupBy("conv_id")
        .agg(sort_array(collect_list("step")).alias("steps"))
        .select(col("steps.turn_id").alias("turn_ids"), "steps.tokens", "conv_id")
    )


def _build_shard_nodes(paths: DataFrame, shard_turns: int) -> DataFrame:
    """Build the trie nodes of each ``shard``. Shard ids increase with the paths' sort order."""

    def build_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["turn_ids"].value_lengths().to_numpy() + 1
            for shard in map(
                batch.__getitem__, arrays.slice_by_size(sizes, shard_turns)
            ):
                rows = zip(
                    *(
                        shard[name].to_pylist()
                        for name in ("turn_ids", "tokens", "conv_id")
                    )
                )
                path_groups = groupby(rows, itemgetter(0, 1))
                tree = TernaryTree(
                    [
                        Path(*key, [row[2] for row in group])
                        for key, group in path_groups
                    ]
                )
                nodes = tree.nodes()
                yield nodes.append_column(
                    "shard", pa.repeat(shard["place"][0], len(nodes))
                )

    return (
        paths.orderBy("turn_ids", "conv_id")
        .withColumn("place", monotonically_increasing_id())
        .mapInArrow(build_nodes, from_arrow_schema(NODE_SCHEMA).add("shard", "long"))
    )


def _merge_boundary_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge each boundary node's partial aggregates, correcting double counts across shards.

    The nodes that a shard shares with the previous one form a single path from the root. None of
    them is a new child, each saves its tokens one more time, and a leaf among them is either not
    a true leaf or counted twice.
    """
    shard = col("shard")
    first_shards = partial_nodes.groupBy("node").agg(
        F.min(shard).alias("seen"),
        F.min(when(col("n_children") > 0, shard)).alias("goes_on"),
    )
    shared_nodes = salted_join(
        partial_nodes, first_shards, ["node"], spread_by="shard"
    ).where(shard > col("seen"))
    by_depth_desc = Window.partitionBy(shard).orderBy(desc("depth"))
    was_leaf = isnull("goes_on") | (shard <= col("goes_on"))
    corrections = shared_nodes.select(
        "node",
        when(row_number().over(by_depth_desc) > 1, -1).alias("n_children"),
        (-count_if(was_leaf).over(by_depth_desc)).alias("n_leaves"),
        F.sum("tokens").over(by_depth_desc).alias("saved_tokens"),
    )
    min_aggs = (
        F.min(name).alias(name) for name in ("conv_id", "depth", "parent", "tokens")
    )
    sum_aggs = (F.sum(name).alias(name) for name in _SUM_COLUMNS)
    return (
        union_by_name(partial_nodes, corrections)
        .groupBy("node")
        .agg(*min_aggs, *sum_aggs)
        .join(_hash_end_lists(partial_nodes), "node", "left")
        .fillna({"ends_sha256": hashlib.sha256().hexdigest()})
    )


def _hash_end_lists(partial_nodes: DataFrame) -> DataFrame:
    """Hash each node's id lists one shard at a time, since SHA-256 digests can't be merged."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["node"].to_pylist(), batch["listed"])
        )
        for node, node_rows in groupby(rows, itemgetter(0)):
            hasher = hashlib.sha256(next(node_rows)[1].as_buffer())
            for _, id_list in node_rows:
                hasher.update(b",")
                hasher.update(id_list.as_buffer())
            yield pa.record_batch({"node": [node], "ends_sha256": [hasher.hexdigest()]})

    return (
        partial_nodes.where(size("ends") > 0)
        .select("node", "shard", _format_end_list().alias("listed"))
        .repartition("node")
        .sortWithinPartitions("node", "shard")
        .mapInArrow(hash_batches, "node binary, ends_sha256 string")
    )


def _format_end_list() -> Column:
    return array_join(col("ends").cast("array<string>"), ",")
