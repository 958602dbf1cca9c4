"""Tests that the trie matches a brute-force prefix table for any sharding. All data is synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from vinculo.llm.prefix_trie import build_prefix_trie
from vinculo.llm.ternary_tree import Path, TernaryTree


def messages(spark, rows):
    return make_df(spark, rows, "conv_id bigint, turn bigint, role string, text string")


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    subtrees = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for node in ids_by_prefix:
        for depth in range(len(node) + 1):
            subtrees[node[:depth]].append(node)
    sizes = {node: len(node[-1][1].encode()) if node else 0 for node in ids_by_prefix}

    def build_node_row(node: tuple, conv_ids: list[int]) -> tuple:
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        return (
            *(
                conv_ids[0],
                len(node),
                ids_by_prefix[node[:-1]][0] if node else None,
                len(conv_ids),
            ),
            sum(len(descendant) == len(node) + 1 for descendant in subtrees[node]),
            sum(len(subtrees[descendant]) == 1 for descendant in subtrees[node]),
            sum(
                (len(ids_by_prefix[descendant]) - 1) * sizes[descendant]
                for descendant in subtrees[node]
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
            sizes[node],
        )

    return [build_node_row(node, conv_ids) for node, conv_ids in ids_by_prefix.items()]


@pytest.mark.parametrize("shard_turns", [1, 23, 100_000])
def test_trie_is_independent_of_shard_boundaries(as_if_large, shard_turns):
    session = as_if_large.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", shard_turns != 23)
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", -1 if shard_turns == 23 else 1 << 20
    )
    rng = random.Random(31)
    turns = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("use", "rhi"),
        ("user", "né𝒜"),
        ("", ""),
    ]
    conversations = {
        conv_id: rng.choice(
            [turns[:2], *(rng.choices(turns, k=rng.randrange(7)) for _ in "ab")]
        )
        for conv_id in rng.sample(range(-300, 1_200), 400)
    }
    rows = [
        (conv_id, 3 * n, *turn)
        for conv_id in conversations
        for n, turn in enumerate(conversations[conv_id])
    ]
    ids_df = make_df(session, zip(conversations), "conv_id bigint")
    trie_df = build_prefix_trie(
        messages(session, rng.sample(rows, len(rows))), ids_df, shard_turns=shard_turns
    )
    assert_same_rows(trie_df.collect(), brute_force(conversations))


def test_handles_nulls_ties_duplicates_and_long_texts_deterministically(spark):
    long_text = "é" * 1_000_000
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (1, 5, "user", long_text),
        (None, 0, "a", "b"),
    ]
    rows += [
        (2, -1, "", ""),
        (2, 0, "user", long_text),
        (2, 1, "user", long_text + "!"),
    ]
    rows += [(conv_id, 0, "user", text) for conv_id, text in zip([3, 3, 4, 4], "xyyx")]
    prefix = [("", ""), ("user", long_text)]
    tied_turns = [("user", "x"), ("user", "y")]
    conversations = {
        1: [*prefix, ("user", long_text)],
        2: [*prefix, ("user", long_text + "!")],
        3: tied_turns,
        4: tied_turns,
    }
    trie_df = build_prefix_trie(with_conflicting_columns(messages(spark, rows)))
    assert_same_rows(trie_df.collect(), brute_force(conversations))


def test_deep_conversations_use_custom_token_counts(spark):
    rows = [
        (conv_id, turn, "user", "again") for conv_id in (7, 8) for turn in range(5_000)
    ]
    trie_df = build_prefix_trie(messages(spark, rows), tokens=lit(2), shard_turns=100)
    actual = trie_df.select("depth", "n_convs", "n_leaves", "saved_tokens").collect()
    assert_same_rows(actual, [(d, 2, 1, 2 * (5_001 - max(d, 1))) for d in range(5_001)])


def test_sorted_paths_produce_balanced_tree():
    tree = TernaryTree([Path([i], [1], [i]) for i in range(1_023)])
    level, height = [tree.equal[0]], 0
    while level:
        level = [
            child
            for node in level
            for child in (tree.lower[node], tree.higher[node])
            if child
        ]
        height += 1
    assert height == 10


def test_empty_input_has_no_root_node(spark):
    assert build_prefix_trie(messages(spark, [])).isEmpty()
