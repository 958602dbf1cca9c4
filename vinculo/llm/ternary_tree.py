"""Ternary search tree (Bentley and Sedgewick, 1997), built by a task for one range shard."""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa

NODE_SCHEMA = pa.schema(
    dict.fromkeys(
        ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children"], pa.int64()
    )
    | dict.fromkeys(["n_leaves", "saved_tokens", "tokens"], pa.int64())
    | {"ends": pa.list_(pa.int64()), "node": pa.binary(), "parent": pa.binary()}
)


class Path(NamedTuple):
    """A distinct turn sequence, its per-turn token counts and the conversations equal to it."""

    turn_ids: list[int]
    tokens: list[int]
    conv_ids: list[int]


class TernaryTree:
    """A ternary search tree stored in parallel lists. Node 0 is the root, so 0 is a null pointer.

    ``equal`` points to the next turn; ``lower`` and ``higher`` point to sibling turns that share
    the same prefix. Sorted paths are inserted median first to keep sibling lookups short.
    """

    def __init__(self, paths: Sequence[Path]) -> None:
        self.turn_id, self.tokens = [0], [0]
        self.lower = [0]
        self.equal = [0]
        self.higher = [0]
        self._ends: dict[int, list[int]] = {}
        self._boundary = {0: b""}
        ranges = deque([(0, len(paths))])
        while ranges:
            start, end = ranges.popleft()
            if start < end:
                median = (start + end) // 2
                self._insert(paths[median], on_boundary=median in (0, len(paths) - 1))
                ranges += [(start, median), (median + 1, end)]

    def nodes(self) -> pa.RecordBatch:
        """Return one row per node with its aggregates within the shard.

        Only nodes on the first and last paths can also appear in other shards. These get a key,
        ``node``, that is consistent across shards, and their children reference it in ``parent``.
        """
        preorder, parents, depths = zip(*self._walk())
        terminal_conv_ids = [self._ends.get(node, ()) for node in preorder]
        tokens = [self.tokens[node] for node in preorder]
        min_conv_ids = [ids[0] if ids else 2**63 for ids in terminal_conv_ids]
        n_convs = list(map(len, terminal_conv_ids))
        n_children, n_leaves, saved_tokens = ([0] * len(preorder) for _ in range(3))
        for index in reversed(range(len(preorder))):
            n_leaves[index] += not n_children[index]
            saved_tokens[index] += (n_convs[index] - 1) * tokens[index]
            if (parent := parents[index]) is not None:
                min_conv_ids[parent] = min(min_conv_ids[parent], min_conv_ids[index])
                n_convs[parent] += n_convs[index]
                n_children[parent] += 1
                n_leaves[parent] += n_leaves[index]
                saved_tokens[parent] += saved_tokens[index]

        node_keys = list(map(self._boundary.get, preorder))
        parent_ids = [None, *(min_conv_ids[parent] for parent in parents[1:])]
        parent_keys = [None, *(node_keys[parent] for parent in parents[1:])]
        stats = [
            min_conv_ids,
            depths,
            parent_ids,
            n_convs,
            n_children,
            n_leaves,
            saved_tokens,
            tokens,
        ]
        return pa.record_batch(
            [*stats, terminal_conv_ids, node_keys, parent_keys], schema=NODE_SCHEMA
        )

    def _insert(self, path: Path, on_boundary: bool) -> None:
        node, node_key = 0, b""
        for turn_id, tokens in zip(path.turn_ids, path.tokens):
            pointers = self.equal
            while (child := pointers[node]) and self.turn_id[child] != turn_id:
                node = child
                pointers = self.lower if turn_id < self.turn_id[child] else self.higher
            if not child:
                child = pointers[node] = len(self.turn_id)
                self.turn_id.append(turn_id)
                self.tokens.append(tokens)
                for branch in (self.lower, self.equal, self.higher):
                    branch.append(0)
            node = child
            if on_boundary:
                node_key = self._boundary[node] = hashlib.sha256(
                    b"%b%d" % (node_key, turn_id)
                ).digest()
        self._ends[node] = path.conv_ids

    def _walk(self) -> Iterator[tuple[int, int | None, int]]:
        """Yield ``(node, parent, depth)`` in preorder; ``parent`` is an index into that order."""
        stack, index = [(0, None, 0)], 0
        while stack:
            node, parent, depth = entry = stack.pop()
            yield entry
            for sibling in filter(None, (self.lower[node], self.higher[node])):
                stack.append((sibling, parent, depth))
            if child := self.equal[node]:
                stack.append((child, index, depth + 1))
            index += 1
