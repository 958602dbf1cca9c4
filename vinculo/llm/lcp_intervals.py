"""Find maximal repeats from the longest-common-prefix (LCP) intervals of a distributed suffix array.

LCP intervals are nested and are closed bottom-up (Abouelhoda et al., 2004). Each is represented by
its earliest suffix. When two merge, the later representative's match length is their common prefix
length, and the earlier one represents the merged interval. Each task closes all intervals within
one block of the array. Suffixes that remain open, at most two per depth, are passed on to a much
larger block in the next round.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, shiftright

from vinculo.operators.aggregates import union_by_name
from vinculo.runtime.scratch import materialize


def find_longest_earlier_matches(
    suffixes: DataFrame, order: Sequence[str], block_bits: int = 10
) -> DataFrame:
    """Return suffixes that share a prefix with an earlier one, with the longest length ``matched``.

    ``suffixes`` must be a complete suffix array with ``place`` and ``lcp`` columns. Sorting by the
    ``order`` columns, with nulls last, defines which suffix is earlier.
    """

    def close_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([(name, "ascending") for name in order])
        ranks = block["place"].to_numpy()
        lcps = block["lcp"].to_pylist()
        match_lengths = _close_intervals(
            ranks.argsort().tolist(), lcps, block["is_last"][0].as_py()
        )
        columns = dict(zip(block.column_names, block.columns))
        return pa.table(columns | {"lcp": lcps, "matched": match_lengths}, block.schema)

    open_suffixes = suffixes.withColumns(
        {"block": col("place"), "matched": lit(None).cast("int")}
    )
    levels, is_last_level = [], False
    while True:
        blocks = open_suffixes.withColumns(
            {"block": shiftright("block", block_bits), "is_last": lit(is_last_level)}
        )
        levels.append(
            materialize(
                blocks.groupBy("block").applyInArrow(close_block, blocks.schema)
            )
        )
        if is_last_level:
            return (
                union_by_name(*levels)
                .filter(col("matched") > 0)
                .drop("block", "is_last", "lcp")
            )
        open_suffixes = levels[-1].filter(isnull("matched"))
        is_last_level = open_suffixes.filter(col("block") >= 1 << block_bits).isEmpty()


def _close_intervals(
    sorted_suffixes: list[int], lcps: list[int], is_last_level: bool
) -> list[int | None]:
    """Return each suffix's match length, or None if still open. Lower indices are earlier suffixes.

    Updates ``lcps`` in place so that each open suffix holds its LCP with the previous open suffix.
    """
    match_lengths, stack = [None] * len(lcps), []

    def close_down_to(depth: int) -> None:
        while len(stack) > 1 and lcps[stack[-1]] >= max(depth, lcps[stack[-2]]):
            right, left = stack.pop(), stack.pop()
            earlier, later = sorted((left, right))
            match_lengths[later], lcps[earlier] = lcps[right], lcps[left]
            stack.append(earlier)

    for suffix in sorted_suffixes:
        close_down_to(lcps[suffix])
        stack.append(suffix)
    if is_last_level:
        close_down_to(0)
    return match_lengths
