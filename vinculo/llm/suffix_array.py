"""Build a generalized suffix array with longest common prefixes (LCP) over integer sequences.

Prefix doubling (Manber and Myers, 1993) ranks all suffixes by their first ``h`` symbols. The ranks
at ``i`` and ``i + h`` then order them by their first ``2h``. A distributed sort costs far more than
a longer key, so by default each sort combines four ranks and doubles twice (Dementiev et al.,
2008). Only distinct keys are sorted and joined back, so a frequent prefix is a single row. A
sequence is dropped from later levels once the prefix length covers it. LCP values are then computed
from each level's keys, from the last level to the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_position,
    col,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    transform,
    zeroifnull,
    zip_with,
)

from vinculo.operators.aggregates import union_by_name
from vinculo.operators.joins import salted_join
from vinculo.operators.numbering import number_rows
from vinculo.runtime.scratch import materialize


def build_suffix_array(sequences: DataFrame, doublings_per_sort: int = 2) -> DataFrame:
    """Sort all suffixes of ``sequences``, which has a unique ``sequence`` id and ``symbols``.

    Each suffix is keyed by ``sequence`` and ``position``. ``place`` is its contiguous, 0-based
    index in sort order, and ``lcp`` is the length of its common prefix with the preceding suffix.
    A suffix sorts before any that extend it, and ties are broken by sequence id.
    """
    if doublings_per_sort < 1:
        raise ValueError(f"each sort must double at least once: {doublings_per_sort}")
    key_width = 2**doublings_per_sort
    max_length = sequences.agg(F.max(size("symbols"))).first()[0] or 0
    initial_keys = transform(
        "symbols", lambda _, idx: F.slice("symbols", idx + 1, key_width)
    )
    active = sequences.select(
        "sequence", size("symbols").alias("length"), initial_keys.alias("keys")
    ).select(
        "sequence",
        "length",
        posexplode("keys").alias("position", "key"),
        array().cast("array<bigint>").alias("ranks"),
    )

    levels = {1: active}
    finished = []
    step = key_width
    while step < max_length:
        ranked = materialize(_extend_prefix_keys(active, step, key_width))
        finished.append(ranked.filter(col("length") <= step))
        active = levels[step] = ranked.filter(col("length") > step)
        step *= key_width

    # Ranks from different levels aren't comparable, but the per-suffix rank lists are.
    ordered = _add_rank(union_by_name(*finished, active), "ranks", "key", "sequence")
    suffixes = materialize(ordered.select("sequence", "position", "length", "rank"))
    suffix_array = materialize(
        number_rows(suffixes, "rank", "place", start=0).drop("rank")
    )
    return _with_lcp(suffix_array, levels)


def _add_rank(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Add an increasing ``rank``, with gaps, by unique ``sort_cols``. Materialize before use."""
    return df.orderBy(*sort_cols).withColumn("rank", monotonically_increasing_id())


def _extend_prefix_keys(suffixes: DataFrame, step: int, key_width: int) -> DataFrame:
    """Rank the keys covering ``step`` symbols, and build keys covering ``step * key_width``."""
    ranks = materialize(_add_rank(suffixes.select("key").distinct(), "key"))
    hashed_suffixes = suffixes.withColumn("spread", F.hash("sequence", "position"))
    sequence_window = Window.partitionBy("sequence").orderBy("position")
    next_ranks = (
        lead("rank", i * step).over(sequence_window) for i in range(1, key_width)
    )
    return salted_join(
        hashed_suffixes, ranks, ["key"], "inner", spread_by="spread"
    ).select(
        "sequence",
        "length",
        "position",
        array_compact(array("rank", *next_ranks)).alias("key"),
        array_append("ranks", col("rank")).alias("ranks"),
    )


def _with_lcp(suffix_array: DataFrame, levels: dict[int, DataFrame]) -> DataFrame:
    """Add ``lcp`` by matching each suffix against its predecessor in decreasing step sizes."""
    remaining = col("length") - col("position")
    predecessors = suffix_array.select(
        (col("place") + 1).alias("place"),
        col("sequence").alias("other_sequence"),
        col("position").alias("other_position"),
        remaining.alias("other_remaining"),
    )
    pairs = suffix_array.join(predecessors, "place", "left").withColumn("lcp", lit(0))
    for step, level_keys in reversed(levels.items()):
        for side in ("", "other_"):
            key_lookup = level_keys["sequence", "position", "key"].toDF(
                f"{side}sequence", "at", f"{side}key"
            )
            pairs = pairs.withColumn("at", col(f"{side}position") + col("lcp")).join(
                key_lookup, [f"{side}sequence", "at"], "left"
            )
        matches = zip_with(
            "key", "other_key", lambda left, right: left.eqNullSafe(right)
        )
        matched_steps = zeroifnull(
            array_position(array_append(matches, False), False) - 1
        )
        new_lcp = least(
            col("lcp") + matched_steps * step, remaining, zeroifnull("other_remaining")
        )
        pairs = pairs.withColumn("lcp", new_lcp.cast("int")).drop("key", "other_key")
    return pairs.select("sequence", "position", "place", "lcp")
