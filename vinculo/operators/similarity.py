"""An exact Jaccard similarity join between word sets that avoids comparing all pairs.

Two sets of known sizes are similar if and only if they share a minimum number of words. Short sets
are therefore joined on their subsets of that size: every joined pair is a match, however frequent
its words are. Long sets have too many subsets and use prefix filtering instead (Bayardo et al.,
"Scaling Up All Pairs Similarity Search", 2007): similar sets share one of their rarest words.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from vinculo.operators.aggregates import union_by_name
from vinculo.operators.joins import grid_join, salted_join
from vinculo.runtime.scratch import materialize

# Sets up to this size have at most a few hundred signatures.
MAX_SHORT_SET_SIZE = 8

_LEFT, _RIGHT = "left", "right"
_SUBSET_RULES_SCHEMA = pa.schema(
    {
        "side": pa.string(),
        "size": pa.int32(),
        "sizes": pa.string(),
        "places": pa.list_(pa.int32()),
    }
)


def match_similar_word_sets(
    left: DataFrame, right: DataFrame, block_keys: Sequence[str], threshold: float
) -> DataFrame:
    """Return all pairs of sets with equal, non-null ``block_keys`` and similarity >= ``threshold``.

    Both sides have a sorted array of distinct ``words``. The result has the ``block_keys`` columns,
    ``left_words``, ``right_words`` and ``similarity``. Each side is deduplicated first, so
    duplicate sets add no join cost.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must be above 0 and at most 1: {threshold}")
    combined = union_by_name(
        left.select(*block_keys, "words", lit(_LEFT).alias("side")),
        right.select(*block_keys, "words", lit(_RIGHT).alias("side")),
    )
    sets = materialize(combined.distinct().withColumn("size", F.size("words"))).filter(
        "size > 0"
    )

    size_class = least("size", lit(MAX_SHORT_SET_SIZE + 1))
    size_classes = sets.select("side", size_class).distinct().collect()
    pairs = _match_short_sets(sets, block_keys, threshold, size_classes)
    if any(size > MAX_SHORT_SET_SIZE for _, size in size_classes):
        pairs = union_by_name(
            pairs, _find_long_set_candidates(sets, block_keys, threshold)
        )

    overlap = F.size(array_intersect("left_words", "right_words"))
    similarity = overlap / (F.size("left_words") + F.size("right_words") - overlap)
    return pairs.withColumn("similarity", similarity).filter(
        col("similarity") >= threshold
    )


def _match_short_sets(
    sets: DataFrame,
    block_keys: Sequence[str],
    threshold: float,
    size_classes: Sequence[tuple[str, int]],
) -> DataFrame:
    """Return the matching pairs in which both sets are short."""
    sizes_by_side = [
        [
            size
            for side, size in size_classes
            if side == target_side and size <= MAX_SHORT_SET_SIZE
        ]
        for target_side in (_LEFT, _RIGHT)
    ]
    rules = [
        {"side": side, "size": size, "sizes": f"{n},{m}", "places": indices}
        for n, m in product(*sizes_by_side)
        if (overlap := _required_overlap(n, m, threshold))
        for side, size in ((_LEFT, n), (_RIGHT, m))
        for indices in combinations(range(size), overlap)
    ]
    rules_df = sets.sparkSession.createDataFrame(
        pa.Table.from_pylist(rules, _SUBSET_RULES_SCHEMA)
    )
    subset = transform("places", lambda i: col("words")[i])
    # Safe to broadcast: MAX_SHORT_SET_SIZE limits the rules to a few thousand rows.
    signatures = sets.join(broadcast(rules_df), ["side", "size"]).withColumn(
        "signature", xxhash64("sizes", subset)
    )
    return (
        _join_on_signatures(signatures, [*block_keys, "signature"], "words")
        .drop("signature")
        .distinct()
    )


def _find_long_set_candidates(
    sets: DataFrame, block_keys: Sequence[str], threshold: float
) -> DataFrame:
    """Return candidate pairs with at least one long set: a superset of the matching ones."""
    # Identify each set by a digest, so a long set isn't copied for each of its words.
    sets = sets.filter(col("size") / (MAX_SHORT_SET_SIZE + 1) >= threshold).withColumn(
        "set", struct(unhex(sha2(to_json("words"), 256)).alias("digest"), "size")
    )
    set_words = sets.select(*block_keys, "side", "set", explode("words").alias("word"))
    n_pairs = count_if(_is_side(_LEFT)).cast("double") * count_if(_is_side(_RIGHT))
    word_costs = set_words.groupBy(*block_keys, "word").agg(n_pairs.alias("cost"))
    rarest_first = sort_array(collect_list(struct("cost", "word")))["word"]
    size = col("set.size")
    # A word is in the prefix if it and the more frequent words could still reach the threshold.
    prefix = F.filter(rarest_first, lambda _, i: (size - i) / size >= threshold)
    prefixes = materialize(
        salted_join(
            set_words, word_costs, [*block_keys, "word"], "inner", spread_by="set"
        )
        .groupBy(*block_keys, "side", "set")
        .agg(prefix.alias("prefix"))
        .select(*block_keys, "side", "set", explode("prefix").alias("word"))
    )

    # Include left_is_long in the join key, so a short right set joins only to long left sets.
    is_long = size > MAX_SHORT_SET_SIZE
    right_flags = when(is_long, lit([True, False])).otherwise(lit([True]))
    left_is_long = explode(when(_is_side(_LEFT), array(is_long)).otherwise(right_flags))
    signatures = prefixes.withColumn("left_is_long", left_is_long)
    size_cols = ("left_set.size", "right_set.size")
    pairs = (
        _join_on_signatures(signatures, [*block_keys, "word", "left_is_long"], "set")
        .filter(least(*size_cols) / greatest(*size_cols) >= threshold)
        .drop("word", "left_is_long")
        .distinct()
    )
    for side, other_side in ((_LEFT, _RIGHT), (_RIGHT, _LEFT)):
        words = _select_side(sets, side, block_keys, "set", "words")
        keys = [*block_keys, f"{side}_set"]
        pairs = salted_join(
            materialize(pairs), words, keys, "inner", spread_by=f"{other_side}_set"
        )
    return pairs.drop("left_set", "right_set")


def _required_overlap(n: int, m: int, threshold: float) -> int | None:
    """Return the minimum overlap for sets of sizes ``n`` and ``m`` to match, or None if none does."""
    valid_overlaps = (
        k for k in range(1, min(n, m) + 1) if k / (n + m - k) >= threshold
    )
    return next(valid_overlaps, None)


def _join_on_signatures(
    signatures: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    left, right = (
        _select_side(signatures, side, keys, value_col) for side in (_LEFT, _RIGHT)
    )
    return grid_join(left, right, keys)


def _select_side(
    df: DataFrame, side: str, keys: Sequence[str], *value_cols: str
) -> DataFrame:
    return df.filter(_is_side(side)).select(
        *keys, *(col(c).alias(f"{side}_{c}") for c in value_cols)
    )


def _is_side(side: str) -> Column:
    return col("side") == side
