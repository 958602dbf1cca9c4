"""Split oversized clusters of similar documents by prefix filtering, without losing a match.

Each shingle set is sorted by ascending frequency within its cluster. The overlap of two sets is
bounded by the number of shingles that either has left from their first common shingle. A pair can
therefore reach the threshold only if that shingle is in the prefix of both sets, with a shorter
prefix for the smaller set (Xiao et al., 2008). Pages that share a template but too little else have
no prefix shingle in common and are never compared. The cost is linear in the number of shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lit,
    log2,
    row_number,
    when,
    xxhash64,
)

from vinculo.llm import arrays
from vinculo.llm.shingles import build_shingle_sets
from vinculo.llm.spreading import add_salt, with_key_totals
from vinculo.runtime.scratch import materialize

_SHINGLE_KEY = ("group", "shingle")
# Floating-point rounding must not exclude a pair exactly at the threshold.
_EPSILON = 1e-9


def split_groups_by_prefix(
    members: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return new (``group``, ``doc_id``) rows covering every matching pair with a ``loose`` member.

    ``members`` has the columns ``group``, ``doc_id``, ``loose`` and ``payload`` (the text).
    """
    threshold -= _EPSILON
    size = col("size")
    remaining = col("left")
    overlap_ratio = threshold / (1 + threshold)
    shingles = add_salt(
        materialize(_explode_shingles(members, shingle_words)), "member"
    )
    by_frequency_desc = Window.partitionBy("member").orderBy(desc("holders"), "shingle")
    prefixes = materialize(
        with_key_totals(shingles, _SHINGLE_KEY, holders=(F.sum, lit(1)))
        .filter(col("holders") > 1)
        .withColumn("left", row_number().over(by_frequency_desc))
        .filter(remaining >= threshold * size)
    )
    min_size = col("smallest")
    candidates = materialize(
        with_key_totals(
            prefixes,
            _SHINGLE_KEY,
            smallest=(F.min, when(remaining >= 2 * overlap_ratio * size, size)),
        ).filter((size >= min_size) & (remaining >= overlap_ratio * (size + min_size)))
    )
    aggregations = {
        "count": (F.sum, lit(1)),
        "first": (F.min, "doc_id"),
        "open": (F.max, "loose"),
    }
    # Near-duplicates share many prefix shingles. Merge similarly sized groups with the same first
    # member to avoid shuffling their texts once per shingle.
    merged_group = xxhash64("group", "first", floor(log2("count"))).alias("group")
    return (
        with_key_totals(candidates, _SHINGLE_KEY, **aggregations)
        .filter((col("count") > 1) & col("open"))
        .select(merged_group, "doc_id")
        .distinct()
    )


def _explode_shingles(members: DataFrame, shingle_words: int) -> DataFrame:
    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in map(
                batch.__getitem__, arrays.slice_text_batch(batch["payload"])
            ):
                hashes, offsets = build_shingle_sets(chunk["payload"], shingle_words)
                row_indices = arrays.offsets_to_segment_ids(offsets)
                exploded = chunk.drop_columns("payload").take(row_indices)
                with_size = exploded.append_column(
                    "size", pa.array(np.diff(offsets)[row_indices])
                )
                yield with_size.append_column(
                    "shingle", pa.array(hashes.view(np.int64))
                )

    member_id = xxhash64("doc_id", "payload").alias("member")
    schema = (
        "group long, doc_id long, member long, loose boolean, size long, shingle long"
    )
    return members.select("group", "doc_id", member_id, "loose", "payload").mapInArrow(
        explode_batches, schema
    )
