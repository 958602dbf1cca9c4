"""Extendible hashing directory (Fagin et al., 1979), using only Spark built-in functions.

The directory has one slot per value of a key's first ``depth`` bits (the global depth). A bucket
with a smaller local depth owns several adjacent slots, and thus a contiguous key range. An overfull
bucket splits its slots into two halves. If it has only one slot, the directory doubles first.

Splitting cannot separate rows with the same key, so a bucket with a hot key gets extra ``pages``.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    shiftrightunsigned,
    when,
    zeroifnull,
)

from vinculo.runtime.scratch import materialize

# Broadcast at most 2**22 slots. With one 64 MB page per bucket, that covers 270 TB.
MAX_DEPTH = 22

# Never split a bucket with fewer keys, or two hot keys could double the directory up to MAX_DEPTH.
_MIN_KEYS_TO_SPLIT = 8


class Directory(NamedTuple):
    """``slots`` maps each ``slot`` to its ``bucket`` and that bucket's ``depth`` and ``pages``."""

    depth: int
    slots: DataFrame

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the ``bucket`` for each row's ``key`` and that bucket's number of ``pages``."""
        join_condition = col("slot") == _slot_index(self.depth)
        return df.join(broadcast(self.slots), join_condition).drop("slot", "depth")


def grow_directory(
    key_stats: DataFrame, capacity: int, initial: Directory | None = None
) -> Directory:
    """Build a directory with about ``capacity`` per page from the stored ``load`` of each ``key``.

    A bucket is identified by its first slot. If ``initial`` is given, its buckets are preserved
    unless they are now overfull. Otherwise growth starts at the depth a uniform load would need.
    """
    capped_load = F.sum(
        least("load", lit(math.ceil(capacity / _MIN_KEYS_TO_SPLIT)))
    ).alias("parted")
    if initial is None:
        initial = _create_uniform_directory(
            key_stats.sparkSession,
            (key_stats.agg(capped_load).first()[0] or 0) / capacity,
        )
    depth, slots = initial
    bucket_window = Window.partitionBy("bucket")
    is_overfull = zeroifnull(F.sum("parted").over(bucket_window)) > capacity
    should_split = is_overfull & (col("depth") < MAX_DEPTH)
    n_pages = greatest(ceil(F.sum("load").over(bucket_window) / capacity), lit(1))
    while True:
        slot_loads = key_stats.groupBy(_slot_index(depth).alias("slot")).agg(
            F.sum("load").alias("load"), capped_load
        )
        slots = materialize(
            slots.join(slot_loads, "slot", "left").select(
                "slot", "depth", "bucket", when(~should_split, n_pages).alias("pages")
            )
        )
        max_split_depth = slots.filter(isnull("pages")).agg(F.max("depth")).first()[0]
        if max_split_depth is None:
            return Directory(depth, slots)
        if max_split_depth == depth:
            child_slots = array(2 * col("slot"), 2 * col("slot") + 1)
            depth = depth + 1
            slots = slots.withColumn("slot", explode(child_slots))
        slots = _split_buckets(slots, depth)


def _create_uniform_directory(spark: SparkSession, n_buckets: float) -> Directory:
    depth = min(math.ceil(math.log2(max(n_buckets, 2))), MAX_DEPTH)
    slots = spark.range(1 << depth).selectExpr(
        "id AS slot", f"{depth} AS depth", "id AS bucket"
    )
    return Directory(depth, slots)


def _split_buckets(slots: DataFrame, depth: int) -> DataFrame:
    """Split each bucket whose ``pages`` is null into two."""
    first_slot = expr(f"shiftleft(shiftright(slot, {depth} - depth), {depth} - depth)")
    new_local_depth = col("depth") + isnull("pages").cast("int")
    return slots.withColumn("depth", new_local_depth).withColumn("bucket", first_slot)


def _slot_index(depth: int) -> Column:
    return shiftrightunsigned("key", 64 - depth)
