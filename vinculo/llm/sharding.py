"""Seeded, uniform shuffling of a table of any size into shards with equal row counts.

The first pass uses a seeded hash to partition rows into buckets that fit in memory. The second
shuffles each bucket with Fisher-Yates. Concatenated, the buckets form a uniformly random
permutation (Rao, 1961; Sandelius, 1962), which is then split into shards. All randomness derives
from the seed and row content, so reruns and task retries are deterministic regardless of input
partitioning.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructField, StructType

from vinculo.llm import arrays
from vinculo.llm.documents import digest, unpack_row
from vinculo.operators.numbering import with_block_offsets
from vinculo.runtime.scratch import materialize

ROW_OVERHEAD_BYTES = 16

_MIN_BUCKETS = 512
# Copies of a heavily duplicated row are split into at most this many chunks per bucket.
_CHUNKS_PER_BUCKET = 16


def shuffle_into_shards(
    df: DataFrame, num_shards: int, *, seed: int = 0, bucket_bytes: int = 32 << 20
) -> DataFrame:
    """Add or overwrite ``shard`` and ``slot``, the contiguous index within it. Both are 0-based.

    Shard row counts differ by at most one. Any schema is supported, and null is treated as a
    regular value. Duplicate rows are all kept and shuffled independently, so the epochs of an
    upsampled document don't end up together. Empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard: {num_shards}")
    records, row_stats = _deduplicate_with_counts(df)
    row_count, total_bytes = row_stats.agg(
        F.sum("copies"), F.sum(col("copies") * col("bytes"))
    ).first()
    num_buckets = max(_MIN_BUCKETS, math.ceil((total_bytes or 0) / bucket_bytes))
    offsets = with_block_offsets(
        _scatter_to_buckets(row_stats, num_buckets, seed)
        .groupBy(col("bucket").alias("block"))
        .agg(F.sum("copies").alias("size"))
    )

    def shuffle_bucket(bucket: pa.Table, bucket_offset: pa.Table) -> pa.Table:
        by_digest = np.argsort(bucket["digest"].to_numpy())
        row_indices = np.repeat(by_digest, bucket["copies"].to_numpy()[by_digest])
        permutation = fisher_yates(
            len(row_indices), seed, bucket_offset["block"][0].as_py()
        )
        positions = bucket_offset["offset"][0].as_py() + np.arange(len(row_indices))
        return pa.table(
            {"row": bucket["row"].take(row_indices[permutation]), "position": positions}
        )

    schema = StructType([records.schema["row"], StructField("position", LongType())])
    shuffled = (
        _scatter_to_buckets(records, num_buckets, seed)
        .groupBy("bucket")
        .cogroup(offsets.groupBy("block"))
        .applyInArrow(shuffle_bucket, schema)
    )
    total_rows = lit(row_count or 1).cast("bigint")
    shard = call_function("div", col("position") * num_shards, total_rows)
    shard_start = call_function(
        "div", shard * total_rows + (num_shards - 1), lit(num_shards)
    )
    return unpack_row(
        shuffled, {"shard": shard.cast("int"), "slot": col("position") - shard_start}
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to a new ``path``, and return the written rows.

    Each file is sorted by ``slot``, so readers can restore a shard's order by merging its files.
    """
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.parquet(path, partitionBy="shard", compression="zstd")
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def fisher_yates(count: int, *seeds: int) -> list[int]:
    """Return a uniformly random permutation of ``range(count)``."""
    swap_indices = arrays.random_uint64(count, *seeds) % np.arange(
        1, count + 1, dtype=np.uint64
    )
    permutation = list(range(count))
    for i, j in enumerate(swap_indices.tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _deduplicate_with_counts(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return distinct rows with ``digest``, ``bytes`` and ``copies``, and those stats materialized.

    Full rows are grouped only if a digest is duplicated, so a table of unique rows is shuffled
    only once.
    """
    values = [col("row")[name].cast("string") for name in df.columns]
    row_bytes = sum(
        (zeroifnull(octet_length(value)) for value in values), ROW_OVERHEAD_BYTES
    )
    records = df.select(struct("*").alias("row")).select(
        "row",
        digest(*values),
        row_bytes.alias("bytes"),
        lit(1).cast("bigint").alias("copies"),
    )
    row_stats = materialize(records.drop("row"))
    if row_stats.groupBy("digest").count().filter(col("count") > 1).isEmpty():
        return records, row_stats
    records = materialize(records.groupBy("digest", "bytes", "row").count())
    records = records.withColumnRenamed("count", "copies")
    return records, records.drop("row")


def _scatter_to_buckets(records: DataFrame, num_buckets: int, seed: int) -> DataFrame:
    copies = col("copies")
    num_chunks = least(copies, lit(num_buckets * _CHUNKS_PER_BUCKET))
    return records.withColumn(
        "parcel", explode(sequence(lit(0), num_chunks - 1))
    ).withColumns(
        {
            "bucket": pmod(xxhash64(lit(seed), "digest", "parcel"), lit(num_buckets)),
            "copies": call_function("div", copies + col("parcel"), num_chunks),
        }
    )
