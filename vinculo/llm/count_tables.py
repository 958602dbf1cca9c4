"""Build hash-partitioned count tables and join exploded keys against them.

Equivalent to ``sum(count) GROUP BY key`` joined back to the input rows. A corpus has several
n-grams per word, so one Spark row per n-gram would shuffle many times the size of the text. Instead,
the rows of one ``owner`` in one hash partition (``part``) are shuffled as a single *run*: sorted
keys and their counts, stored as two compressed columns. A task aggregates a partition's runs into a
count table and joins each run against it.

Keys are unique per owner, so there are no hot keys. When there are more partitions than an owner
can fill, runs would become too small, so bundles of runs are pre-aggregated and then split into
finer partitions.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from vinculo.llm import arrays

# Width of the hash in each key. Higher bits may hold a table ID.
HASH_BITS = 56

_RUN_ARROW_SCHEMA = pa.schema(
    {"owner": "int64", "part": "int64", "keys": "binary", "counts": "binary"}
)
RUN_SCHEMA = from_arrow_schema(_RUN_ARROW_SCHEMA)
_TOTALS_SCHEMA = "owner bigint, part bigint, totals binary"


def partition_into_runs(
    owner: int, keys: np.ndarray, counts: np.ndarray, partition_bits: int
) -> pa.Table:
    """Split sorted, distinct keys into runs by the top ``partition_bits`` bits of the hash."""
    partition_ids = keys >> (HASH_BITS - partition_bits)
    runs = [
        {
            "owner": owner,
            "part": partition_ids[start],
            "keys": _compress_ints(np.diff(keys[start:end], prepend=0)),
            "counts": _compress_ints(counts[start:end]),
        }
        for start, end in pairwise(arrays.run_offsets(partition_ids))
    ]
    return pa.Table.from_pylist(runs, _RUN_ARROW_SCHEMA)


def join_with_totals(runs: DataFrame, partition_bits: list[int]) -> DataFrame:
    """Return the ``totals`` of each run's keys across all owners. See ``decode_totals``.

    ``partition_bits`` lists the hash prefix widths in ascending order, from the current
    partitioning of ``runs`` to one at which a partition fits in memory.
    """
    if len(partition_bits) == 1:
        return runs.groupBy("part").applyInArrow(
            _join_with_partition_totals, _TOTALS_SCHEMA
        )

    def aggregate_and_repartition(bundle: pa.Table) -> pa.Table:
        keys, sums, _ = _build_count_table(bundle)
        return partition_into_runs(
            bundle["bundle"][0].as_py(), keys, sums, partition_bits[1]
        )

    def map_totals_to_runs(bundle: pa.Table, totals: pa.Table) -> pa.Table:
        return _build_totals_table(
            bundle, _build_count_table(bundle)[2], decode_totals(totals)
        )

    bundles_per_partition = 1 << (partition_bits[-1] - partition_bits[0])
    bundle_id = col("part") * bundles_per_partition + pmod(
        xxhash64("owner"), lit(bundles_per_partition)
    )
    bundles = runs.withColumn("bundle", bundle_id).groupBy("bundle")
    totals = join_with_totals(
        bundles.applyInArrow(aggregate_and_repartition, RUN_SCHEMA), partition_bits[1:]
    )
    return bundles.cogroup(totals.groupBy("owner")).applyInArrow(
        map_totals_to_runs, _TOTALS_SCHEMA
    )


def decode_totals(totals: pa.Table) -> np.ndarray:
    """Decompress one owner's totals into a single array, in key order."""
    blobs = totals.sort_by("part")["totals"].to_pylist()
    return np.concatenate([np.empty(0, np.int64), *map(_decompress_ints, blobs)])


def _join_with_partition_totals(runs: pa.Table) -> pa.Table:
    _, sums, row_indices = _build_count_table(runs)
    return _build_totals_table(runs, row_indices, sums)


def _build_count_table(
    runs: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their summed counts, and each run's row indices in that table."""
    keys = [_decompress_ints(blob).cumsum() for blob in runs["keys"].to_pylist()]
    run_starts = np.cumsum([len(run) for run in keys[:-1]], dtype=np.int64)
    keys = np.concatenate(keys)
    order = arrays.stable_order(keys)
    keys = keys[order]
    offsets = arrays.run_offsets(keys)
    row_indices = np.empty(len(keys), np.int32)
    row_indices[order] = arrays.offsets_to_segment_ids(offsets)
    counts = np.concatenate(
        [_decompress_ints(blob) for blob in runs["counts"].to_pylist()]
    )[order]
    return (
        keys[offsets[:-1]],
        np.add.reduceat(counts, offsets[:-1]),
        np.split(row_indices, run_starts),
    )


def _build_totals_table(
    runs: pa.Table, row_indices: list[np.ndarray], sums: np.ndarray
) -> pa.Table:
    totals = pa.array([_compress_ints(sums[indices]) for indices in row_indices])
    return runs.select(["owner", "part"]).append_column("totals", totals)


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time, since their high bytes are nearly all zero."""
    stream = zstandard.ZstdCompressor(level=1).compressobj(8 * len(values))
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, stream.flush()])


def _decompress_ints(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.column_stack(planes).view("<i8").ravel()
