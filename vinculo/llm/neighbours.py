"""Pair each document with its neighbour in ID order, shuffling the texts only once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lag,
    lit,
    sequence,
    struct,
    xxhash64,
)

from vinculo.llm.documents import unpack_row
from vinculo.llm.spreading import get_shuffle_partitions

_RANGES_PER_TASK = 16
# Limits the boundaries sent to every task to 8 MB. At 100 TB, each range holds about 100 MB.
_MAX_RANGES = 1 << 20


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add or replace ``next_text``, the text of the document with the next smaller ID.

    The smallest ID wraps around to the largest. Null IDs sort first, ties are broken by text, and a
    null text is returned as an empty string. A single document is its own neighbour unless its ID
    is null. Other columns pass through.

    IDs are range-partitioned on boundaries sampled by hash. Each boundary document is replicated to
    the start of the next range (the largest wraps to the first), so a window over each range finds
    all pairs.
    """
    boundaries = _compute_range_boundaries(
        docs.select(col("doc_id").cast("bigint")).dropna()
    )

    @arrow_udf("home bigint, is_cut int")
    def assign_range(doc_ids: pa.Array) -> pa.Array:
        ids = doc_ids.fill_null(-(2**63)).to_numpy()
        has_id = np.array(doc_ids.is_valid())
        range_ids = np.searchsorted(boundaries, ids)
        is_boundary = (np.searchsorted(boundaries, ids, "right") > range_ids) & has_id
        return pa.StructArray.from_arrays(
            [range_ids, is_boundary.astype(np.int32)], ["home", "is_cut"]
        )

    partitioned = (
        docs.select(
            struct("*").alias("row"),
            assign_range(col("doc_id").cast("bigint")).alias("at"),
        )
        .withColumn("opens", explode(sequence(lit(0), "at.is_cut")))
        .select(
            "row",
            "opens",
            expr(f"(at.home + opens) % {max(len(boundaries), 1)} AS range"),
        )
        .repartition("range")
    )
    text = coalesce("row.text", lit(""))
    range_window = Window.partitionBy("range").orderBy(
        desc("opens"), "row.doc_id", text
    )
    paired = partitioned.withColumn("next_text", lag(text, 1, "").over(range_window))
    return unpack_row(paired.filter(col("opens") == 0), {"next_text": col("next_text")})


def _compute_range_boundaries(ids: DataFrame) -> np.ndarray:
    count, max_id = ids.agg(F.count("*"), F.max("doc_id")).first()
    if not count:
        return np.empty(0, np.int64)
    step = 1 + count // min(_RANGES_PER_TASK * get_shuffle_partitions(ids), _MAX_RANGES)
    sampled_ids = ids.filter(xxhash64("doc_id") % step == 0).distinct()
    return np.union1d(sampled_ids.toArrow()["doc_id"].to_numpy(), [max_id])
