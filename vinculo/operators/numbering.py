"""Consecutive row numbers in a given order, without a single-partition sort.

The order column is a unique 64-bit integer. Its high bits form a block ID, so block size is bounded
regardless of the gaps, sign or distribution of the values. Rows are numbered within their block and
offset by the total size of all preceding blocks. No boundaries are sampled, so the numbering is
deterministic across plan re-evaluations and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    shiftright,
    spark_partition_id,
    struct,
)

from vinculo.functions.text import as_column
from vinculo.runtime.scratch import materialize, materialize_if_expensive
from vinculo.runtime.sizing import is_broadcastable

# A block has at most 2**14 rows, and a span at most 2**17 blocks.
BLOCK_BITS = 14
_SPAN_BITS = 17

ROWS_PER_RANGE = 500_000


def block_id(order: Column | str) -> Column:
    """Return the block ID of an order value. Block IDs preserve the sort order of the values."""
    return shiftright(as_column(order).cast("bigint"), BLOCK_BITS)


def with_block_offsets(
    blocks: DataFrame, group_cols: Sequence[str] = (), id_bits: int = 64 - BLOCK_BITS
) -> DataFrame:
    """Add each ``block``'s ``offset`` (sum of preceding ``size``) and ``total`` within its group.

    Sparse order values can produce nearly as many blocks as rows. Unless the number of blocks is
    known to be small, they are summed within spans, and the spans are processed recursively as
    blocks. ``id_bits`` is the bit width of the block IDs.
    """
    if id_bits <= _SPAN_BITS or is_broadcastable(blocks, share=0.1):
        group_total = F.sum("size").over(Window.partitionBy(*group_cols))
        return blocks.withColumns(
            {"offset": _cumulative_size_before(group_cols), "total": group_total}
        )

    blocks = blocks.withColumn("_span", shiftright("block", _SPAN_BITS))
    sizes = blocks.groupBy(*group_cols, col("_span").alias("block")).agg(
        F.sum("size").alias("size")
    )
    spans = with_block_offsets(sizes, group_cols, id_bits - _SPAN_BITS)
    return (
        blocks.join(
            spans.drop("size").withColumnRenamed("block", "_span"),
            [*group_cols, "_span"],
        )
        .withColumn(
            "offset", col("offset") + _cumulative_size_before([*group_cols, "_span"])
        )
        .drop("_span")
    )


def number_rows(
    df: DataFrame,
    order: str,
    name: str,
    *,
    start: int = 1,
    census: DataFrame | None = None,
) -> DataFrame:
    """Add the row number column ``name``, counting from ``start`` in ascending ``order``.

    ``census`` is a cheaper DataFrame with the same order values, such as ``df`` before a lookup.
    """
    sizes = _compute_block_sizes(df if census is None else census, order)
    offsets = _compute_block_offsets(sizes).drop("total")
    row_number = F.row_number().over(Window.partitionBy("_block").orderBy(order))
    return (
        df.withColumn("_block", block_id(order))
        .join(offsets, "_block")
        .select(*df.columns, (col("_offset") + row_number + (start - 1)).alias(name))
    )


def number_and_attach(
    df: DataFrame,
    extra_df: DataFrame,
    census: DataFrame,
    order: str,
    name: str,
    *,
    start: int = 1,
) -> DataFrame:
    """Number rows like ``number_rows`` and join the columns of ``extra_df`` in the same shuffle.

    All three DataFrames must have the same ``order`` values. This lets a lookup run on the narrow
    ``census`` while the wide ``df`` is shuffled only once. Each output partition holds one range of
    consecutive numbers, exceeding ``ROWS_PER_RANGE`` by at most one block.
    """
    # Materialize the block sizes, or each level of spans would recount ``census``. Once stored,
    # they are usually small enough to need no spans.
    offsets = materialize(
        _compute_block_offsets(
            materialize_if_expensive(_compute_block_sizes(census, order))
        )
    )
    n_blocks, n_rows = offsets.agg(count("*"), coalesce(F.max("total"), lit(1))).first()
    n_cores = max(2, df.sparkSession.sparkContext.defaultParallelism)
    n_ranges = max(
        1, min(n_blocks, n_cores * math.ceil(n_rows / (n_cores * ROWS_PER_RANGE)))
    )
    range_id = F.expr(f"_offset div {math.ceil(n_rows / n_ranges)}").cast("int")
    ranges = offsets.select("_block", "_offset", range_id.alias("_range"))
    row_number = F.row_number().over(
        Window.partitionBy("_block", "_range").orderBy(order)
    )

    def add_row_numbers(side: DataFrame) -> DataFrame:
        return (
            side.withColumn("_block", block_id(order))
            .join(ranges, "_block")
            .repartitionById(n_ranges, "_range")
            .select(
                *side.columns,
                "_range",
                (col("_offset") + row_number + (start - 1)).alias(name),
            )
        )

    # A shuffle hash join preserves the row order, and the range size bounds its hash table.
    build_side = add_row_numbers(extra_df).drop(order).hint("shuffle_hash")
    joined = add_row_numbers(df).join(build_side, ["_range", name])
    return joined.select(*df.columns, *extra_df.drop(order).columns, name)


def exclusive_prefix_sum(value: Column | str, order: WindowSpec) -> Column:
    """Sum ``value`` over the preceding rows of an ordered window, giving 0 for the first row."""
    preceding = order.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding), lit(0))


def with_prefix_sums(
    df: DataFrame, order: Sequence[Column | str], values: Mapping[str, Column | str]
) -> DataFrame:
    """Add a column for each entry of ``values`` with its exclusive prefix sum in ``order``.

    The ordering may use strings or multiple columns, and must have no ties. A large table is
    range-partitioned and materialized so that all consumers see the same sampled boundaries. Only
    one row per range, and thus per shuffle partition, goes through a single task.
    """

    def prefix_sums(
        exprs: Mapping[str, Column | str], window: WindowSpec
    ) -> dict[str, Column]:
        return {
            name: exclusive_prefix_sum(value, window) for name, value in exprs.items()
        }

    df = materialize_if_expensive(df)
    if is_broadcastable(df):
        return df.withColumns(prefix_sums(values, Window.orderBy(*order)))

    partitioned = materialize(
        df.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .withColumns(
            prefix_sums({name: name for name in values}, Window.orderBy("_range"))
        )
        .select("_range", struct(*values).alias("_offsets"))
    )
    local_sums = prefix_sums(values, Window.partitionBy("_range").orderBy(*order))
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumns(
            {name: col("_offsets")[name] + expr for name, expr in local_sums.items()}
        )
        .drop("_range", "_offsets")
    )


def _compute_block_sizes(df: DataFrame, order: str) -> DataFrame:
    return df.groupBy(block_id(order).alias("block")).agg(count("*").alias("size"))


def _compute_block_offsets(sizes: DataFrame) -> DataFrame:
    return with_block_offsets(sizes).select(
        col("block").alias("_block"), col("offset").alias("_offset"), "total"
    )


def _cumulative_size_before(group: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*group)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - col("size")
