"""Equi-joins with optional null-safe matching and handling for skewed join keys."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from vinculo.runtime.scratch import materialize
from vinculo.runtime.sizing import get_broadcast_threshold, is_broadcastable

HOT_KEY_ROWS_CONFIG_KEY = "spark.vinculo.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# Any key outside the top thousand holds under 0.1% of the rows. It is joined unsalted, with the
# same result, and adaptive query execution splits its partition if that is still too large.
_MAX_HOT_KEYS = 1_000
_SAMPLES_PER_HOT_KEY = 100
_MIN_SALTS = 64
# Estimated stored size of a lookup table row. The actual size is checked before any broadcast.
_BYTES_PER_COMMON_KEY = 40


def join_on(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join on shared key columns, keeping one copy of each in its original position.

    Use this when ``rows`` is already aggregated or ``table`` is a fixed dimension table. Use
    ``salted_join`` when ``rows`` may have hot keys.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    condition = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if match_nulls
            else F.col(key) == F.col(alias)
        )
        for key, alias in right_keys.items()
    ]
    joined = rows.join(table.withColumnsRenamed(right_keys), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: str,
    match_nulls: bool = False,
    census: DataFrame | None = None,
) -> DataFrame:
    """Join like ``join_on``, salting any hot keys in ``rows`` to avoid skew.

    The strategy depends on the input sizes. If ``table`` is small, Spark broadcasts it. If ``rows``
    is small, ``table`` is first pruned to the matching keys. If both are large, the rows of each
    hot key are salted with a hash of ``spread_by``, and only the ``table`` rows for those keys are
    replicated across the salts. The salt is deterministic, so a retried task partitions its rows
    the same way as the failed attempt.

    ``census`` is a cheaper DataFrame with the same keys as ``rows``, used to detect hot keys.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot keep the table's unmatched rows: {how}")
    join = partial(join_on, how=how, match_nulls=match_nulls)
    census = rows if census is None else census
    if is_broadcastable(table):
        return join(rows, table, keys)
    if is_broadcastable(census):
        return join(rows, prune_lookup_table(table, census, keys), keys)
    hot_key_loads = estimate_hot_key_loads(census, keys)
    if not hot_key_loads:
        return join(rows, table, keys)

    n_salts = _number_of_salts(keys, hot_key_loads)
    salted = rows.withColumn("_salt", pmod(F.hash(spread_by), n_salts))
    replicated = table.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return join(salted, replicated, [*keys, "_salt"]).drop("_salt")


def split_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    census: DataFrame,
) -> DataFrame:
    """Left join like ``salted_join``, for wide ``rows`` that cost less to scan twice than shuffle.

    When ``table`` is too large to broadcast, the subset for the most frequent keys may still fit.
    Rows with those keys use a broadcast join, and only the rest are shuffled. No remaining key has
    more rows than any of the frequent keys, so the rest need no salting.
    """
    max_keys = get_broadcast_threshold(rows.sparkSession) // _BYTES_PER_COMMON_KEY
    if (
        max_keys >= _MAX_HOT_KEYS
        and not is_broadcastable(table)
        and not is_broadcastable(census)
    ):
        top_keys = materialize(_most_frequent_keys(census, keys, max_keys))
        top_lookup = materialize(
            join_on(top_keys, prune_lookup_table(table, top_keys, keys), keys)
        )
        if is_broadcastable(top_lookup) and not top_lookup.isEmpty():
            broadcast_joined = join_on(
                rows, top_lookup, keys, "inner", match_nulls=True
            )
            remaining = join_on(rows, top_keys, keys, "left_anti", match_nulls=True)
            return broadcast_joined.unionByName(join_on(remaining, table, keys))
    return salted_join(rows, table, keys, spread_by=spread_by, census=census)


def grid_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, splitting keys with a large output across tasks.

    A key's output size is the product of its left and right counts, which can be huge even when
    neither count is. Each key whose product exceeds ``spark.vinculo.hotKeyRows`` is split into a
    grid with about that many pairs per cell. A left row is replicated across one grid row and a
    right row across one grid column, so each pair is produced exactly once.
    """
    threshold = _get_hot_key_threshold(left)
    n_left, n_right = F.col("_left"), F.col("_right")

    def count_buckets(n_rows: Column, n_other_rows: Column) -> Column:
        return ceil(
            n_rows / greatest(lit(math.sqrt(threshold)), threshold / n_other_rows)
        )

    grid_sizes = materialize(
        left.groupBy(*keys)
        .agg(count("*").alias("_left"))
        .join(right.groupBy(*keys).agg(count("*").alias("_right")), list(keys))
        .filter(n_left > threshold / n_right)
        .withColumns(
            {
                "_left": count_buckets(n_left, n_right),
                "_right": count_buckets(n_right, n_left),
            }
        )
    )
    if grid_sizes.isEmpty():
        return join_on(left, right, keys, "inner")

    def assign_cells(rows: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        hashed = rows.withColumn("_row", xxhash64(*rows.columns))
        n_salts, n_replicas = (coalesce(col, lit(1)) for col in (salt_col, replica_col))
        return (
            salted_join(hashed, grid_sizes, keys, spread_by="_row")
            .withColumn(salt_col, pmod("_row", n_salts))
            .withColumn(replica_col, explode(sequence(lit(0), n_replicas - 1)))
            .drop("_row")
        )

    axes = ("_left", "_right")
    joined = join_on(
        assign_cells(left, *axes),
        assign_cells(right, *axes[::-1]),
        [*keys, *axes],
        "inner",
    )
    return joined.drop(*axes)


def prune_lookup_table(
    table: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large ``table`` to the keys in ``rows``, if ``rows`` is small enough to broadcast.

    A left join cannot broadcast its left side, so a small input batch would otherwise shuffle an
    entire national register. Spark also pushes this semi join below the table's own aggregation.
    """
    if is_broadcastable(table) or not is_broadcastable(rows):
        return table
    return join_on(
        table, rows.select(*keys).distinct(), keys, "left_semi", match_nulls=True
    )


def estimate_hot_key_loads(rows: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """By key hash, the rows of each hot key as a multiple of ``spark.vinculo.hotKeyRows``.

    Loads are estimated. A wrong guess changes where rows are joined, never what they join to.
    """
    threshold = _get_hot_key_threshold(rows)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    loads = (
        rows.sample(fraction, seed=0)
        .groupBy(xxhash64(*keys))
        .agg((count("*") / (threshold * fraction)).alias("load"))
    )
    return dict(
        loads.filter(F.col("load") >= 1).orderBy(desc("load")).take(_MAX_HOT_KEYS)
    )


def _most_frequent_keys(
    rows: DataFrame, keys: Sequence[str], max_keys: int
) -> DataFrame:
    """Return up to ``max_keys`` of the most frequent keys that occur more than once.

    Keys with equal counts are included or excluded together. The unpartitioned window runs only
    over the distinct counts, of which there are fewer than sqrt(2n) for n rows.
    """
    counts = materialize(
        rows.groupBy(*keys).agg(count("*").alias("_rows")).filter("_rows > 1")
    )
    cumulative_keys = F.sum("count").over(Window.orderBy(desc("_rows")))
    histogram = counts.groupBy("_rows").count().withColumn("_keys", cumulative_keys)
    return counts.join(
        histogram.filter(F.col("_keys") <= max_keys), "_rows", "left_semi"
    ).select(*keys)


def _get_hot_key_threshold(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_CONFIG_KEY, str(DEFAULT_HOT_KEY_ROWS))
    )


def _number_of_salts(keys: Sequence[str], loads: Mapping[int, float]) -> Column:
    """Return the salt count for each key: at least its load if it is hot, otherwise 1.

    Rounding up to a power of 8 limits the expression to a few set lookups.
    """
    tiers = defaultdict(list)
    for key_hash, load in loads.items():
        tiers[max(_MIN_SALTS, 8 ** math.ceil(math.log(load, 8)))].append(key_hash)
    tier_cases = (when(xxhash64(*keys).isin(hashes), n) for n, hashes in tiers.items())
    return coalesce(*tier_cases, lit(1))
