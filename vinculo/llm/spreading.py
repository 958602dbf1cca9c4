"""Salting to mitigate key skew, and key prefiltering to keep most texts out of shuffles."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from vinculo.runtime.scratch import materialize

_MIN_SALTS = 64
_FILTER_WORDS = 1 << 21


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def add_salt(df: DataFrame, *id_cols: Column | str) -> DataFrame:
    """Add a ``salt`` hashed from ``id_cols``, to distribute each key's rows across all tasks."""
    n_salts = max(_MIN_SALTS, get_shuffle_partitions(df))
    return df.withColumn("salt", pmod(F.hash(*id_cols), lit(n_salts)))


def with_key_totals(
    df: DataFrame,
    keys: Sequence[str],
    **aggregations: tuple[Callable[..., Column], Column | str],
) -> DataFrame:
    """Add per-key aggregates (``sum``, ``min`` or ``max``) to rows salted with ``add_salt``.

    Partial aggregates are computed per key and salt, combined in a window over the key, and joined
    back on both. This handles any number of hot keys without having to detect them, and a rare key
    still produces only one row.
    """
    key_window = Window.partitionBy(*keys)
    agg_exprs = (
        agg_fn(agg_fn(value)).over(key_window).alias(name)
        for name, (agg_fn, value) in aggregations.items()
    )
    return df.join(df.groupBy(*keys, "salt").agg(*agg_exprs), [*keys, "salt"])


class KeyFilter:
    """Bloom-style filter that flags, without a shuffle, the rows whose key may be in a table.

    The bitmap has at most ``_FILTER_WORDS`` rows, which bounds the broadcast size. Beyond a few
    hundred million keys it saturates and false positives rise, but there are no false negatives.
    """

    def __init__(self, df: DataFrame, *keys: str) -> None:
        self._word = pmod(xxhash64(*keys), lit(_FILTER_WORDS))
        self._bit = call_function("shiftleft", lit(1).cast("bigint"), F.hash(*keys))
        by_word = df.groupBy(self._word.alias("_word"))
        self._bitmap = materialize(by_word.agg(bit_or(self._bit).alias("_bits")))

    def mark(self, df: DataFrame) -> DataFrame:
        """Add ``suspect``, which is false only if the row's key is definitely not in the table."""
        joined = df.join(broadcast(self._bitmap), col("_word") == self._word, "left")
        is_set = zeroifnull("_bits").bitwiseAND(self._bit) != 0
        return joined.withColumn("suspect", is_set).drop("_word", "_bits")
