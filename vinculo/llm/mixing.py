"""Mix data sources to target weights using only built-in Spark functions.

Each source first contributes as many full epochs as fit in its token target. The remainder is a
weighted sample without replacement (Efraimidis and Spirakis, 2006): every document gets an
exponential sampling key divided by its quality, and documents are selected in key order until their
cumulative size reaches the remainder.

The cumulative sum never sorts a whole source in one task. Keys are bucketed into ordered bins of
roughly sqrt(n) documents for a source of n, and a document's prefix sum is its bin's offset plus
its prefix sum within the bin. The source table is distributed too, so sources can be as
fine-grained as a single web host. To apply the mix, each row's key is recomputed and compared with
its source's cutoff key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count,
    desc,
    exp,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from vinculo.functions.numbers import is_finite, total
from vinculo.llm.documents import DOCUMENT_KEY, digest
from vinculo.operators.joins import join_on, salted_join
from vinculo.operators.numbering import exclusive_prefix_sum, with_prefix_sums
from vinculo.runtime.scratch import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_MARKUP = r"[!#$%&*<=>@^_{|}~]"
_FULL_LENGTH_BYTES = 300
_QUALITY_RANGE = (1e-9, 1e9)
_REPEATS_PER_BATCH = 1 << 16


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count("text", lit(_WORD))


def prose_quality() -> Column:
    """Return a quality score from 0 to 1 that penalizes very short and markup-heavy texts."""
    length = octet_length("text")
    markup_ratio = try_divide(regexp_count("text", lit(_MARKUP)), length)
    return least(length / _FULL_LENGTH_BYTES, lit(1.0)) * exp(-10 * markup_ratio)


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight``, cycling ``pattern`` in code point order, nulls last."""
    sources = docs.select("source").distinct()
    indexed = with_prefix_sums(sources, [asc_nulls_last("source")], {"place": lit(1)})
    pattern_idx = (col("place") % len(pattern)).cast("int")
    return indexed.select(
        "source", get(lit(list(map(float, pattern))), pattern_idx).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: float = 3.0,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``times`` each document appears in the mix.

    The token budget, ``share`` of all tokens, is split among sources by ``weights`` (``source``,
    ``weight``). Each ``target`` is capped at ``max_epochs`` times the ``source_size``, and the
    excess is redistributed to the other sources by weight. Documents are never split, so a source's
    ``taken`` tokens are within half a document of its target. ``size`` defaults to ``word_count``
    and ``quality`` to ``prose_quality``.

    Null sources and IDs are treated as regular values. A source without a positive weight is not
    sampled, and multiple weights for a source are summed. A null size counts as 0, and documents
    with a null, NaN or negative quality are sampled last. Rows with the same ID, source, text and
    quality are sampled together and returned as one row, with their count in ``rows`` and their
    sampling key in ``draw``. Ties are broken by ID. Other columns are ignored.
    """
    size = word_count() if size is None else size
    keyed = _add_sampling_key(
        docs, quality, seed, greatest(size.cast("bigint"), lit(0)).alias("size")
    )
    units = materialize(
        keyed.groupBy(*DOCUMENT_KEY, "source", "draw").agg(
            count("*").alias("rows"),
            F.max("size").alias("size"),
            F.sum("size").alias("tokens"),
        )
    )
    targets = materialize(_allocate_token_budget(units, weights, share, max_epochs))
    units_with_targets = _join_sources(units, targets)

    epochs = zeroifnull(floor(try_divide("target", "source_size")))
    remainder = col("target") - epochs * col("source_size")
    times = epochs + (col("before") + col("tokens") / 2 < remainder).cast("int")
    return _with_tokens_before(units_with_targets).select(
        *DOCUMENT_KEY,
        "source",
        "rows",
        "size",
        "source_size",
        "target",
        times.cast("int").alias("times"),
        (times * col("tokens")).alias("taken"),
        "draw",
    )


def expand_plan_rows(plan: DataFrame) -> DataFrame:
    """Expand the output of ``plan_mix`` to one row per input row, with ``taken`` per row."""
    # Explode in two steps to keep array sizes bounded for heavily duplicated rows.
    batch_size = lit(_REPEATS_PER_BATCH)
    return (
        plan.withColumn("rows", explode(sequence("rows", lit(1), -batch_size)))
        .withColumn("rows", explode(sequence(lit(1), least("rows", batch_size))))
        .withColumn("taken", col("times") * col("size"))
        .drop("rows")
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    *,
    quality: Column | None = None,
    seed: int = 0,
    **options: Column | float,
) -> DataFrame:
    """Return each row unchanged, repeated zero or more times according to ``plan_mix``.

    The texts are shuffled only if the cutoff table (one row per source) is too large to broadcast.
    """
    plan = plan_mix(docs, weights, quality=quality, seed=seed, **options)
    sort_key = struct("draw", *DOCUMENT_KEY)
    cutoffs = plan.groupBy("source").agg(
        F.max(struct("times", sort_key.alias("key"))).alias("last")
    )
    times = col("last.times") - (sort_key > col("last.key")).cast("int")
    return (
        _join_sources(
            _add_sampling_key(docs, quality, seed, struct("*").alias("row")),
            materialize(cutoffs),
        )
        .withColumn("epoch", explode(array_repeat(lit(0), times)))
        .select("row.*")
    )


def _join_sources(keyed: DataFrame, sources: DataFrame) -> DataFrame:
    """Join rows to their source, salting hot keys by ``draw``, which differs among copies."""
    return salted_join(keyed, sources, ["source"], spread_by="draw", match_nulls=True)


def _add_sampling_key(
    docs: DataFrame, quality: Column | None, seed: int, passthrough_col: Column
) -> DataFrame:
    """Add ``draw``, an exponential sampling key determined only by the row and the seed."""
    min_quality, max_quality = map(lit, _QUALITY_RANGE)
    quality = (prose_quality() if quality is None else quality).cast("double")
    weight = least(
        greatest(nanvl(quality, min_quality), min_quality), max_quality
    ).alias("weight")
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), *DOCUMENT_KEY), 12) + 0.5
    ) / 2.0**52
    keyed = docs.select(
        "doc_id", digest("source", "text"), "source", weight, passthrough_col
    )
    return keyed.withColumn("draw", -log(uniform) / col("weight")).drop("weight")


def _allocate_token_budget(
    units: DataFrame, weights: DataFrame, share: float, max_epochs: float
) -> DataFrame:
    """Allocate the token budget across sources with single-pass water-filling.

    Sources are ordered by when they reach their cap. Each gives a candidate level (tokens per unit
    of weight), assuming exactly the sources before it are capped. The true level is the maximum.
    """
    source_sizes = units.groupBy("source").agg(
        F.sum("tokens").alias("source_size"), count("*").alias("source_units")
    )
    source_weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    valid_weight = when((col("weight") > 0) & is_finite("weight"), col("weight"))
    sources = materialize(
        join_on(source_sizes, source_weights, ["source"], match_nulls=True)
        .withColumn("weight", valid_weight.cast("double"))
        .withColumn(
            "usable", when(isnotnull("weight"), col("source_size")).otherwise(0)
        )
    )
    total_tokens, total_usable = sources.agg(
        total("source_size"), total("usable")
    ).first()

    # Sum in reverse capping order so that tiny weights aren't lost to floating-point rounding.
    token_cap = col("usable") * float(max_epochs)
    ranked = with_prefix_sums(
        sources,
        [desc(token_cap / col("weight")), "source"],
        {"source_number": lit(1), "later_usable": "usable", "later_weight": "weight"},
    )
    capped_tokens = (total_usable - col("usable") - col("later_usable")) * float(
        max_epochs
    )
    candidate_level = (share * total_tokens - capped_tokens) / (
        col("weight") + col("later_weight")
    )
    level = ranked.agg(F.max(candidate_level)).first()[0] or 0.0
    target = least(token_cap, level * col("weight")).alias("target")
    return ranked.select(
        "source", "source_size", "source_units", "source_number", target
    )


def _with_tokens_before(units: DataFrame) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of tokens per source in sampling key order."""
    # Equal-width bins in log space stay balanced regardless of the scale of the quality scores.
    binned = units.withColumn("bin", floor(log("draw") * sqrt("source_units") / 4))
    source_window = Window.partitionBy("source_number").orderBy("bin")
    bin_window = Window.partitionBy("source_number", "bin").orderBy(
        "draw", *DOCUMENT_KEY
    )
    offsets = (
        binned.groupBy("source_number", "bin")
        .agg(F.sum("tokens").alias("tokens"))
        .select(
            "source_number",
            "bin",
            exclusive_prefix_sum("tokens", source_window).alias("offset"),
        )
    )
    return binned.join(offsets, ["source_number", "bin"]).withColumn(
        "before", col("offset") + exclusive_prefix_sum("tokens", bin_window)
    )
