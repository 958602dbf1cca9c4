"""Detect and collapse periodic runs of words, which are common in generated and scraped text.

A *basic factor* is a sequence of 1, 2, 4, ... words. Factors of the same length share an ID exactly
when they are equal, and IDs are built by prefix doubling from pairs of half-length IDs (Karp,
Miller and Rosenberg, 1972). Occurrences of a factor within twice its length are evenly spaced, so
the gap to the next occurrence is a candidate period. A run of period q is detected at the first
factor length >= q, at every position where the factor and its next occurrence fit in the run.
Chaining those positions extends the run to its boundaries and reports it once.

Factors that don't repeat are pruned from the dictionary, so ordinary prose finishes after a few
rounds. Factors whose occurrences form one gapless arithmetic progression are pruned too: by the
Fine-Wilf theorem, no run with a longer period contains them. An isolated run therefore finishes
once the factor length reaches its period, however long the run is. Each text is processed by one
task, in O(n log² n) time and about 150 bytes per word, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    coalesce,
    col,
    expr,
    format_string,
    get,
    lit,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from vinculo.llm import arrays, words
from vinculo.llm.documents import sanitize_text, unpack_row

MIN_WORDS = 24
MIN_REPEATS = 3

_RUN_TYPE = pa.struct(dict.fromkeys(["start", "length", "period"], pa.int64()))
_RESULT_TYPE = pa.struct(
    {"runs": pa.list_(_RUN_TYPE), "n_dropped": pa.int64(), "collapsed": pa.string()}
)


def mark_periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: float = MIN_REPEATS
) -> DataFrame:
    """Add or replace ``runs``, ``n_dropped_words`` and ``collapsed``.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal span of at least
    ``min_words`` words that repeats its smallest ``period`` at least ``min_repeats`` times. Its
    zero-based ``start`` and its ``length`` are measured in words. Runs may nest or overlap, and are
    sorted by start, then period. ``collapsed`` is the text with every word after the first period
    of any run removed, along with its preceding whitespace.

    For a text without runs, including a null or empty one, ``collapsed`` equals the text. Rows are
    processed independently, so IDs may be null or duplicated. Other columns pass through.
    """
    if min_repeats < 3:
        raise ValueError(
            f"a run must hold its period at least three times: {min_repeats}"
        )

    @arrow_udf(from_arrow_type(_RESULT_TYPE))
    def find_runs_udf(texts: pa.Array) -> pa.Array:
        chunks = arrays.slice_text_batch(texts)
        return pa.concat_arrays(
            [_find_runs_batch(texts[chunk], min_words, min_repeats) for chunk in chunks]
        )

    rows = docs.select(
        struct("*").alias("row"), find_runs_udf(sanitize_text()).alias("found")
    )
    output_columns = {
        "runs": col("found.runs"),
        "n_dropped_words": col("found.n_dropped"),
        "collapsed": coalesce("found.collapsed", "row.text"),
    }
    return unpack_row(rows, output_columns)


def summarize_runs(marked: DataFrame) -> DataFrame:
    """Return the most repeated run and checksums for each document from ``mark_periodic_runs``.

    Ties go to the first run, and the run's fields are null if the document has none.
    ``collapsed_sha256`` hashes the whitespace-normalized collapsed text, so layout doesn't affect it.
    """
    most_repeated_run = aggregate(
        "runs",
        get("runs", 0),
        lambda best, run: when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best),
    )
    serialized_runs = transform(
        "runs",
        lambda run: format_string("%d,%d,%d\n", *map(run.getField, _RUN_TYPE.names)),
    )
    normalized_text = trim(regexp_replace("collapsed", r"\s{2,}+|[\t-\r]", " "))
    return marked.withColumn("tightest", most_repeated_run).select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "tightest.*",
        expr("1000 * tightest.length div tightest.period").alias("exponent_milli"),
        sha2(array_join(serialized_runs, ""), 256).alias("runs_sha256"),
        sha2(coalesce(normalized_text, lit("")), 256).alias("collapsed_sha256"),
        "n_dropped_words",
    )


def find_runs(symbols: np.ndarray, min_words: int, min_repeats: float) -> np.ndarray:
    """Return the start, length and period of each run in non-negative ``symbols`` as three rows."""
    run_batches = [np.empty((3, 0), np.int64)]
    for factor_len, positions, gaps in _iter_factor_recurrences(symbols):
        is_candidate = (factor_len < 2 * gaps) & (gaps <= factor_len)
        order = np.argsort(positions[is_candidate])
        positions = positions[is_candidate][order]
        gaps = gaps[is_candidate][order]
        chain_offsets = arrays.run_offsets(positions - np.arange(len(positions)), gaps)
        starts = positions[chain_offsets[:-1]]
        periods = gaps[chain_offsets[:-1]]
        lengths = np.diff(chain_offsets) - 1 + factor_len + periods
        is_long_enough = lengths >= np.maximum(min_words, min_repeats * periods)
        run_batches.append(np.stack([starts, lengths, periods])[:, is_long_enough])
    runs = np.hstack(run_batches)
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _iter_factor_recurrences(
    symbols: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each factor length, the positions of recurring factors, and the gaps to their repeats."""
    factor_len = 1
    positions = np.arange(len(symbols))
    keys = symbols
    while len(positions) > 1:
        # The hash mix is bijective and distributes keys uniformly, which is the sort's best case.
        order = arrays.stable_order(arrays.mix(keys.view(np.uint64)).view(np.int64))
        sorted_positions = positions[order]
        recurs = np.diff(keys[order]) == 0
        gaps = np.diff(sorted_positions)
        yield factor_len, sorted_positions[:-1][recurs], gaps[recurs]

        factor_ids = np.zeros(len(symbols) + 1, np.int64)
        factor_ids[sorted_positions] = _assign_factor_ids(recurs, gaps, factor_len)
        positions = positions[
            (factor_ids[positions] > 0) & (factor_ids[positions + factor_len] > 0)
        ]
        keys = (
            factor_ids[positions] * len(factor_ids) + factor_ids[positions + factor_len]
        )
        factor_len = 2 * factor_len


def _assign_factor_ids(
    recurs: np.ndarray, gaps: np.ndarray, factor_len: int
) -> np.ndarray:
    """Assign IDs from 1 to the sorted factors, using 0 for those pruned from the dictionary."""
    breaks_progression = gaps > factor_len
    breaks_progression[1:] |= recurs[:-1] & (gaps[1:] != gaps[:-1])
    factor_ids = np.cumsum(np.append(True, ~recurs))
    keep_mask = np.zeros(factor_ids[-1] + 1, bool)
    keep_mask[factor_ids[1:][recurs & breaks_progression]] = True
    factor_ids *= keep_mask[factor_ids]
    return factor_ids


def _find_runs_batch(texts: pa.Array, min_words: int, min_repeats: float) -> pa.Array:
    tokens = words.tokenize_whitespace(texts, fold_case=False)
    # Prefix each symbol with its text index so that runs cannot cross document boundaries.
    symbols = arrays.offsets_to_segment_ids(tokens.bounds) << 32 | tokens.ids()
    starts, lengths, periods = find_runs(symbols, min_words, min_repeats)
    run_offsets = np.searchsorted(starts, tokens.bounds)
    relative_starts = starts - np.repeat(tokens.bounds[:-1], np.diff(run_offsets))
    runs = pa.StructArray.from_arrays(
        [relative_starts, lengths, periods], fields=list(_RUN_TYPE)
    )

    drop_starts, drop_ends = (
        np.bincount(starts + offset, None, len(symbols) + 1)
        for offset in (periods, lengths)
    )
    drop_mask = np.cumsum(drop_starts - drop_ends)[:-1] > 0
    collapsed = [None] * len(texts)
    n_dropped = np.zeros(len(texts), np.int64)
    for doc_idx in np.flatnonzero(np.diff(run_offsets)):
        doc_slice = slice(*tokens.bounds[doc_idx : doc_idx + 2])
        text_bytes = np.frombuffer(texts[doc_idx].as_buffer(), np.uint8)
        word_ends = (
            tokens.starts[doc_slice]
            + tokens.lengths[doc_slice]
            - tokens.offsets[doc_idx]
        )
        keep_mask = np.repeat(
            np.append(~drop_mask[doc_slice], True),
            np.diff(word_ends, prepend=0, append=len(text_bytes)),
        )
        collapsed[doc_idx], n_dropped[doc_idx] = (
            text_bytes[keep_mask].tobytes(),
            drop_mask[doc_slice].sum(),
        )
    columns = [
        pa.ListArray.from_arrays(run_offsets, runs),
        n_dropped,
        pa.array(collapsed, pa.string()),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_RESULT_TYPE))
