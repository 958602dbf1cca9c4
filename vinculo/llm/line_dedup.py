"""Deduplicate runs of lines within and across documents, keeping the first occurrence.

Each line is hashed to a 64-bit id. A unique line can't be part of a repeat, so documents are split
into *sequences* of consecutive non-unique lines, and identical sequences are deduplicated up front.
A suffix array is built over the distinct sequences, in which all occurrences of a run form a
longest-common-prefix interval. The deepest interval in which a position is not the earliest gives
the maximal run repeated there. Only texts that contain such a run are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    min_by,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from vinculo.llm.documents import DOCUMENT_KEY, digest, unpack_row, join_doc_results
from vinculo.llm.expressions import let
from vinculo.llm.lcp_intervals import find_longest_earlier_matches
from vinculo.llm.spreading import add_salt, with_key_totals
from vinculo.llm.suffix_array import build_suffix_array
from vinculo.operators.joins import join_on
from vinculo.runtime.scratch import materialize


def remove_repeated_lines(docs: DataFrame, min_run_chars: int = 0) -> DataFrame:
    """Remove from ``text`` every run of whole lines that also starts at an earlier position.

    Adds or replaces ``repeated_runs`` (all maximal repeated runs) and ``removed_runs`` (the
    contiguous ranges removed). Each has a zero-based ``first_line`` and a count of ``lines``. To
    protect source code or layout, runs shorter than ``min_run_chars`` code points are preserved,
    counting one per line ending. ``n_spared_lines`` counts the repeated lines preserved this way,
    and ``n_removed_lines`` the lines removed.

    Lines are split on line feeds and compared exactly. Positions are ordered by id, then by line
    number. Null ids sort last, and texts with the same id are ordered by hash. Null or empty text
    is unchanged, and a text with all lines removed becomes empty. Rows with the same id and text
    count as one document and get the same result. Other columns pass through.
    """
    sequences = materialize(_build_line_sequences(materialize(assign_line_ids(docs))))
    corpus_order = struct(isnull("doc_id").alias("nameless"), *DOCUMENT_KEY, "line")
    first_occurrences = materialize(
        sequences.groupBy("sequence")
        .agg(min_by(struct(*sequences.columns), corpus_order).alias("earliest"))
        .select("earliest.*")
    )
    duplicates = join_on(
        sequences,
        first_occurrences,
        [*DOCUMENT_KEY, "line"],
        "left_anti",
        match_nulls=True,
    )
    runs = _find_repeated_runs(first_occurrences).union(
        duplicates.select(*DOCUMENT_KEY, "line", size("symbols"))
    )
    return _remove_runs(
        join_doc_results(docs, _keep_maximal_runs(runs), "text"), min_run_chars
    )


def assign_line_ids(docs: DataFrame) -> DataFrame:
    """Return each ``line`` with its ``id`` and a ``salt`` that avoids skew even for duplicates."""
    lines = (
        docs.filter(col("text") != "")
        .select("doc_id", digest("text"), "text")
        .select(*DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line", "text"))
        .select(*DOCUMENT_KEY, "line", xxhash64("text").alias("id"))
    )
    return add_salt(lines, *DOCUMENT_KEY, "line")


def _build_line_sequences(lines: DataFrame) -> DataFrame:
    """Return each sequence's first ``line``, line ids (``symbols``) and hash (``sequence``)."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("line")
    sorted_lines = sort_array(collect_list(struct("line", "id")))
    return (
        with_key_totals(lines, ["id"], occurrences=(F.sum, lit(1)))
        .filter(col("occurrences") > 1)
        .distinct()
        .withColumn("stretch", col("line") - row_number().over(doc_window))
        .groupBy(*DOCUMENT_KEY, "stretch")
        .agg(F.min("line").alias("line"), sorted_lines["id"].alias("symbols"))
        .select(*DOCUMENT_KEY, "line", xxhash64("symbols").alias("sequence"), "symbols")
    )


def _find_repeated_runs(sequences: DataFrame) -> DataFrame:
    """Return each ``line`` that starts a repeat of an earlier run, with the longest ``matched``."""
    positions = explode(sequence(lit(0), size("symbols") - 1)).alias("position")
    suffixes = (
        build_suffix_array(sequences)
        .join(
            sequences.select(*DOCUMENT_KEY, "sequence", "line", positions),
            ["sequence", "position"],
        )
        .select(
            "place", "lcp", *DOCUMENT_KEY, (col("line") + col("position")).alias("line")
        )
    )
    return find_longest_earlier_matches(suffixes, order=[*DOCUMENT_KEY, "line"]).select(
        *DOCUMENT_KEY, "line", "matched"
    )


def _keep_maximal_runs(runs: DataFrame) -> DataFrame:
    """Collect each document's ``runs`` not contained in another, with ascending starts and ends."""
    end = col("line") + col("matched")
    preceding_window = (
        Window.partitionBy(*DOCUMENT_KEY)
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("reached", zeroifnull(F.max(end).over(preceding_window)))
        .filter(end > col("reached"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            sort_array(collect_list(_make_run_struct(col("line"), end - 1))).alias(
                "runs"
            )
        )
    )


def _remove_runs(docs_with_runs: DataFrame, min_run_chars: int) -> DataFrame:
    text = col("row")["text"]
    runs = coalesce("runs", array())
    removed_lines = col("cut")

    def filter_long_runs(lines: Column) -> Column:
        def meets_min_length(run: Column) -> Column:
            leading_lines = F.slice(
                lines, run["first_line"] + 1, least(run["lines"], lit(min_run_chars))
            )
            return length(array_join(leading_lines, "\n")) + 1 >= min_run_chars

        return F.filter(runs, meets_min_length)

    def join_remaining_lines(lines: Column) -> Column:
        remaining_lines = array_except(sequence(lit(0), size(lines) - 1), removed_lines)
        return array_join(transform(remaining_lines, lambda index: lines[index]), "\n")

    run_starts = array_except(
        removed_lines, transform(removed_lines, lambda line: line + 1)
    )
    run_ends = array_except(
        removed_lines, transform(removed_lines, lambda line: line - 1)
    )
    output_columns = {
        "text": when(size(removed_lines) == 0, text).otherwise(
            let(split(text, "\n"), join_remaining_lines)
        ),
        "n_removed_lines": size(removed_lines),
        "removed_runs": zip_with(run_starts, run_ends, _make_run_struct),
        "repeated_runs": runs,
        "n_spared_lines": size(_expand_runs_to_lines(runs)) - size(removed_lines),
    }
    runs_to_remove = (
        let(split(text, "\n"), filter_long_runs) if min_run_chars > 0 else runs
    )
    return unpack_row(
        docs_with_runs.withColumn("cut", let(runs_to_remove, _expand_runs_to_lines)),
        output_columns,
    )


def _make_run_struct(first: Column, last: Column) -> Column:
    return struct(first.alias("first_line"), (last - first + 1).alias("lines"))


def _expand_runs_to_lines(runs: Column) -> Column:
    """Return the sorted, distinct line numbers covered by maximal runs, which may overlap."""

    def run_end(run: Column) -> Column:
        return run["first_line"] + run["lines"]

    def non_overlapping_lines(run: Column, index: Column) -> Column:
        return sequence(
            greatest(run["first_line"], run_end(get(runs, index - 1))), run_end(run) - 1
        )

    return flatten(transform(runs, non_overlapping_lines))
