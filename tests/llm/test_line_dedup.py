"""Tests for suffix array construction and line deduplication against brute-force references."""

from __future__ import annotations

import random
from collections import Counter
from os.path import commonprefix

import pytest

from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_documents_from_texts,
    with_conflicting_columns,
)
from tests.shuffles import traffic
from vinculo.llm.lcp_intervals import find_longest_earlier_matches
from vinculo.llm.line_dedup import assign_line_ids, remove_repeated_lines
from vinculo.llm.suffix_array import build_suffix_array


def make_sequences() -> list[list[int]]:
    rng = random.Random(14)
    sequences = [
        rng.choices([-1, 2], k=length) for length in (1, 2, 3, 4, 5, 8, 16, 17, 25)
    ]
    return sequences + [
        [],
        [2] * 30,
        sequences[-1],
        sequences[-1][3:],
        sequences[-1][:-1],
    ]


def reference_suffix_array() -> list[tuple]:
    """Return the sequence id, position, rank and longest common prefix length of each suffix."""
    suffixes = sorted(
        (symbols[start:], seq_id, start)
        for seq_id, symbols in enumerate(make_sequences())
        for start in range(len(symbols))
    )
    return [
        (
            seq_id,
            start,
            rank,
            len(commonprefix([suffix, suffixes[rank - 1][0]])) if rank else 0,
        )
        for rank, (suffix, seq_id, start) in enumerate(suffixes)
    ]


@pytest.mark.parametrize("doublings", [1, 2])
def test_suffix_array_and_lcp_match_reference(spark, doublings):
    sequences_df = make_df(
        spark, enumerate(make_sequences()), "sequence bigint, symbols array<bigint>"
    )
    assert_same_rows(
        build_suffix_array(sequences_df, doublings).collect(), reference_suffix_array()
    )


@pytest.mark.parametrize("block_bits", [3, 14])
def test_lcp_intervals_find_longest_earlier_matches_across_blocks(spark, block_bits):
    suffixes = {
        (seq_id, start): symbols[start:]
        for seq_id, symbols in enumerate(make_sequences())
        for start in range(len(symbols))
    }
    longest_matches = {
        key: max(
            len(commonprefix([suffix, suffixes[other_key]])) * (other_key < key)
            for other_key in suffixes
        )
        for key, suffix in suffixes.items()
    }
    suffix_array_df = make_df(
        spark,
        reference_suffix_array(),
        "sequence int, position int, place bigint, lcp int",
    )
    matches_df = find_longest_earlier_matches(
        suffix_array_df, ["sequence", "position"], block_bits
    )
    assert_same_rows(
        matches_df["sequence", "position", "matched"].collect(),
        [
            (*key, match_length)
            for key, match_length in longest_matches.items()
            if match_length
        ],
    )


def brute_force(texts: list[str], min_run_chars: int) -> list[tuple]:
    """Return the id, deduplicated text, maximal repeated runs and spared line count of each text.

    A repeated line is spared if every repeated run containing it is shorter than ``min_run_chars``.
    """
    seen, results = set(), []
    for doc_id, lines in enumerate(
        tuple(text.split("\n") if text else ()) for text in texts
    ):
        repeated_runs, removed = [], set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = lines[start:end]
                if run in seen:
                    repeated_runs.append(set(range(start, end)))
                    removed |= (
                        repeated_runs[-1]
                        if len("".join(run)) + len(run) >= min_run_chars
                        else set()
                    )
                seen.add(run)
        maximal_runs = [
            (min(span), len(span))
            for span in repeated_runs
            if not any(span < other for other in repeated_runs)
        ]
        deduped_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        results.append(
            (
                doc_id,
                deduped_text,
                maximal_runs,
                len(set().union(*repeated_runs) - removed),
            )
        )
    return results


@pytest.mark.parametrize("spare_below", [0, 11])
def test_reports_maximal_runs_and_removes_later_occurrences(as_if_large, spare_below):
    rng = random.Random(15)

    def random_line() -> str:
        return rng.choice(
            ["", "}", "é", "else", "pass", "a long enough line", f"{rng.random()}"]
        )

    texts = [
        "\n".join(random_line() for _ in range(rng.randrange(1, 16)))
        for _ in range(120)
    ]
    texts += [texts[3], texts[4] + "\n", "x\n" * 12]
    result_rows = remove_repeated_lines(
        make_documents_from_texts(as_if_large, texts), spare_below
    ).collect()
    actual = [
        (*row[:2], list(map(tuple, row.repeated_runs)), row.n_spared_lines)
        for row in result_rows
    ]
    assert_same_rows(actual, brute_force(texts, spare_below))


def test_removes_short_repeated_lines_at_any_frequency_without_shuffling_other_texts(
    spark,
):
    # Synthetic data: two repeated footers, each placed between unique lines.
    footers = ["Subscribe to our mailing list!"] * 300 + [
        "All rights reserved by the author."
    ] * 2
    texts = [f"head {n}\n{footer}\ntail {n}" for n, footer in enumerate(footers)]
    expected = [
        text if n % 300 == 0 else f"head {n}\ntail {n}" for n, text in enumerate(texts)
    ]
    unique_texts = [random.Random(n).randbytes(100_000).hex() for n in range(20)]
    with traffic(spark) as metrics:
        result_df = remove_repeated_lines(
            make_documents_from_texts(spark, texts + unique_texts)
        )
        assert_same_rows(
            result_df["doc_id", "text"].collect(), enumerate(expected + unique_texts)
        )
    assert metrics["shuffled_bytes"] < 400_000


def test_lines_of_duplicate_documents_are_spread_across_all_salts(spark):
    salt_counts = Counter(
        row.salt
        for row in assign_line_ids(
            make_documents_from_texts(spark, ["same"] * 6_400)
        ).collect()
    )
    assert len(salt_counts) == 64 and max(salt_counts.values()) < 150


def test_output_is_deterministic_for_edge_case_rows(spark):
    long_line, short_line = "a" * 1_000_000, "b" * 49
    rows = [
        (None, long_line),
        (2, f"own\n{long_line}\n{short_line}\nmiddle\n{short_line}"),
        *[(1, f"{long_line}\n{short_line}")] * 2,
        (3, None),
        (4, ""),
        (5, ""),
    ]
    result_df = remove_repeated_lines(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    actual = result_df["doc_id", "text", "n_removed_lines", "removed_runs"].collect()
    assert_same_rows(
        [(*row[:3], list(map(tuple, row.removed_runs))) for row in actual],
        [(None, "", 1, [(0, 1)]), (2, "own\nmiddle", 3, [(1, 2), (4, 1)])]
        + [(*row, 0, []) for row in rows[2:]],
    )
    assert_columns_preserved(result_df)


def test_empty_input_returns_empty_output(spark):
    assert remove_repeated_lines(make_documents_from_texts(spark, [])).isEmpty()
