"""Tests that periodic run detection matches a brute-force search over all periods and offsets."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction
from itertools import product
from unittest.mock import patch

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_documents_from_texts,
    with_conflicting_columns,
)
from vinculo.llm import arrays
from vinculo.llm.periodic_runs import find_runs, mark_periodic_runs, summarize_runs

REPEAT_COUNTS = st.integers(1, 4)
# Nested repetitions over a small alphabet.
PERIODIC_SEQUENCES = st.recursive(
    st.lists(st.integers(0, 2), max_size=5),
    lambda inner: st.builds(
        lambda left, right, repeats: (left + right) * repeats,
        inner,
        inner,
        REPEAT_COUNTS,
    ),
    max_leaves=5,
)


def brute_force(
    words: list, min_words: int = 24, min_repeats: float = 3
) -> list[tuple]:
    symbols = np.unique(words, return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // 3 + 1):
        matches = symbols[period:] == symbols[:-period]
        bounds = np.flatnonzero(np.diff(matches, prepend=False, append=False)).reshape(
            -1, 2
        )
        for start, end in bounds[bounds[:, 1] - bounds[:, 0] >= period].tolist():
            min_periods.setdefault((start, end - start + period), period)
    runs = [
        (*span, period)
        for span, period in min_periods.items()
        if span[1] >= max(min_words, min_repeats * period)
    ]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def expected_report(words: list[str]) -> tuple:
    runs = brute_force(words)
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    most_repeated_run = max(
        runs, key=lambda run: Fraction(run[1], run[2]), default=None
    )
    run_stats = (
        (*most_repeated_run, 1_000 * most_repeated_run[1] // most_repeated_run[2])
        if runs
        else (None,) * 4
    )
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in runs)
    collapsed_text = " ".join(
        word for i, word in enumerate(words) if i not in dropped_positions
    )
    digests = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (serialized_runs, collapsed_text)
    )
    return len(runs), *run_stats, *digests, len(dropped_positions)


@settings(deadline=None, max_examples=300)
@given(PERIODIC_SEQUENCES, st.sampled_from([1, 24]), st.sampled_from([3, 4.5]))
def test_finds_every_run_exactly_once(symbols, min_words, min_repeats):
    runs = find_runs(np.array(symbols, np.int64), min_words, min_repeats)
    assert list(zip(*runs.tolist())) == brute_force(symbols, min_words, min_repeats)


def test_finds_outer_and_nested_runs_for_all_short_binary_patterns():
    for pattern in (
        pattern for length in range(1, 10) for pattern in product([0, 1], repeat=length)
    ):
        symbols = [*pattern * 3, 0]
        assert list(zip(*find_runs(np.array(symbols), 1, 3).tolist())) == brute_force(
            symbols, 1
        )


def test_search_stops_at_period_length_for_single_run():
    with patch.object(arrays, "stable_order", wraps=arrays.stable_order) as sort_spy:
        runs = find_runs(np.append([7, 8], np.arange(500_000) % 7), 24, 3)
    assert runs.T.tolist() == [[2, 500_000, 7]] and sort_spy.call_count == 4


def test_report_matches_brute_force_and_runs_do_not_span_documents(spark):
    rng = random.Random(34)
    fibonacci = [["a"], ["a", "A"]]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    word_lists = [
        ["a"] * 23,
        ["a"] * 23,
        ["a"] * 24,
        [],
        fibonacci[-1],
        ["a"] * 30 + ["b"] * 30,
    ]
    for _ in range(80):
        patterns = (
            rng.choices(["a", "é", "a "], k=rng.randrange(20)) for _ in range(4)
        )
        block = [word for pattern in patterns for word in pattern * rng.randrange(6)]
        word_lists.append(block * rng.randint(1, 3))
    texts = [
        "".join(rng.choice([" ", "\n", "\t\r "]) + word for word in words)
        for words in word_lists
    ]
    report_df = summarize_runs(
        mark_periodic_runs(make_documents_from_texts(spark, texts).coalesce(2))
    )
    assert_same_rows(
        report_df.collect(),
        [(i, *expected_report(words)) for i, words in enumerate(word_lists)],
    )


def test_collapsing_runs_preserves_whitespace_in_edge_case_rows(spark):
    block = " ".join(map(str, range(70_000)))
    rows = [
        (None, None),
        (1, ""),
        *[(1, " Title\n\n" + "ha ho  " * 12 + "\nend\n")] * 2,
    ]
    rows.append((2, f"start {block} {block} {block}"))
    marked_df = mark_periodic_runs(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert [
        (list(map(tuple, row.runs)), row.collapsed) for row in marked_df.collect()
    ] == [
        ([], None),
        ([], ""),
        *[([(1, 24, 2)], " Title\n\nha ho  \nend\n")] * 2,
        ([(1, 210_000, 70_000)], f"start {block}"),
    ]
    assert_columns_preserved(marked_df, "runs")
    assert summarize_runs(marked_df).first() == (None, *expected_report([]))
    assert summarize_runs(
        mark_periodic_runs(make_documents_from_texts(spark, []))
    ).isEmpty()
