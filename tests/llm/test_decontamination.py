"""Tests for benchmark leak detection against a reference edit distance implementation."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.builders import make_df
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_documents_from_texts,
    with_conflicting_columns,
)
from vinculo.llm.decontamination import drop_contaminated, mark_leaks
from vinculo.llm.edit_search import PatternSet

BENCHMARK_TEXT = "Which river runs through the old town of Évora, if any?"


def make_benchmark_df(spark, rows):
    return make_df(spark, rows, "item_id bigint, text string")


def min_edit_distance(pattern: str, text: str, anywhere: bool = True) -> int:
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index] + rng.choice(["", "a", "š"]) + text[index + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("error_rate", [0, 0.02, 0.1, 0.3])
def test_search_matches_reference_edit_distance(error_rate):
    rng = random.Random(3)

    # The code points of "a" and "š" have the same low byte.
    def random_text(length: int) -> str:
        return "".join(rng.choices("abš", k=length))

    patterns = [random_text(length) for length in (1, 9, 20, 33, 64, 65, 140)] + [
        "ab" * 15
    ]
    texts = [
        random_text(rng.randrange(9))
        + apply_random_edits(rng, pattern, n_edits)
        + random_text(rng.randrange(9))
        for pattern in patterns
        for n_edits in (
            0,
            1,
            2,
            3,
            len(pattern) // 7,
            len(pattern) // 5,
            len(pattern) // 2,
        )
    ] + ["", patterns[3][:16], patterns[3][16:]]
    expected = {
        (text_idx, pattern_idx): distance
        for text_idx in range(len(texts))
        for pattern_idx in range(len(patterns))
        if (distance := min_edit_distance(patterns[pattern_idx], texts[text_idx]))
        <= len(patterns[pattern_idx]) * error_rate
    }
    joined_text = "".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    matches = list(PatternSet(patterns, error_rate).search(joined_text, offsets))
    assert {
        (text_idx, pattern_idx): match.distance
        for text_idx, pattern_idx, match in matches
    } == expected
    for _, pattern_idx, (distance, start, end) in matches:
        assert (
            min_edit_distance(
                patterns[pattern_idx], joined_text[start:end], anywhere=False
            )
            == distance
        )


@pytest.mark.parametrize("block_chars", [40, 10_000])
def test_locates_leaks_in_edge_case_documents(spark, block_chars):
    reformatted = "WHICH!! river\nruns | through the OLD town of ÉVORA — if any"
    misspelled = "Whch river runs throug the old twn of Évora, if any"
    rows = [
        (1, f"𝒜 {reformatted}?!"),
        (2, "filler " * 200_000 + misspelled),
        (2, "Which river runs through the new port of Faro, if any?"),
        (None, BENCHMARK_TEXT),
        (None, BENCHMARK_TEXT),
        (3, None),
        (4, "yes"),
    ]
    benchmark_df = make_benchmark_df(
        spark,
        [
            (7, BENCHMARK_TEXT),
            (7, BENCHMARK_TEXT),
            (8, None),
            (9, "yes"),
            (None, "?" * 30),
        ],
    )
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    marked_df = mark_leaks(docs_df, benchmark_df, block_chars=block_chars)
    actual = [
        ((row.doc_id, row.text), list(map(tuple, row.leaks)))
        for row in marked_df.collect()
    ]
    assert len(actual) == len(rows)
    assert [dict(actual)[row] for row in rows] == [
        [(7, 0, 2, 2 + len(reformatted), False)],
        [(7, 3, 1_400_000, 1_400_000 + len(misspelled), False)],
        [],
        *[[(7, 0, 0, len(BENCHMARK_TEXT) - 1, False)]] * 2,
        [],
        [(9, 0, 0, 3, True)],
    ]
    assert_columns_preserved(marked_df, "leaks")


def test_leaks_match_reference_edit_distance_across_item_lengths(spark):
    rng = random.Random(41)
    items = ["".join(rng.choices("abcš水", k=length)) for length in range(1, 36)]
    texts = [
        f"c{apply_random_edits(rng, item, n_edits)}b"
        for item in items
        for n_edits in range(3)
    ]
    expected = {
        (doc_id, item_id): distance
        for doc_id in range(len(texts))
        for item_id in range(len(items))
        if (distance := min_edit_distance(items[item_id], texts[doc_id]))
        <= len(items[item_id]) // 10
    }
    marked_rows = mark_leaks(
        make_documents_from_texts(spark, texts),
        make_benchmark_df(spark, enumerate(items)),
    ).collect()
    assert {
        (row.doc_id, leak.item_id): leak.distance
        for row in marked_rows
        for leak in row.leaks
    } == expected


def test_short_items_use_same_error_rate_and_dropping_trivial_matches_is_optional(
    spark,
):
    # The benchmark items and documents are synthetic.
    question = "在标准大气压下纯净水的沸点是多少度"
    items = [
        "Who wrote Evelina I?",
        f"{question}？",
        "photosynthesis",
        "Yes.",
        "日本の首都はどこ？",
    ]
    expected = {
        "Quiz: WHO wrote\nEvelyna I?": [(0, 1, 6, 25, False)],
        f"请问：{question.replace('净', '浄')}。": [(1, 1, 3, 20, False)],
        "On photosynthesis, and photosynthesis": [(2, 0, 3, 17, False)],
        "問題：日本の首都はどこですか": [(4, 0, 3, 14, False)],
        "yes": [(3, 0, 0, 3, True)],
        "Who wrote Evelyn A?": [],
        "日本の首相はどこ？": [],
    }
    docs_df = make_documents_from_texts(spark, expected).coalesce(1)
    items = make_benchmark_df(spark, enumerate(items))
    marked_df = mark_leaks(docs_df, items)
    assert {
        row.text: list(map(tuple, row.leaks)) for row in marked_df.collect()
    } == expected
    for count_trivial, expected_ids in {False: [4, 5, 6], True: [5, 6]}.items():
        rows = drop_contaminated(docs_df, items, count_trivial=count_trivial).collect()
        assert [row.doc_id for row in rows] == expected_ids


def test_drops_only_contaminated_rows(spark):
    docs_df = with_conflicting_columns(
        make_documents_from_texts(spark, [BENCHMARK_TEXT, "clean", None, ""])
    )
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(None, BENCHMARK_TEXT)])
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2, 3]
    assert_columns_preserved(clean_df)


def test_handles_empty_benchmark_or_documents(spark):
    assert (
        drop_contaminated(
            make_documents_from_texts(spark, [BENCHMARK_TEXT]),
            make_benchmark_df(spark, []),
        ).count()
        == 1
    )
    assert mark_leaks(
        make_documents_from_texts(spark, []),
        make_benchmark_df(spark, [(1, BENCHMARK_TEXT)]),
    ).isEmpty()
