"""Tests for Stupid Backoff scoring against an in-memory reference model."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_documents_from_texts,
    random_words,
    with_conflicting_columns,
)
from vinculo.llm.lm_scoring import StupidBackoff, score_documents


def tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\W_]+", (text or "").lower()))


def count_ngrams(text: str | None, order: int) -> Counter:
    """Count n-grams up to length ``order``. The empty n-gram holds the total word count."""
    words = tokenize(text)
    ends = range(1, len(words) + 1)
    return Counter(
        words[end - n : end] for end in ends for n in range(min(end, order) + 1)
    )


def backoff_score(ngram: tuple, counts: Counter) -> float:
    if not ngram:
        return 1 / (counts[()] + 1)
    return (
        counts[ngram] / counts[ngram[:-1]]
        if counts[ngram]
        else 0.4 * backoff_score(ngram[1:], counts)
    )


def expected_row(
    doc_id: int | None, text: str | None, counts: Counter, order: int
) -> tuple:
    words = tokenize(text)
    ngrams = (words[max(end - order, 0) : end] for end in range(1, len(words) + 1))
    log_score = math.fsum(math.log10(backoff_score(ngram, counts)) for ngram in ngrams)
    oov_count = sum(not counts[(word,)] for word in words)
    return (
        doc_id,
        len(words),
        oov_count,
        log_score,
        10 ** (-log_score / len(words)) if words else None,
    )


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(8)
    rows = [
        (doc_id, " ".join(random_words(rng, rng.randrange(60), 14)))
        for doc_id in range(40)
    ]
    long_text = " ".join(random_words(rng, 30_000, 60))
    return rows + [
        rows[0],
        (None, "W1, w2!"),
        (50, None),
        (51, "?!"),
        (52, "Été"),
        (53, long_text),
    ]


@pytest.mark.parametrize(
    "model",
    [
        StupidBackoff(),
        StupidBackoff(order=4, block_bytes=900, keys_per_part=2_500, fan_out_bits=2),
    ],
)
def test_leave_one_out_scores_match_reference(spark, model):
    rows = make_edge_case_rows()
    counts = sum((count_ngrams(text, model.order) for _, text in rows), Counter())
    scored_df = score_documents(
        with_conflicting_columns(make_documents_df(spark, rows)), model=model
    )
    assert_same_rows(
        scored_df.collect(),
        [
            expected_row(*row, counts - count_ngrams(row[1], model.order), model.order)
            for row in rows
        ],
    )


def test_counts_come_only_from_training_corpus(spark):
    training_df = make_documents_from_texts(spark, ["a b c", "a b d", "b c"])
    (row,) = score_documents(
        make_documents_from_texts(spark, ["a b c b z"]), training_df
    ).collect()
    word_scores = [2 / 8, 2 / 2, 1 / 2, 0.4**2 * 3 / 8, 0.4**3 / 9]
    assert row[:4] == (0, 5, 1, pytest.approx(math.log10(math.prod(word_scores))))


def test_partition_count_scales_with_corpus_size_and_shuffle_count_grows_slowly():
    partition_bits = [
        StupidBackoff().part_bits(10**exponent) for exponent in (0, 9, 13)
    ]
    assert partition_bits == [[1], [10], [8, 16, 23]]


@pytest.mark.parametrize("texts", [[], [None], ["alone"]])
def test_handles_empty_and_single_document_corpora(spark, texts):
    expected = [expected_row(*row, Counter(), 3) for row in enumerate(texts)]
    assert_same_rows(
        score_documents(make_documents_from_texts(spark, texts)).collect(), expected
    )
