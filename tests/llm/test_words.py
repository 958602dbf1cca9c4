"""Tests for buffer-based tokenization, using a regular expression as the reference."""

from __future__ import annotations

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from vinculo.llm import arrays, words

TEXTS = st.lists(st.none() | st.text("aAbÉé𝒜 \t\n\x00. ", max_size=70), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_tokens_are_equal(texts):
    expected = [
        re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()) for text in texts
    ]
    tokens = words.tokenize_whitespace(pa.array(["skipped", *texts])[1:])
    assert (
        tokens.bounds.tolist()
        == arrays.lengths_to_offsets(list(map(len, expected))).tolist()
    )
    pairs = set(
        zip(
            (token for text_tokens in expected for token in text_tokens),
            tokens.hashes(),
            strict=True,
        )
    )
    assert (
        len(pairs) == len(dict(pairs)) == len({token_hash for _, token_hash in pairs})
    )


def test_hash_includes_last_byte_of_long_tokens():
    texts = [
        "x" * length + suffix for length in (7, 8, 15, 39, 40, 5_000) for suffix in "ab"
    ]
    assert len(set(words.tokenize_whitespace(pa.array(texts)).hashes())) == len(texts)


def test_alphanumeric_tokenizer_lowercases_and_strips_unicode_punctuation():
    tokens = words.tokenize_alphanumeric(pa.array(["“ÉTÉ”—Привет, x2!", None, "«a_b»"]))
    assert (tokens.joined(), tokens.bounds.tolist()) == (
        "été привет x2 a b ",
        [0, 3, 3, 5],
    )
    assert tokens.span(0, 1, 2) == (6, 16)
