"""Tests that winnowing matches a reference implementation and meets its detection guarantee."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa
import pytest

from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_documents_from_texts,
    with_conflicting_columns,
)
from vinculo.llm import fingerprints
from vinculo.llm.fingerprints import (
    K,
    WINDOW,
    fingerprint_documents,
    hash_kgrams,
    fingerprint_similarity,
    winnow,
)
from vinculo.llm.neighbours import with_next_text


def reference_fingerprints(
    text: str, k: int, window: int
) -> tuple[list[int], list[int]]:
    kgrams = [
        text[start : start + k] for start in range(max(len(text) - k + 1, bool(text)))
    ]
    hashes = [int(hash_kgrams(kgram, len(kgram))[0]) for kgram in kgrams]
    positions = range(len(hashes))
    starts = positions[: max(len(positions) - window, 0) + 1]
    windows = (positions[start : start + window] for start in starts)
    selected = sorted(
        {min(reversed(candidates), key=hashes.__getitem__) for candidates in windows}
    )
    return [hashes[position] for position in selected], selected


def random_text(rng: random.Random, length: int, alphabet: str = "abcdé𝒜 ") -> str:
    return "".join(rng.choices(alphabet, k=length))


@pytest.mark.parametrize(("k", "window"), [(1, 1), (2, 6), (5, 4), (K, WINDOW)])
def test_selects_rightmost_minimum_hash_in_each_window(spark, k, window):
    rng = random.Random(10)
    texts = [random_text(rng, length, "a𝒜") for length in range(0, 120, 3)] + [
        "a" * 70,
        "ab" * 40,
    ]
    for row in fingerprint_documents(
        make_documents_from_texts(spark, texts), k, window
    ).collect():
        assert tuple(row.fingerprint) == reference_fingerprints(row.text, k, window)


def test_detects_and_locates_passages_of_guaranteed_length(spark):
    rng = random.Random(11)
    passage = random_text(rng, K + WINDOW - 1)
    texts = [
        random_text(rng, prefix_len) + passage + random_text(rng, 90 - prefix_len)
        for prefix_len in range(90)
    ]
    passage_row, *doc_rows = fingerprint_documents(
        make_documents_from_texts(spark, [passage, *texts]), K, WINDOW
    ).collect()
    (expected_hash,), (offset,) = passage_row.fingerprint
    for row in doc_rows:
        assert (expected_hash, row.text.index(passage) + offset) in zip(
            *row.fingerprint
        )


def test_similarity_reflects_text_overlap(spark):
    rng = random.Random(12)
    first, second, third = (random_text(rng, 9_000) for _ in range(3))
    pairs = [(first, first), (first + second, first + third), (first, second)]
    pairs_df = make_df(
        spark, [*pairs, ("", None), ("", "a")], "one string, other string"
    )
    similarities = [
        value
        for (value,) in pairs_df.select(
            fingerprint_similarity(winnow("one"), winnow("other"))
        ).collect()
    ]
    assert similarities == pytest.approx([1, 1 / 3, 0, 1, 0], abs=0.02)


def test_handles_nulls_duplicates_long_texts_and_empty_input(spark):
    rows = [
        (None, None),
        (1, "same"),
        (1, "same"),
        (2, random_text(random.Random(13), 1_000_000)),
    ]
    result_df = fingerprint_documents(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    null_fp, first_fp, duplicate_fp, long_fp = (
        row.fingerprint for row in result_df.collect()
    )
    assert (
        tuple(null_fp) == ([], [])
        and first_fp == duplicate_fp
        and first_fp.positions == [0]
    )
    assert long_fp.positions[-1] > 1_000_000 - K - WINDOW
    assert_columns_preserved(result_df, "fingerprint")
    assert fingerprint_documents(make_documents_from_texts(spark, [])).isEmpty()


def test_chunked_winnowing_matches_whole_text_fingerprint(monkeypatch):
    monkeypatch.setattr(fingerprints, "_WINDOWS_AT_ONCE", 3)
    texts = [random_text(random.Random(length), length, "ab") for length in range(90)]
    actual = fingerprints.winnow_batch(pa.array(texts), 2, 6).to_pylist()
    assert [tuple(fp.values()) for fp in actual] == [
        reference_fingerprints(text, 2, 6) for text in texts
    ]


def test_peak_memory_is_bounded_for_ten_million_identical_characters():
    texts = pa.array([" " * 10_000_000])
    tracemalloc.start()
    (fingerprint,) = fingerprints.winnow_batch(texts, K, WINDOW)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        len(fingerprint["positions"]) == 10_000_000 - K - WINDOW + 2
        and peak_bytes < 300 << 20
    )


def parse_fingerprints(serialized: str) -> tuple[list[int], list[int]]:
    hashes, positions = [], []
    for position, _, hash_hex in (entry.partition(":") for entry in serialized.split()):
        hash_value = int.from_bytes(bytes.fromhex(hash_hex), "big", signed=True)
        hashes.append(hash_value if hash_hex else hashes[-1])
        positions.append(int(position, 16))
    return hashes, positions


def jaccard(left: str, right: str) -> float:
    left_hashes, right_hashes = (
        set(parse_fingerprints(serialized)[0]) for serialized in (left, right)
    )
    return (
        len(left_hashes & right_hashes) / len(left_hashes | right_hashes)
        if left_hashes | right_hashes
        else 1.0
    )


def test_next_document_similarity_matches_jaccard_of_serialized_fingerprints(
    as_if_large,
):
    rng = random.Random(14)
    prefix = random_text(rng, 80)
    texts = [
        None,
        "",
        "a" * 90,
        *(prefix + random_text(rng, rng.randrange(60)) for _ in range(300)),
    ]
    ids = [None, *sorted(rng.sample(range(-900, 900), len(texts) - 1))]
    paired_df = with_next_text(
        with_conflicting_columns(make_documents_df(as_if_large, zip(ids, texts)))
    )
    compared_df = fingerprints.compare_texts(paired_df, ["next_text"])
    rows_by_id = {row.doc_id: row for row in compared_df.collect()}
    for i, (row, text) in enumerate(zip(map(rows_by_id.get, ids), texts)):
        current_fp = row.text_fingerprint
        next_fp = rows_by_id[ids[i - 1]].text_fingerprint
        assert parse_fingerprints(current_fp) == reference_fingerprints(
            text or "", K, WINDOW
        )
        assert row.near_next_text == jaccard(current_fp, next_fp)
    assert_columns_preserved(compared_df)


def test_with_next_text_breaks_id_ties_by_text(spark):
    rows = [(None, "e"), (2, "c"), (2, "c"), (7, "a"), (7, "b")]
    expected = [(*row, rows[i - 1][1]) for i, row in enumerate(rows)]
    assert_same_rows(with_next_text(make_documents_df(spark, rows)).collect(), expected)
    assert fingerprints.compare_texts(
        with_next_text(make_documents_from_texts(spark, [])), ["next_text"]
    ).isEmpty()
