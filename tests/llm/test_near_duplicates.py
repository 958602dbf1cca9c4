"""Tests that near-duplicate groups match a brute-force pairwise comparison of shingle sets."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_documents_from_texts,
    random_words,
    mutate_words,
    with_conflicting_columns,
)
from tests.shuffles import traffic
from tests.test_query_plans import get_query_plan
from vinculo.llm import jobs
from vinculo.llm.components import connected_components
from vinculo.llm.near_duplicates import (
    MinHash,
    drop_near_duplicates,
    near_duplicate_groups,
)
from vinculo.llm.prefix_filter import split_groups_by_prefix
from vinculo.llm.shingles import agreement, build_shingle_sets


def shingles(text: str | None, size: int) -> set[tuple]:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(len(words) - size + 1, 1)) if words else []
    return {tuple(words[start : start + size]) for start in starts}


def brute_force(
    texts: dict[int, str], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left_set & right_set)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left_set) + len(right_set) - overlap
        ):
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return [
        (i, len(shingle_sets[i]), min(group), i == min(group))
        for i, group in groups.items()
    ]


def make_near_duplicate_texts() -> dict[int, str]:
    """Build test texts keyed by document ID.

    Includes variants above and below the similarity threshold, a transitive chain of
    near-duplicates, documents with a shared passage, and degenerate texts.
    """
    rng = random.Random(4)
    original, chain_words, passage = (random_words(rng, 100) for _ in range(3))
    word_lists = [mutate_words(rng, original, rng.randrange(6)) for _ in range(90)]
    word_lists += [chain_words := mutate_words(rng, chain_words, 2) for _ in range(25)]
    word_lists += [passage + random_words(rng, rng.randrange(5, 30)) for _ in range(40)]
    texts = [
        *map(" ".join, word_lists),
        None,
        "",
        " \n",
        "One two",
        "one\ttwo",
        "two one",
        "É",
        "é",
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(("size", "percent", "tile"), [(5, 80, 2_048), (3, 85, 8)])
def test_groups_match_brute_force_with_and_without_bucket_splitting(
    as_if_large, size, percent, tile
):
    texts = make_near_duplicate_texts()
    minhash = MinHash(size, percent / 100, tile_documents=tile)
    groups_df = near_duplicate_groups(
        make_documents_df(as_if_large, texts.items()), minhash
    )
    assert_same_rows(groups_df.collect(), brute_force(texts, size, percent))


def test_prefix_filter_keeps_all_pairs_meeting_threshold(spark):
    rng = random.Random(43)
    token_lists = [rng.sample(range(14), rng.randrange(1, 14)) for _ in range(300)]
    rows = [
        (0, doc_id, True, " ".join(map(str, tokens)))
        for doc_id, tokens in enumerate(token_lists)
    ]
    members_df = make_df(
        spark, rows, "group bigint, doc_id bigint, loose boolean, payload string"
    )
    groups = defaultdict(set)
    for group, doc_id in split_groups_by_prefix(
        members_df, shingle_words=1, threshold=0.8
    ).collect():
        groups[doc_id].add(group)
    for (left_id, left_set), (right_id, right_set) in combinations(
        enumerate(map(set, token_lists)), 2
    ):
        assert groups[left_id] & groups[right_id] or 5 * len(
            left_set & right_set
        ) < 4 * len(left_set | right_set)


def test_templated_pages_shuffle_linearly_without_missing_duplicates(spark):
    rng, shuffled_bytes = random.Random(44), []
    template = random_words(rng, 104)
    for count in (400, 1_600):
        pages = [template + random_words(rng, 15, 10**9) for _ in range(count)]
        docs_df = make_documents_from_texts(
            spark, map(" ".join, [*pages, [*pages[7], "more"]])
        )
        with traffic(spark) as metrics:
            groups_df = near_duplicate_groups(docs_df, MinHash(tile_documents=50))
            assert groups_df.filter("NOT kept")["doc_id", "component_id"].collect() == [
                (count, 7)
            ]
        shuffled_bytes.append(metrics["shuffled_bytes"])
    assert shuffled_bytes[1] < 5 * shuffled_bytes[0]


def test_groups_match_brute_force_on_supplied_dataset(spark, supplied):
    data_dir = str(supplied / "sf0.001")
    texts = dict(
        jobs.read_table(spark, data_dir, "documents")["doc_id", "text"].collect()
    )
    groups_df = jobs.near_duplicate_groups(spark, data_dir)
    assert_same_rows(groups_df.collect(), brute_force(texts, 3, 85))


def test_jaccard_is_exact_and_minhash_approximates_it():
    words = [f"w{i}" for i in range(2_000)]
    shingle_sets = build_shingle_sets(
        pa.array(" ".join(words[:end]) for end in (2_000, 1_700, 1_000, 1)), 1
    )
    assert shingle_sets.jaccard()(0, np.arange(4)).tolist() == [1, 0.85, 0.5, 0.0005]
    estimate_jaccard = agreement(
        pa.array(map(bytes, shingle_sets.signatures(1_024, seed=0)))
    )
    assert estimate_jaccard(0, np.arange(4)) == pytest.approx(
        [1, 0.85, 0.5, 0], abs=0.05
    )


def test_keeps_one_row_per_group_with_edge_case_rows(spark):
    long_text = " ".join(random_words(random.Random(5), 150_000))
    rows = [
        (9, long_text),
        (8, long_text + " more"),
        (None, long_text),
        (3, "a b"),
        (3, "a b"),
        (4, "A  B"),
    ]
    rows += [(5, None), (6, ""), (7, "")]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_same_rows(
        deduplicated_df.select("doc_id").collect(),
        [(None,), (3,), (5,), (6,), (7,), (8,)],
    )
    assert_columns_preserved(deduplicated_df)


def test_documents_with_unique_ids_are_filtered_without_shuffle(spark):
    deduplicated_df = drop_near_duplicates(
        make_documents_from_texts(spark, ["a b", "c", "A b", None])
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [0, 1, 3]
    assert not re.search("Sort|hashpartitioning", get_query_plan(deduplicated_df))


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_documents_from_texts(spark, [])).isEmpty()


def test_connected_components_label_chain_and_star_with_min_id(spark):
    chain = random.Random(6).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7, 7),
        (None, 900),
    ]
    components = dict(
        connected_components(
            make_df(spark, edges, "doc_id bigint, other bigint")
        ).collect()
    )
    assert components == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )
