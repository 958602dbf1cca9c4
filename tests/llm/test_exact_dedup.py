"""Tests that exact deduplication matches direct text comparison, even with hash collisions."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import raise_error, trim

from tests.builders import make_df
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_documents_from_texts,
    with_conflicting_columns,
)
from tests.shuffles import traffic
from vinculo.llm import jobs
from vinculo.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    extend_index,
    read_index,
    write_index,
)
from vinculo.llm.hash_directory import Directory, grow_directory


def brute_force(rows: list[tuple]) -> list[tuple]:
    ids_by_text, result = defaultdict(list), []
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        result += [
            (doc_id, ids[0], len(ids), n == 0, digest) for n, doc_id in enumerate(ids)
        ]
    return result


# With a 3-bit hash, nearly every text collides with another.
@pytest.mark.parametrize("hash_bits", [3, 64])
def test_groups_are_exact_with_hash_collisions_skew_and_edge_cases(
    as_if_large, hash_bits
):
    rng, long_text = random.Random(32), "é" * 200_000
    texts = [
        rng.choice(["hot", f"text {rng.randrange(300)}", f"own {n}"])
        for n in range(1_500)
    ]
    rows = [
        *enumerate(
            [*texts, None, "", " ", "Hot", long_text, long_text, long_text + "!"], -700
        )
    ]
    rows += [
        (None, "hot"),
        (None, "nameless"),
        (None, "nameless"),
        (3, "hot"),
        *[(900, "hot")] * 2,
    ]
    docs_df = with_conflicting_columns(make_documents_df(as_if_large, rows))
    groups_df = exact_duplicate_groups(docs_df, page_bytes=5_000, hash_bits=hash_bits)
    assert_same_rows(groups_df.collect(), brute_force(rows))


def test_duplicates_spread_across_pages_and_unique_texts_are_not_shuffled(
    spark, tmp_path
):
    rng = random.Random(33)
    rows = [
        (n, rng.randbytes(1_000).hex() if n % 3 else "hot " * 500) for n in range(3_000)
    ]
    with traffic(spark) as metrics:
        write_index(make_documents_df(spark, rows), str(tmp_path), page_bytes=100_000)
    assert metrics["shuffled_bytes"] < 1_000_000
    pages = spark.read.parquet(f"{tmp_path}/pages").select("bucket", "page").collect()
    assert max(Counter(pages).values()) < 100
    assert_same_rows(
        read_index(spark, str(tmp_path)).drop("digest").collect(), brute_force(rows)
    )


def test_rows_with_same_id_and_text_spread_across_pages_and_one_is_kept(
    spark, tmp_path
):
    rows = [[(None, None), (7, "hot"), (n, str(n))][n % 3] for n in range(3_000)]
    write_index(
        make_documents_df(spark, rows).repartition(20), str(tmp_path), page_bytes=2_000
    )
    pages = spark.read.parquet(f"{tmp_path}/pages").select("bucket", "page").collect()
    assert max(Counter(pages).values()) < 300
    assert_same_rows(
        read_index(spark, str(tmp_path)).drop("digest").collect(), brute_force(rows)
    )


def test_directory_doubles_and_splits_only_overflowing_buckets(spark):
    clustered_keys = [(n << 56, 10) for n in range(32)]
    hot_key = (-1, 1_000)
    depth, slots_df = grow_directory(
        make_df(spark, [*clustered_keys, hot_key], "key bigint, load bigint"), 100
    )
    assert depth == 5 and sorted(row.slot for row in slots_df.collect()) == list(
        range(32)
    )
    buckets = {row.bucket: (row.depth, row.pages) for row in slots_df.collect()}
    shallow_buckets = {4: (3, 1), 8: (2, 1), 16: (2, 1), 24: (2, 10)}
    assert buckets == dict.fromkeys(range(4), (5, 1)) | shallow_buckets


def test_bucket_below_global_depth_splits_without_doubling_directory(spark):
    def build_directory(keys: list[int], initial: Directory | None = None) -> Directory:
        loads_df = make_df(
            spark, [(key << 56, 10) for key in keys], "key bigint, load bigint"
        )
        return grow_directory(loads_df, 100, initial)

    original = build_directory([*range(32)])
    extended = build_directory([*range(32), *range(64, 128, 4)], original)
    before, after = (
        dict(directory.slots["bucket", "depth"].collect())
        for directory in (original, extended)
    )
    assert original.depth == extended.depth == 5
    assert before[8] == 2 and after == before | {8: 3, 12: 3}


@pytest.mark.parametrize("hash_bits", [7, 64])
def test_incremental_index_matches_full_recompute(as_if_large, tmp_path, hash_bits):
    rng = random.Random(34)
    first_batch = [
        (n, rng.choice(["hot", "early", f"text {rng.randrange(150)}"]))
        for n in range(400)
    ]
    first_batch += [(None, "nameless"), (7, None), *[(500, "early")] * 2]
    second_batch = [(n, rng.choice(["hot", f"text {n}"])) for n in range(-60, 20)]
    batches = [
        first_batch,
        [*second_batch, (None, "nameless"), (600, ""), first_batch[0]],
        [],
        [(-99, "early")],
    ]
    rows = []
    write_index(
        make_documents_df(as_if_large, rows), f"{tmp_path}/0", hash_bits=hash_bits
    )
    for n, batch in enumerate(batches):
        input_dfs = (
            with_conflicting_columns(make_documents_df(as_if_large, records))
            for records in (rows, batch)
        )
        extend_index(
            f"{tmp_path}/{n}", *input_dfs, f"{tmp_path}/{n + 1}", page_bytes=2_000
        )
        rows = rows + batch
        groups_df = read_index(as_if_large, f"{tmp_path}/{n + 1}").drop("digest")
        assert_same_rows(groups_df.collect(), brute_force(rows))


def test_extend_index_shuffles_and_validates_only_matched_texts(spark, tmp_path):
    rng = random.Random(35)
    rows = list(enumerate([rng.randbytes(2_000).hex() for _ in range(400)] * 2))
    write_index(make_documents_df(spark, rows), f"{tmp_path}/earlier")

    def extend_and_verify(name: str, existing_df: DataFrame, text: str) -> None:
        path = f"{tmp_path}/{name}"
        extend_index(
            f"{tmp_path}/earlier",
            existing_df,
            make_documents_df(spark, [(900, text)]),
            path,
        )
        groups_df = read_index(spark, path).drop("digest")
        assert_same_rows(groups_df.collect(), brute_force([*rows, (900, text)]))

    with traffic(spark) as metrics:
        extend_and_verify("copy", make_documents_df(spark, rows), rows[0][1])
    assert metrics["shuffled_bytes"] < 200_000
    extend_and_verify(
        "news",
        make_documents_df(spark, rows).withColumn("text", raise_error("was read")),
        "new",
    )
    with pytest.raises(ValueError, match="not those indexed"):
        extend_and_verify(
            "refused",
            make_documents_df(spark, [(-1, rows[0][1]), *rows[1:]]),
            rows[0][1],
        )


def test_keeps_one_unmodified_row_per_normalized_text(spark):
    rows = [(1, " a"), (2, "a "), (2, "a "), (None, "b"), (4, None), (3, " "), (2, "c")]
    deduped_df = drop_exact_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows)), text=trim("text")
    )
    assert_same_rows(deduped_df["doc_id", "text"].collect(), [*rows[2:5], (2, "c")])
    assert_columns_preserved(deduped_df)


def test_groups_match_reference_sql_on_supplied_data(spark, supplied):
    groups_df = jobs.exact_duplicate_groups(spark, str(supplied / "sf0.01"))
    assert_matches_sql(groups_df, supplied / "sf0.01", jobs.EXACT_DUPLICATE_GROUPS_SQL)


def test_empty_input_returns_no_groups(spark):
    assert exact_duplicate_groups(make_documents_from_texts(spark, [])).isEmpty()
