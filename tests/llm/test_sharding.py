"""Tests that the external shuffle yields a uniform, reproducible permutation in balanced shards."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import col, create_map, lit, xxhash64

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_documents_from_texts,
    with_conflicting_columns,
)
from vinculo.llm.documents import digest
from vinculo.llm.sharding import fisher_yates, shuffle_into_shards, write_shards


def collect_in_shard_order(sharded_df, num_shards: int) -> list:
    """Return rows sorted by shard and slot, asserting contiguous slots and balanced shards."""
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    sizes = [sum(row.shard == shard for row in rows) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert [row.slot for row in rows] == [
        slot for size in sizes for slot in range(size)
    ]
    return rows


def test_all_permutations_are_equally_likely():
    counts = Counter(tuple(fisher_yates(4, seed)) for seed in range(12_000))
    assert len(counts) == 24 and all(400 < count < 600 for count in counts.values())


def test_order_is_random_and_depends_only_on_seed(as_if_large):
    docs_df = make_documents_from_texts(
        as_if_large, (f"text {i}" for i in range(3_001))
    )

    def get_shuffled_ids(df, seed: int) -> list[int]:
        sharded_df = shuffle_into_shards(df, 7, seed=seed, bucket_bytes=150)
        return [row.doc_id for row in collect_in_shard_order(sharded_df, 7)]

    baseline_ids = get_shuffled_ids(docs_df, 0)
    assert sorted(baseline_ids) == list(range(3_001))
    assert abs(np.corrcoef(baseline_ids, range(3_001))[0, 1]) < 0.06
    assert (
        get_shuffled_ids(docs_df.repartition(5), 0)
        == baseline_ids
        != get_shuffled_ids(docs_df, 1)
    )


def test_order_matches_reference_bucketed_shuffle(spark):
    docs_df = make_documents_from_texts(spark, (f"text {i}" for i in range(2_000)))
    digests_df = docs_df.select(
        "doc_id", digest(col("doc_id").cast("string"), "text")
    ).orderBy("digest")
    bucket_hashes_df = digests_df.select(
        "doc_id", xxhash64(lit(3), "digest", lit(0).cast("bigint"))
    )
    buckets = defaultdict(list)
    for doc_id, bucket_hash in bucket_hashes_df.collect():
        buckets[bucket_hash % 512].append(doc_id)
    expected = [
        doc_ids[index]
        for bucket, doc_ids in sorted(buckets.items())
        for index in fisher_yates(len(doc_ids), 3, bucket)
    ]
    assert [
        row.doc_id
        for row in collect_in_shard_order(shuffle_into_shards(docs_df, 7, seed=3), 7)
    ] == expected


def test_edge_case_and_duplicate_rows_are_preserved_and_evenly_distributed(spark):
    rows = [(None, None), (1, ""), (1, "x" * 3_000_000), (None, "1"), (1, None)]
    rows += [(7, "frequent")] * 10_000 + [
        (doc_id, "single") for doc_id in range(10, 3_000)
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    sharded_df = shuffle_into_shards(
        docs_df.withColumn("tags", create_map(lit(1), "doc_id")), 4
    )
    ordered_rows = collect_in_shard_order(sharded_df, 4)
    assert Counter((row.doc_id, row.text) for row in ordered_rows) == Counter(rows)
    duplicates_per_shard = Counter(row.shard for row in ordered_rows if row.doc_id == 7)
    assert all(2_350 < duplicates_per_shard[shard] < 2_650 for shard in range(4))
    assert_columns_preserved(sharded_df, "shard", "slot")


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    sharded_df = shuffle_into_shards(
        make_documents_from_texts(spark, map(str, range(100))), 3
    )
    written_df = write_shards(sharded_df, f"{tmp_path}/shards")
    assert_same_rows(
        written_df.select(sharded_df.columns).collect(), sharded_df.collect()
    )
    for path in tmp_path.glob("shards/shard=*/part-*"):
        slots = pq.ParquetFile(path).read()["slot"].to_pylist()
        assert slots == sorted(slots)


def test_handles_fewer_rows_than_shards(spark, tmp_path):
    assert (
        len(
            collect_in_shard_order(
                shuffle_into_shards(make_documents_from_texts(spark, "ab"), 40), 40
            )
        )
        == 2
    )
    assert write_shards(
        shuffle_into_shards(make_documents_from_texts(spark, []), 40), f"{tmp_path}/s"
    ).isEmpty()
