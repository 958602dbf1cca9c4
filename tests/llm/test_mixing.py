"""Tests that source mixing meets its targets with full epochs plus a weighted sample."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from tests.builders import make_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns
from vinculo.llm.mixing import (
    mix_documents,
    plan_mix,
    assign_cyclic_weights,
    expand_plan_rows,
)
from vinculo.operators.joins import HOT_KEY_ROWS_CONFIG_KEY


def make_source_documents_df(spark, rows):
    return make_df(spark, rows, "doc_id bigint, source string, text string")


def make_weights_df(spark, rows):
    return make_df(spark, rows, "source string, weight double")


def reference_capped_targets(sizes: dict, weights: dict) -> dict:
    """Cap targets at three epochs and redistribute the excess until none exceeds its cap."""
    capped = {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: weight * scale for source, weight in weights.items()
        } | capped
        newly_capped = {
            s: 3 * sizes[s] for s, target in targets.items() if target > 3 * sizes[s]
        }
        if not newly_capped:
            return targets
        capped |= newly_capped


def test_sources_reach_capped_targets_deterministically(as_if_large):
    rng = random.Random(9)
    counts = {"B": 8, "a": 2_000, "b": 70, "c": 330, "é": 300, None: 400}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [(n, source, "w\t" * rng.randrange(20)) for n, source in enumerate(sources)]
    sizes = {
        source: sum(len(t) // 2 for _, s, t in rows if s == source) for source in counts
    }
    targets = reference_capped_targets(sizes, dict(zip(counts, [5, 2, 1] * 2)))

    docs_df = make_source_documents_df(as_if_large, rows)
    plan_rows = plan_mix(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1))).collect()
    for source, target in targets.items():
        source_rows = [row for row in plan_rows if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]} and len(
            source_rows
        ) == counts[source]
        assert source_rows[0].target == pytest.approx(target)
        assert abs(sum(row.taken for row in source_rows) - target) <= 10
        epochs = target // sizes[source]
        assert {row.times for row in source_rows} <= {epochs, min(epochs + 1, 3)}
        remaining = source_rows[0].target - epochs * sizes[source]
        for row in sorted(source_rows, key=lambda row: row.draw):
            assert row.times == epochs + (row.size / 2 < remaining)
            remaining -= row.size
    repartitioned_plan_df = plan_mix(
        docs_df.repartition(3), assign_cyclic_weights(docs_df, (5, 2, 1))
    )
    assert_same_rows(repartitioned_plan_df.collect(), plan_rows)
    mixed_rows = mix_documents(
        docs_df, assign_cyclic_weights(docs_df, (5, 2, 1))
    ).collect()
    assert Counter(row.doc_id for row in mixed_rows) == Counter(
        {row.doc_id: row.times for row in plan_rows}
    )


def test_duplicates_in_hot_source_are_balanced_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set(HOT_KEY_ROWS_CONFIG_KEY, 20)
    docs_df = make_source_documents_df(
        session, [(doc_id, "hot", "one text") for doc_id in range(4_000)]
    )
    mixed_df = mix_documents(docs_df, make_weights_df(session, [("hot", 1.0)]))
    partition_sizes = Counter(mixed_df.select(spark_partition_id()).collect())
    assert partition_sizes.total() == 4_000 and max(partition_sizes.values()) < 800


def test_documents_are_sampled_in_proportion_to_quality(spark):
    docs_df = make_source_documents_df(
        spark, [(doc_id, "only", "word") for doc_id in range(40_000)]
    )
    quality = when(col("doc_id") % 2 == 0, 4).otherwise(1)
    plan_df = plan_mix(
        docs_df, make_weights_df(spark, [("only", 1.0)]), share=0.05, quality=quality
    )
    sample_counts = Counter(
        row.doc_id % 2 for row in plan_df.filter("times > 0").collect()
    )
    assert (
        sample_counts.total() == 2_000
        and 3.3 < sample_counts[0] / sample_counts[1] < 4.5
    )


def test_edge_case_rows_are_upsampled_as_planned(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, long_text),
        (None, None, "a b"),
        (None, None, "a b"),
        (2, None, None),
    ]
    rows += [
        (3, "unweighted", long_text + "a b c d"),
        (4, "wordless", ""),
        (5, "unwanted", ""),
    ]
    docs_df = with_conflicting_columns(make_source_documents_df(spark, rows))
    weights_df = make_weights_df(
        spark, [(None, 1.0), (None, 1.0), ("wordless", 9.0), ("unwanted", 0.0)]
    )
    mixed_df = mix_documents(docs_df, weights_df, quality=lit(float("nan")))
    assert_same_rows(
        mixed_df.select("doc_id", "source", "text").collect(), rows[:4] * 2
    )
    assert_columns_preserved(mixed_df)


def test_empty_input_returns_empty_result(spark):
    docs_df = make_source_documents_df(spark, [])
    assert mix_documents(docs_df, assign_cyclic_weights(docs_df, (1,))).isEmpty()


def test_targets_are_correct_for_high_cardinality_sources(as_if_large):
    num_sources = 60_000
    docs_df = as_if_large.range(num_sources).select(
        col("id").alias("doc_id"),
        format_string("host%05d", "id").alias("source"),
        repeat(lit("w "), (col("id") % 40).cast("int")).alias("text"),
    )
    sizes = {f"host{i:05d}": i % 40 for i in range(num_sources)}
    targets = reference_capped_targets(sizes, dict(zip(sizes, [5, 2, 1] * num_sources)))
    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)))
    assert dict(plan_df.select("source", "target").collect()) == pytest.approx(targets)


def test_excess_over_cap_is_redistributed_with_extreme_weights(spark):
    docs_df = make_source_documents_df(
        spark, [(1, "small", "w"), (2, "large", "w " * 99)]
    )
    plan_df = plan_mix(
        docs_df, make_weights_df(spark, [("small", 1e30), ("large", 1e-30)])
    )
    targets = dict(plan_df.select("source", "target").collect())
    assert targets == pytest.approx({"small": 3, "large": 97})


def test_duplicate_rows_respect_epoch_cap(spark):
    duplicates_df = spark.range(70_000).select(lit(1), lit("a"), lit("two words"))
    docs_df = make_source_documents_df(spark, [(2, "a", "one")]).union(duplicates_df)
    plan_df = expand_plan_rows(
        plan_mix(docs_df, make_weights_df(spark, [("a", 1.0)]), share=5)
    )
    counts_df = plan_df.groupBy("doc_id", "size", "taken").count()
    assert_same_rows(counts_df.collect(), [(1, 2, 6, 70_000), (2, 1, 3, 1)])
