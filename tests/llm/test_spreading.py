"""Tests that per-key aggregates stay exact and partitions balanced for any number of hot keys."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, nullifzero, spark_partition_id

from vinculo.llm.spreading import KeyFilter, add_salt, with_key_totals


def test_salting_balances_thousands_of_hot_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_df = session.range(180_000).selectExpr(
        "id", "if(id < 60000, -1, id % 2000) AS key"
    )
    joined_df = with_key_totals(
        add_salt(skewed_df, "id"), ["key"], n=(F.sum, lit(1)), first=(F.min, "id")
    )
    key_rows = (
        joined_df.groupBy("key", "n", "first").agg(collect_list("salt")).collect()
    )
    expected = {(-1, 60_000, 0)} | {(key, 60, 60_000 + key) for key in range(2_000)}
    assert {row[:3] for row in key_rows} == expected
    assert all(max(Counter(salts).values()) < len(salts) / 5 for *_, salts in key_rows)
    partition_sizes = Counter(
        joined_df.select(spark_partition_id(), col("n") > 0).collect()
    )
    assert max(partition_sizes.values()) < 35_000


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(50_000).select(nullifzero("id").alias("key"))
    members_df = keys_df.filter("key IS NULL OR key % 10 = 0")
    candidates_df = (
        KeyFilter(members_df, "key").mark(keys_df).filter("suspect").drop("suspect")
    )
    assert (
        members_df.exceptAll(candidates_df).isEmpty() and candidates_df.count() < 5_020
    )
