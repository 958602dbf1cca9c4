"""Test DataFrame operators against brute-force results, with nulls, duplicates and hot keys."""

from __future__ import annotations

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    spark_partition_id,
)

from tests.builders import make_df
from tests.comparison import assert_same_rows
from vinculo.operators import aggregates, components
from vinculo.operators.columns import MissingColumnsError, rename_columns
from vinculo.operators.dedup import keep_first, keep_last
from vinculo.operators.joins import (
    HOT_KEY_ROWS_CONFIG_KEY,
    grid_join,
    join_on,
    salted_join,
)
from vinculo.operators.naive_bayes import classify_words
from vinculo.operators.numbering import number_rows, with_prefix_sums
from vinculo.operators.raking import rake
from vinculo.operators.similarity import match_similar_word_sets


@pytest.fixture(scope="module")
def scattered(as_if_large):
    """Like ``as_if_large``, but with AQE off (no partition coalescing) and two-row Arrow batches."""
    session = as_if_large.newSession()
    for key in ("spark.sql.autoBroadcastJoinThreshold", "spark.vinculo.hotKeyRows"):
        session.conf.set(key, as_if_large.conf.get(key))
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    return session


@pytest.mark.parametrize("match_nulls", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_large, how, match_nulls):
    keys = [*["hot"] * 100, *[None] * 50, *["absent"] * 50, *map(str, range(30))]
    df = make_df(as_if_large, enumerate(keys), "id int, key string")
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("7", 4), ("unused", 5)]
    lookup_df = make_df(as_if_large, lookup_rows, "key string, value int")
    salted_df = salted_join(
        df, lookup_df, ["key"], how, spread_by="id", match_nulls=match_nulls
    )
    unsalted_df = join_on(df, lookup_df, ["key"], how, match_nulls=match_nulls)
    assert salted_df.columns == unsalted_df.columns
    assert_same_rows(salted_df.collect(), unsalted_df.collect())


def test_salted_join_spreads_hot_key_across_partitions(scattered):
    df = scattered.range(6_000).withColumn("key", greatest(col("id"), lit(4_000)))
    lookup_df = scattered.range(6_000).toDF("key")

    def get_max_partition_size(joined_df):
        return (
            joined_df.groupBy(spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    assert get_max_partition_size(join_on(df, lookup_df, ["key"], "inner")) > 4_000
    assert (
        get_max_partition_size(
            salted_join(df, lookup_df, ["key"], "inner", spread_by="id")
        )
        < 1_500
    )


def test_grid_join_spreads_key_skewed_only_in_join_output(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set(HOT_KEY_ROWS_CONFIG_KEY, "1000")
    left_df, right_df = (
        make_df(
            session,
            enumerate([*["hot"] * n, "cold", side, None]),
            f"{side} int, key string",
        )
        for side, n in (("one", 300), ("other", 500))
    )
    pairs_df = grid_join(left_df, right_df, ["key"])
    assert pairs_df.columns == ["one", "key", "other"]
    assert pairs_df.count() == pairs_df.distinct().count() == 300 * 500 + 1
    assert (
        pairs_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 35_000
    )


def test_classifier_supports_thousands_of_labels(spark):
    examples = [(label, [f"w{label}"]) for label in [*range(3_000), 7]]
    train_df = make_df(spark, examples, "label int, words array<string>")
    df = make_df(
        spark,
        [(1, ["w2999"]), (2, ["unseen"]), (3, None)],
        "id int, words array<string>",
    )
    assert_same_rows(
        classify_words(df, train_df, ["id"], prior_strength=1.0).collect(),
        [(1, 2_999, (1 + 1 / 3_001) / 2), (2, 7, 2 / 3_001), (3, 7, 2 / 3_001)],
    )


@pytest.mark.parametrize("packed", [False, True])
def test_deduplication_keeps_entire_row_including_nulls(spark, packed):
    rows = [
        (2, "a", "late"),
        (1, "a", None),
        (4, None, None),
        (3, None, "x"),
        (5, "", "y"),
    ]
    df = make_df(spark, rows, "place int, key string, value string").repartition(3)
    first_df = keep_first(df, ["key"], "place", {"n": count("*")}, packed=packed)
    assert_same_rows(
        first_df.collect(), [(1, "a", None, 2), (3, None, "x", 2), (5, "", "y", 1)]
    )
    last_df = keep_last(df, ["key"], "place", packed=packed)
    assert_same_rows(last_df.collect(), [rows[0], rows[2], rows[4]])


@pytest.mark.parametrize("partitions", [1, 7])
@pytest.mark.parametrize("session", ["spark", "as_if_large"])
def test_row_numbers_are_consecutive_for_any_sort_keys(request, session, partitions):
    spark = request.getfixturevalue(session)
    rng = random.Random(partitions)
    sort_keys = {-(2**63), 2**63 - 1, *range(-50, 50), *range(2**14 - 20, 2**14 + 20)}
    sort_keys |= {
        rng.randrange(-(2**bits), 2**bits) for bits in range(63) for _ in range(10)
    }
    df = make_df(spark, zip(sort_keys), "place bigint").repartition(partitions)
    numbered_rows = number_rows(df, "place", "number", start=2**40).collect()
    assert dict(numbered_rows) == {
        key: n for n, key in enumerate(sorted(sort_keys), 2**40)
    }


def test_row_numbering_is_distributed_across_partitions(scattered):
    numbered_df = number_rows(scattered.range(1_000_001), "id", "number")
    partition_stats_df = numbered_df.groupBy(spark_partition_id()).agg(
        count("*"), count_if(col("number") != col("id") + 1)
    )
    sizes, mismatch_counts = zip(
        *(row[1:] for row in partition_stats_df.collect()), strict=True
    )
    assert sum(mismatch_counts) == 0 and max(sizes) < 300_000


def test_median_is_exact(as_if_large):
    rng = random.Random(1)
    groups = {
        str(n): [rng.uniform(-9, 9) for _ in range(n)]
        for n in (1, 2, 3, 4, 60_000, 60_001)
    }
    groups |= {None: [1.0] * 5_000 + [2.0] * 5_000, "equal": [5.0] * 99}
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    df = make_df(
        as_if_large, [*rows, ("void", None)], "g string, x double"
    ).repartition(5)
    medians = aggregates.exact_median(df, ["g"], "x", "median", spread_by="x").collect()
    assert dict(medians) == {
        group: statistics.median(values) for group, values in groups.items()
    }


def test_renaming_missing_column_raises(spark):
    with pytest.raises(MissingColumnsError, match="absent"):
        rename_columns(spark.range(1), {"id": "key", "absent": "other"})


@pytest.mark.parametrize("merges_in_tasks", [True, False])
def test_connected_components_of_chains_hubs_and_random_edges(
    spark, scattered, monkeypatch, merges_in_tasks
):
    rng = random.Random(2)
    chain = rng.sample(range(60), 60)
    hyperedges = [
        *zip(chain, chain[1:], strict=False),
        range(100, 400),
        (500,),
        (501, 501),
    ]
    hyperedges += [rng.sample(range(600, 700), 2) for _ in range(50)]

    groups: list[set[int]] = []
    for edge in map(set, hyperedges):
        groups = [g for g in groups if not g & edge] + [
            edge.union(*(g for g in groups if g & edge))
        ]
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]

    if not merges_in_tasks:
        monkeypatch.setattr(components, "_BATCHES_PER_MERGE", 1)
    members = [
        (node, edge_id) for edge_id, edge in enumerate(hyperedges) for node in edge
    ]
    df = make_df(
        spark if merges_in_tasks else scattered, members, "member bigint, tie int"
    )
    assert_same_rows(
        components.connected_components(df, "member", ["tie"]).collect(), expected
    )


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_similarity_join_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(15)]

    def make_word_sets() -> list[tuple[str | None, tuple[str, ...]]]:
        samples = [
            rng.sample(words[: size + 3], size) for size in range(15) for _ in range(8)
        ]
        return [
            (rng.choice(["a", "a", "b", None]), tuple(sorted(sample)))
            for sample in samples
        ]

    left, right = make_word_sets(), make_word_sets()
    right += left[::3]
    expected = [
        (left_group, list(a), list(b), len({*a} & {*b}) / len({*a, *b}))
        for (left_group, a), (right_group, b) in product(set(left), set(right))
        if left_group and left_group == right_group and a
    ]
    input_dfs = (
        make_df(spark, rows, "g string, words array<string>") for rows in (left, right)
    )
    matches_df = match_similar_word_sets(*input_dfs, ["g"], threshold)
    assert_same_rows(
        matches_df.select("g", "left_words", "right_words", "similarity").collect(),
        [pair for pair in expected if pair[-1] >= threshold],
    )


def _random_cells(rng: random.Random) -> list[tuple]:
    levels = product(range(6), ["a", "b", "", None], ["x", "y", None])
    return [cell for cell in levels if rng.random() < 0.6]


def _staircase_cells(_: random.Random) -> list[tuple]:
    """Return cells with nearly collinear margins, on which plain IPF converges slowly."""
    return [(i, str(i + step), "x") for i in range(40) for step in range(3)] + [
        (99, "z", "x")
    ]


def _disconnected_cells(rng: random.Random) -> list[tuple]:
    return [*_staircase_cells(rng), (100, "alone", "alone")]


@pytest.mark.parametrize(
    "make_cells", [_random_cells, _staircase_cells, _disconnected_cells]
)
def test_raked_weights_match_all_margins_and_are_multiplicative(spark, make_cells):
    rng = random.Random(4)
    cells = [
        (*cell, rng.randint(20, 900), rng.randint(1, 20)) for cell in make_cells(rng)
    ]
    df = make_df(spark, cells, "a int, b string, c string, n bigint, seen bigint")
    raked_rows = rake(df, ["a", "b", "c"], "n", "seen").collect()

    targets = Counter()
    weighted_totals = defaultdict(float)
    for row, margin in product(raked_rows, "abc"):
        targets[margin, row[margin]] += row.n
        weighted_totals[margin, row[margin]] += row.weight * row.seen
    assert weighted_totals == pytest.approx(dict(targets), rel=1e-8)

    design = np.array(
        [[row[margin] == level for margin, level in targets] for row in raked_rows],
        float,
    )
    log_weights = np.array([math.log(row.weight) for row in raked_rows])
    assert design @ np.linalg.lstsq(design, log_weights)[0] == pytest.approx(
        log_weights, abs=1e-8
    )


@pytest.mark.parametrize("session", ["spark", "as_if_large", "scattered"])
def test_prefix_sums_follow_custom_sort_order(request, session):
    rng = random.Random(21)
    names = sorted(
        {f"{rng.choice('aBé')}{rng.randrange(10**4)}" for _ in range(300)}, reverse=True
    )
    sorted_rows = [(name, rng.choice([None, -3, 0, 5])) for name in [*names, None]]
    expected = [
        (name, size, index, sum(prev_size or 0 for _, prev_size in sorted_rows[:index]))
        for index, (name, size) in enumerate(sorted_rows)
    ]
    shuffled_rows = rng.sample(sorted_rows, len(sorted_rows))
    df = make_df(
        request.getfixturevalue(session), shuffled_rows, "name string, size int"
    )
    order_by = [desc("name")]
    sum_exprs = {"place": lit(1), "offset": "size"}
    assert_same_rows(with_prefix_sums(df, order_by, sum_exprs).collect(), expected)
    assert with_prefix_sums(df.filter("size > 5"), order_by, sum_exprs).isEmpty()
