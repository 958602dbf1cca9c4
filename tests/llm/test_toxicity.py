"""Tests for the toxicity model: held-out accuracy, term interactions and edge cases."""

from __future__ import annotations

import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import make_df
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents_df,
    make_documents_from_texts,
    random_words,
    with_conflicting_columns,
)
from vinculo.llm import jobs
from vinculo.llm.toxicity import drop_toxic, fit_toxicity, hash_terms, score_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_labeled_examples(
    count: int, seed: int, num_filler_words: int = 12
) -> list[tuple[str, int]]:
    """Generate synthetic examples where each word is equally common in toxic and clean texts."""
    rng, examples = random.Random(seed), []
    for _ in range(count):
        tone, topic = rng.randrange(2), rng.randrange(2)
        words = [["rotten", "splendid"][tone], ["martians", "purges"][topic]]
        words += random_words(rng, num_filler_words, 200)
        examples.append((" ".join(rng.sample(words, len(words))), int(tone == topic)))
    return examples


def fit_model(spark, examples: list[tuple[str, int]], **options):
    texts, labels = zip(*examples)
    return fit_toxicity(
        make_documents_from_texts(spark, texts),
        make_df(spark, enumerate(labels), LABELS_SCHEMA),
        **options,
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, make_labeled_examples(1_200, seed=1))


def accuracy(spark, model, examples: list[tuple[str, int]]) -> float:
    texts, labels = zip(*examples)
    scored_rows = score_toxicity(
        make_documents_from_texts(spark, texts), model
    ).collect()
    return np.mean([(row.score >= 0.7) == labels[row.doc_id] for row in scored_rows])


@pytest.mark.parametrize("filler", [12, 300])
def test_pairwise_interactions_outperform_additive_model(spark, filler):
    model = fit_model(spark, make_labeled_examples(1_200, 1, filler))
    test_set = make_labeled_examples(300, 2, filler)
    assert accuracy(spark, model, test_set) > 0.95
    additive_model = replace(
        model, pairs=model.pairs._replace(factors=0 * model.pairs.factors)
    )
    assert accuracy(spark, additive_model, test_set) < 0.8


def test_latent_factors_generalize_to_unseen_term_pairs(spark):
    # Synthetic labels: a text is toxic if its tone and topic indices have the same parity.
    rng = random.Random(42)
    train_set = []
    test_set = []
    vocabulary = random_words(rng, 20_000, 10**9)
    zipf_cum_weights = np.cumsum(1 / np.arange(1, 20_001)).tolist()
    for _ in range(5_000):
        tone, topic = rng.randrange(12), rng.randrange(12)
        filler = rng.choices(
            vocabulary, cum_weights=zipf_cum_weights, k=rng.randrange(50, 550)
        )
        example = " ".join([*filler, f"to{tone}", f"tp{topic}"]), int(
            (tone - topic) % 2 == 0
        )
        (test_set if tone // 2 == topic // 2 else train_set).append(example)
    assert accuracy(spark, fit_model(spark, train_set), test_set) > 0.95


def test_score_matches_explicit_sum_of_linear_and_pairwise_terms(spark, model):
    texts = [text for text, _ in make_labeled_examples(20, seed=3)]
    pairs = model.pairs
    for row in score_toxicity(make_documents_from_texts(spark, texts), model).collect():
        terms = hash_terms(pa.array([row.text]), model.hash_bits).renumbered(
            model.places()
        )
        active_indices = np.flatnonzero(np.isin(pairs.terms, terms.columns))
        logit = model.bias[0] + model.weights[terms.columns] @ terms.values
        logit += pairs.bias + pairs.weights[active_indices].sum()
        logit += sum(
            left @ right
            for left, right in combinations(pairs.factors[active_indices], 2)
        )
        assert row.score == pytest.approx(1 / (1 + np.exp(-logit)), rel=1e-4)


def test_held_out_recall_and_precision_on_supplied_documents(spark, supplied):
    data_dir = str(supplied / "sf0.1")
    scored_df = jobs.toxicity_scores(spark, data_dir)
    test_df = scored_df.where("held_out").join(
        jobs.read_table(spark, data_dir, "labels"), "doc_id"
    )
    test_df = test_df.toPandas()
    true_positives = (test_df.predicted * test_df.toxic).sum()
    assert (
        true_positives / test_df.toxic.sum() > 0.9
        and true_positives / test_df.predicted.sum() > 0.95
    )


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    long_text = "w1 " * 400_000
    rows = [
        (1, None),
        (2, ""),
        (None, "w1"),
        (3, "w1"),
        (3, "w1"),
        (4, long_text),
        (5, long_text + "rotten"),
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(make_documents_df(spark, rows)), model
    )
    scores = [row.score for row in scored_df.collect()]
    assert all(0 <= score <= 1 for score in scores)
    assert (
        scores[0] == scores[1]
        and scores[2] == scores[3] == scores[4]
        and scores[5] != scores[6]
    )
    assert_columns_preserved(scored_df, "score")


def test_only_toxic_rows_are_dropped(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_from_texts(spark, ["rotten martians", "rotten purges"])
    )
    filtered_df = drop_toxic(docs_df, model)
    assert [row.doc_id for row in filtered_df.collect()] == [1]
    assert_columns_preserved(filtered_df)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = make_documents_from_texts(
        spark, (f"w{doc_id // 3} x{doc_id}" for doc_id in range(300))
    )
    labels_df = make_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(300)], LABELS_SCHEMA
    )
    baseline, repartitioned = (
        fit_toxicity(df, labels_df, steps=5) for df in (docs_df, docs_df.repartition(5))
    )
    assert len(baseline.buckets) == 100 and np.array_equal(
        baseline.weights, repartitioned.weights
    )
    assert len(fit_toxicity(docs_df, labels_df, max_examples=30, steps=5).buckets) <= 10
    assert (
        0 < len(fit_toxicity(docs_df, labels_df, max_terms=300, steps=5).buckets) <= 50
    )


def test_scores_default_to_half_without_valid_labels(spark):
    docs_df = make_documents_df(spark, [(None, "a"), (1, "b")])
    untrained_model = fit_toxicity(
        docs_df, make_df(spark, [(None, 1), (1, None), (9, 1)], LABELS_SCHEMA)
    )
    assert [
        row.score for row in score_toxicity(docs_df, untrained_model).collect()
    ] == [0.5, 0.5]
    assert score_toxicity(make_documents_df(spark, []), untrained_model).isEmpty()


def test_model_trained_on_only_negative_labels_drops_no_rows(spark):
    negative_only_model = fit_model(spark, [("a b", 0), ("a b", 0), (None, 0)])
    assert (
        drop_toxic(
            make_documents_from_texts(spark, ["a b", "c", None]), negative_only_model
        ).count()
        == 3
    )
