"""Toxicity scoring with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight, scaled by the square root of its frequency. Interacting terms also
have a latent vector, and each pair of them in a text adds its dot product to the score, regardless
of text length. This lets the model learn that an insult is harmless when used with an object but
toxic when used with a group of people, which a linear model cannot express; see ``interactions``.

The model is fitted on a bounded sample of labelled documents, and its size is bounded by the number
of hash buckets. Scoring reads each full text once and requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, size, xxhash64

from vinculo.llm import arrays, words
from vinculo.llm.documents import sanitize_text
from vinculo.llm.interactions import (
    Interactions,
    balanced_sample_weights,
    fit_interactions,
    logistic_loss,
    empty_interactions,
    sigmoid,
)
from vinculo.runtime.scratch import materialize

THRESHOLD = 0.7

# Word prefixes of these byte lengths are also terms, so inflections and compounds share weights.
_STEM_BYTES = (5, 6, 7)

_MIN_EXAMPLES_PER_TERM = 3
_BATCH_PER_LABEL = 32
_ROWS_PER_BATCH = 512
# Candidates for validation. The first is the default when there are too few validation rows.
_LEARNING_RATES = (32.0, 2.0, 8.0, 128.0)
_VALIDATE_ONE_IN = 5
_MIN_VALIDATION_ROWS_PER_LABEL = 10
_BASE_STRENGTH = 0.1
# The likelihood-ratio statistic at which a term's association with the label is shrunk by half.
_EVIDENCE_SHRINKAGE = 6.0


class TermMatrix(NamedTuple):
    """A sparse CSR matrix in which text ``i`` has entries ``bounds[i]`` to ``bounds[i + 1]``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def rows(self, indices: np.ndarray) -> TermMatrix:
        lengths = self.bounds[indices + 1] - self.bounds[indices]
        entries = arrays.concat_ranges(self.bounds[indices], lengths)
        return TermMatrix(
            self.columns[entries],
            self.values[entries],
            arrays.lengths_to_offsets(lengths),
        )

    def renumbered(self, index_map: np.ndarray) -> TermMatrix:
        """Remap columns through ``index_map``, dropping those that map to a negative index."""
        columns = index_map[self.columns]
        valid = np.flatnonzero(columns >= 0)
        return TermMatrix(
            columns[valid], self.values[valid], np.searchsorted(valid, self.bounds)
        )

    def presence(self, columns: np.ndarray, n_columns: int) -> np.ndarray:
        """Return a dense boolean matrix indicating which of ``columns`` each row contains."""
        index_map = np.full(n_columns, -1, np.int32)
        index_map[columns] = np.arange(len(columns))
        selected = self.renumbered(index_map)
        indicators = np.zeros((len(self.bounds) - 1, len(columns)), bool)
        indicators[arrays.offsets_to_segment_ids(selected.bounds), selected.columns] = (
            True
        )
        return indicators


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters, with one row for each of the hash ``buckets`` seen in training."""

    hash_bits: int
    buckets: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    pairs: Interactions

    def places(self) -> np.ndarray:
        """Return an array that maps each hash bucket to its parameter row, or -1 if it has none."""
        index_map = np.full(1 << self.hash_bits, -1, np.int32)
        index_map[self.buckets] = np.arange(len(self.buckets))
        return index_map

    def logits(self, terms: TermMatrix) -> np.ndarray:
        """Return each text's log odds. ``terms`` must already be remapped through ``places()``."""
        weighted = self.weights[terms.columns] * terms.values
        logits = self.bias + arrays.segment_sums(weighted, terms.bounds)
        if self.pairs.terms.size:
            logits += self.pairs.logits(
                terms.presence(self.pairs.terms, len(self.buckets))
            )
        return logits


class _TrainingConfig(NamedTuple):
    hash_bits: int
    rank: int
    pair_candidates: int
    steps: int
    seed: int


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 8_000,
    max_terms: int = 1 << 25,
    hash_bits: int = 22,
    rank: int = 8,
    pair_candidates: int = 2_048,
    steps: int = 400,
    seed: int = 0,
) -> FactorizationMachine:
    """Fit a model on ``labels`` (``doc_id``, ``toxic`` as 0 or 1) and the matching documents.

    Up to ``max_examples`` documents, half per label, are sampled by a hash of their id and
    collected to the driver as hashed terms. If they exceed ``max_terms`` terms in total (eight
    bytes each), fewer documents are sampled; none is truncated. Rows with a null id or label are
    ignored. Duplicate ids and texts are deduplicated and count as toxic if any of their labels is.
    With no examples, every text scores 0.5.

    A fifth of the sample is held out to validate the learning rate and the interactions. The
    interaction search covers the ``pair_candidates`` most frequent or informative terms and uses
    memory quadratic in that number.
    """
    sample = _collect_examples(
        _sample_examples(docs, labels, max_examples, hash_bits, seed), max_terms
    )
    is_toxic = sample["toxic"].to_numpy().astype(bool)
    buckets, values = (sample[name].combine_chunks() for name in ("buckets", "values"))
    offsets = arrays.lengths_to_offsets(buckets.value_lengths().to_numpy())
    terms = TermMatrix(
        buckets.flatten().to_numpy(), values.flatten().to_numpy(), offsets
    )
    order = np.argsort(sample["digest"].to_numpy())
    return _train(
        terms,
        is_toxic,
        order,
        _TrainingConfig(hash_bits, rank, pair_candidates, steps, seed),
    )


def toxicity_score(model: FactorizationMachine) -> Column:
    """Return the probability that ``text`` is toxic. Null or empty text is scored by the bias alone.

    Classes are balanced in training, so the score assumes a 50% prior, not the corpus base rate.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        index_map = model.places()
        scores = np.empty(len(texts))
        for chunk in arrays.slice_text_batch(texts):
            terms = hash_terms(texts[chunk], model.hash_bits)
            scores[chunk] = sigmoid(model.logits(terms.renumbered(index_map)))
        return pa.array(scores)

    return score(sanitize_text())


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add or replace the ``score`` column, which depends only on each row's text."""
    return docs.withColumn("score", toxicity_score(model))


def drop_toxic(
    docs: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD
) -> DataFrame:
    """Return rows scoring below ``threshold``, unchanged. Duplicates are kept or dropped together."""
    return docs.filter(toxicity_score(model) < threshold)


def hash_terms(texts: pa.Array, hash_bits: int) -> TermMatrix:
    """Hash words and stems into buckets, using the square root of term frequency as the value."""
    tokens = words.tokenize_alphanumeric(texts)
    row_prefixes = arrays.offsets_to_segment_ids(tokens.bounds) << hash_bits
    shift = np.uint64(64 - hash_bits)
    keys = [row_prefixes | (tokens.hashes() >> shift).view(np.int64)]
    for length in _STEM_BYTES:
        long_words = np.flatnonzero(tokens.lengths > length)
        stems = arrays.mix(tokens.load(tokens.starts[long_words], length))
        keys.append(row_prefixes[long_words] | (stems >> shift).view(np.int64))
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << hash_bits)
    frequencies = counts / np.repeat(np.diff(tokens.bounds), np.diff(offsets))
    buckets = (keys & ((1 << hash_bits) - 1)).astype(np.int32)
    return TermMatrix(buckets, np.sqrt(frequencies, dtype=np.float32), offsets)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, hash_bits: int, seed: int
) -> DataFrame:
    @arrow_udf("buckets array<int>, values array<float>")
    def extract_terms(texts: pa.Array) -> pa.Array:
        results = []
        for chunk in arrays.slice_text_batch(texts):
            columns, values, offsets = hash_terms(texts[chunk], hash_bits)
            list_arrays = [
                pa.ListArray.from_arrays(offsets, entries)
                for entries in (columns, values)
            ]
            results.append(
                pa.StructArray.from_arrays(list_arrays, ["buckets", "values"])
            )
        return pa.concat_arrays(results)

    deduplicated_labels = (
        labels.filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
    )
    negatives, positives = (
        deduplicated_labels.filter(col("toxic") == label)
        .orderBy(xxhash64(lit(seed), "doc_id"), "doc_id")
        .limit(max_examples // 2)
        for label in (0, 1)
    )
    return (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(broadcast(negatives.union(positives)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .select(
            "toxic",
            xxhash64("text").alias("digest"),
            extract_terms("text").alias("terms"),
        )
        .select("toxic", "digest", "terms.*")
    )


def _collect_examples(examples: DataFrame, max_terms: int) -> pa.Table:
    """Collect examples up to a total of ``max_terms`` terms, chosen in pseudorandom digest order."""
    materialized = materialize(examples)
    running_total = F.sum(size("buckets")).over(Window.orderBy("digest"))
    within_limit = materialized.select("digest", running_total.alias("terms")).filter(
        col("terms") <= max_terms
    )
    return materialized.filter(
        col("digest") <= within_limit.agg(F.max("digest")).first()[0]
    ).toArrow()


def _train(
    terms: TermMatrix, is_toxic: np.ndarray, order: np.ndarray, config: _TrainingConfig
) -> FactorizationMachine:
    """Select the learning rate and interactions on a validation split, then refit on all rows."""
    labels = is_toxic[order]
    is_validation = np.arange(len(order)) % _VALIDATE_ONE_IN == 0
    learning_rate = _LEARNING_RATES[0]
    buckets = []
    pairs = empty_interactions(config.rank)
    if (
        np.bincount(labels[is_validation], minlength=2).min()
        >= _MIN_VALIDATION_ROWS_PER_LABEL
    ):
        trials, importance = _fit_weights(
            terms, is_toxic, order[~is_validation], _LEARNING_RATES, config
        )
        candidates = np.argsort(-importance, kind="stable")[: config.pair_candidates]
        index_map = trials[0].places()
        batch_logits = []
        presence = []
        for rows in np.array_split(order, 1 + len(order) // _ROWS_PER_BATCH):
            batch = terms.rows(rows).renumbered(index_map)
            batch_logits.append([trial.logits(batch) for trial in trials])
            presence.append(batch.presence(candidates, len(importance)))
        logits = np.hstack(batch_logits)
        best = np.argmin(
            logistic_loss(logits, labels)
            @ balanced_sample_weights(labels, is_validation)
        )
        presence = np.vstack(presence)
        pairs = fit_interactions(
            presence, labels, logits[best], is_validation, config.rank
        )
        learning_rate = _LEARNING_RATES[best]
        buckets = trials[best].buckets[candidates[pairs.terms]]
    (model,), _ = _fit_weights(terms, is_toxic, order, [learning_rate], config)
    return replace(
        model, pairs=pairs._replace(terms=np.searchsorted(model.buckets, buckets))
    )


def _fit_weights(
    terms: TermMatrix,
    is_toxic: np.ndarray,
    rows: np.ndarray,
    learning_rates: Sequence[float],
    config: _TrainingConfig,
) -> tuple[list[FactorizationMachine], np.ndarray]:
    """Fit one linear model per learning rate, and return the models and per-term importance.

    Training minimizes the logistic loss by gradient descent on class-balanced mini-batches.
    """
    rng = np.random.default_rng(config.seed)
    rows_by_class = [rows[is_toxic[rows] == label] for label in (True, False)]
    buckets, doc_freqs, strengths = _compute_term_strengths(
        terms, rows_by_class, config.hash_bits
    )
    empty_pairs = empty_interactions(config.rank)
    models = [
        FactorizationMachine(
            config.hash_bits, buckets, np.zeros(1), weights, empty_pairs
        )
        for weights in np.zeros((len(learning_rates), len(buckets)), np.float32)
    ]
    index_map = models[0].places()
    steps = config.steps
    for step in range(steps if len(rows) else 0):
        batch_rows = np.concatenate(
            [
                rng.choice(indices, _BATCH_PER_LABEL)
                for indices in rows_by_class
                if len(indices)
            ]
        )
        columns, values, offsets = batch = terms.rows(batch_rows).renumbered(index_map)
        step_size = min(1.0, 2 - 2 * step / steps) / len(batch_rows)
        scaled_values = step_size * values * strengths[columns] ** 2
        for model, learning_rate in zip(models, learning_rates):
            errors = (sigmoid(model.logits(batch)) - is_toxic[batch_rows]).astype(
                np.float32
            )
            model.bias[:] -= step_size * errors.sum()
            updates = (
                np.repeat(learning_rate * errors, np.diff(offsets)) * scaled_values
            )
            np.subtract.at(model.weights, columns, updates)
    return models, doc_freqs * strengths


def _compute_term_strengths(
    terms: TermMatrix, rows_by_class: Sequence[np.ndarray], hash_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the buckets with enough examples, their document frequencies and their strengths.

    A strength is based on the log count ratio, shrunk when evidence is weak, and scales the term's
    weight updates. Without it, the model would fit the many rare words in a toxic example before
    the few toxic ones.
    """
    counts_by_label = np.zeros((2, 1 << hash_bits), np.int32)
    for counts, rows in zip(counts_by_label, rows_by_class):
        for row in rows:
            counts[terms.columns[terms.bounds[row] : terms.bounds[row + 1]]] += 1
    class_priors = (counts_by_label.sum(axis=1, keepdims=True) + 1) / (
        counts_by_label.sum() + 2
    )
    buckets = np.flatnonzero(
        counts_by_label[0] + counts_by_label[1] >= _MIN_EXAMPLES_PER_TERM
    )
    counts = counts_by_label[:, buckets]
    doc_freqs = counts.sum(axis=0)
    g_statistic = 2 * (
        counts * np.log(np.maximum(counts, 1) / (doc_freqs * class_priors))
    ).sum(axis=0)
    log_ratio = np.abs(np.subtract(*np.log1p(counts / class_priors)))
    strengths = _BASE_STRENGTH + log_ratio * g_statistic**2 / (
        g_statistic**2 + _EVIDENCE_SHRINKAGE**2
    )
    return buckets.astype(np.int32), doc_freqs, strengths.astype(np.float32)
