"""Fit the latent factors of a factorization machine to the residuals of its linear model.

A 300-word text has 45,000 term pairs, so with random factors for every term, noise overwhelms the
few informative pairs. Terms are therefore selected first: the loss gradient is computed for every
candidate pair, and a term qualifies if its pairs are jointly significant. Factors are initialized
from the leading eigenvectors of those gradients, then trained with Adam and early stopping.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_MAX_VECTORS = 256
_ROWS_PER_BATCH = 512
# The z-score threshold for a pair, and the mean and variance of its contribution under the null.
_NOTABLE = 3.0
_CHANCE_MEAN = 0.005
_CHANCE_VARIANCE = 0.02
_STEPS, _PATIENCE, _RATE = 400, 40, 0.1


class Interactions(NamedTuple):
    """Linear presence ``weights`` and latent ``factors`` for the selected ``terms``."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Compute each row's logit in time linear in the number of terms (Rendle, 2010)."""
        pairwise = ((features @ self.factors) ** 2).sum(1) - features**2 @ (
            self.factors**2
        ).sum(1)
        return self.bias + features @ self.weights + 0.5 * pairwise


def empty_interactions(rank: int) -> Interactions:
    return Interactions(np.empty(0, np.int64), 0.0, np.empty(0), np.empty((0, rank)))


def fit_interactions(
    presence: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    validation_mask: np.ndarray,
    rank: int,
) -> Interactions:
    """Fit pairwise interactions between the ``presence`` columns on top of the base ``logits``.

    Returns an empty model unless the loss improves significantly on the validation rows.
    """
    sample_weights = balanced_sample_weights(labels, ~validation_mask)
    z_scores = _pair_gradient_z_scores(
        presence, sample_weights * (labels - sigmoid(logits))
    )
    term_scores = np.maximum(z_scores**2 - _NOTABLE**2, 0).sum(1)
    threshold = (
        len(term_scores) * _CHANCE_MEAN
        + 5 * np.sqrt(len(term_scores) * _CHANCE_VARIANCE)
        + 15
    )
    terms = np.argsort(-term_scores, kind="stable")[
        : min(_MAX_VECTORS, (term_scores > threshold).sum())
    ]
    if len(terms) < 2:
        return empty_interactions(rank)

    eigenvalues, eigenvectors = np.linalg.eigh(
        z_scores[np.ix_(terms, terms)].astype(float)
    )
    initial_factors = (
        eigenvectors * np.maximum(eigenvalues, 0) / max(eigenvalues[-1], 1)
    )[:, : -rank - 1 : -1]
    means = presence[:, terms].mean(0)
    centred = presence[:, terms] - means
    learning_rates = _RATE * np.sqrt(term_scores[terms] / term_scores.max())
    model = Interactions(terms, 0.0, np.zeros(len(terms)), 0.5 * initial_factors)
    model = _optimize_with_adam(
        model, learning_rates, centred, labels, logits, validation_mask
    )

    gains = logistic_loss(logits, labels) - logistic_loss(
        logits + model.logits(centred), labels
    )
    gains *= balanced_sample_weights(labels, validation_mask)
    if gains.sum() <= 2 * np.linalg.norm(gains):
        return empty_interactions(rank)
    centring_offsets = model.factors @ (means @ model.factors) - means * (
        model.factors**2
    ).sum(1)
    return model._replace(
        bias=model.logits(-means[None])[0], weights=model.weights - centring_offsets
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def logistic_loss(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, np.where(labels, -logits, logits))


def balanced_sample_weights(labels: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return weights that sum to 0.5 per class within ``mask`` and are zero outside it."""
    counts = np.maximum(np.bincount(labels[mask], minlength=2), 1)
    return mask / (2 * counts[labels.astype(int)])


def _pair_gradient_z_scores(presence: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Return the z-score of the loss gradient for the product of each pair of columns."""
    means = presence.mean(0, np.float32)
    gradients, variances = np.zeros((2, len(means), len(means)), np.float32)
    row_indices = np.flatnonzero(residuals)
    for batch in np.array_split(row_indices, 1 + len(row_indices) // _ROWS_PER_BATCH):
        centred = presence[batch] - means
        weighted = centred * (residuals[batch, None] * len(row_indices)).astype(
            np.float32
        )
        gradients += weighted.T @ centred
        weighted *= centred
        variances += weighted.T @ weighted
    np.fill_diagonal(gradients, 0)
    return gradients / np.sqrt(variances + 1e-6)


def _optimize_with_adam(
    model: Interactions,
    learning_rates: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    validation_mask: np.ndarray,
) -> Interactions:
    """Run Adam (Kingma and Ba, 2015) and return the model with the lowest validation loss."""
    train_weights, validation_weights = (
        balanced_sample_weights(labels, mask)
        for mask in (~validation_mask, validation_mask)
    )
    squared_features, first_moments, second_moments = features**2, [0.0] * 3, [0.0] * 3
    best_model = model
    best_loss = np.inf
    best_step = 0
    for step in range(1, _STEPS + 1):
        scores = logits + model.logits(features)
        if (
            loss := validation_weights @ logistic_loss(scores, labels)
        ) < best_loss - 1e-4:
            best_model = model
            best_loss = loss
            best_step = step
        elif step > best_step + _PATIENCE:
            break
        errors = train_weights * (sigmoid(scores) - labels)
        all_pairs_grad = features.T @ (errors[:, None] * (features @ model.factors))
        self_pairs_grad = (errors @ squared_features)[:, None] * model.factors
        gradients = errors.sum(), errors @ features, all_pairs_grad - self_pairs_grad
        first_moments = [
            0.9 * m + 0.1 * grad for m, grad in zip(first_moments, gradients)
        ]
        second_moments = [
            0.99 * v + 0.01 * grad**2 for v, grad in zip(second_moments, gradients)
        ]
        bias_correction = np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        bias_update, weight_updates, factor_updates = (
            bias_correction * m / (np.sqrt(v) + 1e-6)
            for m, v in zip(first_moments, second_moments)
        )
        model = model._replace(
            bias=model.bias - _RATE * bias_update,
            weights=model.weights - learning_rates * weight_updates,
            factors=model.factors - learning_rates[:, None] * factor_updates,
        )
    return best_model
