"""Probability calibration and decision threshold selection on a bounded sample."""

from __future__ import annotations

import numpy as np

_NEWTON_STEPS = 25


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
) -> np.ndarray:
    """Fit an L2-regularized logistic regression and return its weights, with the intercept last."""
    design = np.column_stack([features, np.ones(len(labels))])
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(np.einsum("nf,f->n", design, weights))
        gradient = np.einsum("nf,n->f", design, probs - labels) + l2_penalty * weights
        hessian = np.einsum("nf,n,ng->fg", design, probs * (1 - probs), design)
        weights -= (
            np.linalg.pinv(hessian + l2_penalty * np.eye(len(weights))) @ gradient
        )
    return weights


def best_threshold(
    scores: np.ndarray, labels: np.ndarray, recall_weight: float = 1.0
) -> float:
    """Return the midpoint threshold that maximizes F-beta, or 0.5 if either class is missing.

    A ``recall_weight`` (beta) above 1 penalizes false negatives more than false positives.
    """
    if labels.all() or not labels.any():
        return 0.5
    negated_scores, ranks = np.unique(-scores, return_inverse=True)
    true_pos = np.cumsum(np.bincount(ranks, labels))
    predicted_pos = np.cumsum(np.bincount(ranks))
    best_idx = int(
        np.argmax(true_pos / (recall_weight**2 * labels.sum() + predicted_pos))
    )
    return float(-np.append(negated_scores, 0.0)[best_idx : best_idx + 2].mean())
