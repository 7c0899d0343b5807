"""Weak supervision: learning from the votes of noisy labelers, without hand-labeled data.

Both models take deduplicated examples weighted by their counts, so their input stays small
regardless of corpus size.
"""

import numpy as np

# The prior is equivalent to each labeler having cast 16 correct votes out of 20.
_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 20
_MAX_ROUNDS = 1000
_TOLERANCE = 1e-9


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, is_known_positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each example's probability of being positive.

    `votes` has a column of 1, 0 or -1 per labeler, and `is_known_positive` marks known positives.
    Expectation-maximisation alternates between the two estimates (Dawid and Skene, 1979). The
    class prior is uniform, and accuracies are clipped to a minimum of 0.5.
    """
    accuracy = np.full(votes.shape[1], _PRIOR_ACCURACY)
    total_votes = counts @ (votes != 0) + _PRIOR_VOTES
    for _ in range(_MAX_ROUNDS):
        positive_prob = np.where(
            is_known_positive, 1.0, sigmoid(votes @ log_odds(accuracy))
        )
        correct_votes = (counts * positive_prob) @ (votes > 0) + (
            counts * (1 - positive_prob)
        ) @ (votes < 0)
        previous_accuracy = accuracy
        accuracy = np.maximum(
            (correct_votes + _PRIOR_ACCURACY * _PRIOR_VOTES) / total_votes, 0.5
        )
        if np.abs(accuracy - previous_accuracy).max() < _TOLERANCE:
            break
    return accuracy, positive_prob


def fit_logistic(
    features: np.ndarray, soft_labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to soft labels, with L2 regularisation towards `prior`."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        cross_entropy = counts @ (np.logaddexp(0, logits) - soft_labels * logits)
        return cross_entropy + np.square(weights - prior).sum() / 2

    weights = prior
    for _ in range(_MAX_ROUNDS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - soft_labels)) + weights - prior
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights
