"""Brute-force reference implementations for results that cannot be expressed in SQL."""

import numpy as np


def pairwise_auc(labels, scores) -> float:
    """Return the fraction of correctly ranked (positive, negative) pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return ((score_diffs > 0) + (score_diffs == 0) / 2).mean()


def standardise(points) -> np.ndarray:
    points = np.asarray(points, float)
    return (points - points.mean(axis=0)) / np.where(
        points.std(axis=0) > 0, points.std(axis=0), 1
    )


def assign_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - centres[None], axis=2).argmin(axis=1)


def fit_best_kmeans(
    points: np.ndarray, k: int, num_restarts: int = 60
) -> tuple[float, np.ndarray]:
    """Return the best cost and labels over random restarts, half of which seed a centre at the farthest outlier."""
    rng, fits = np.random.default_rng(0), []
    for restart in range(num_restarts):
        centres = points[rng.choice(len(points), k, replace=False)]
        if restart % 2:
            centres[0] = points[np.linalg.norm(points, axis=1).argmax()]
        prev_labels, labels = None, assign_nearest_centres(points, centres)
        while not np.array_equal(prev_labels, labels):
            centres = np.array(
                [points[labels == c].mean(axis=0) for c in np.unique(labels)]
            )
            prev_labels, labels = labels, assign_nearest_centres(points, centres)
        fits.append((np.square(points - centres[labels]).sum(), labels))
    return min(fits, key=lambda fit: fit[0])


def fit_logistic_regression(features, labels, c: float = 1.0) -> np.ndarray:
    """Fit the intercept and weights using a fixed Hessian bound, which guarantees the loss never increases."""
    design = with_intercept(features)
    penalty = np.diag([0.0] + [1.0] * (design.shape[1] - 1))
    inverse_bound = np.linalg.inv(c * design.T @ design / 4 + penalty)
    weights = np.zeros(design.shape[1])
    for _ in range(5_000):
        weights -= inverse_bound @ (
            c * design.T @ (sigmoid(design @ weights) - np.asarray(labels))
            + penalty @ weights
        )
    return weights


def with_intercept(features) -> np.ndarray:
    features = np.nan_to_num(np.asarray(features, float), nan=0, posinf=0, neginf=0)
    return np.column_stack([np.ones(len(features)), features])


def sigmoid(margin):
    return (1 + np.tanh(margin / 2)) / 2
