"""A kernel support vector machine using the Nystrom approximation (Williams and Seeger, NIPS 2000).

The kernel is evaluated only between examples and a few landmarks. Whitening these similarities by the landmark
kernel matrix gives features whose inner products approximate the full kernel, so a linear SVM can be fitted.
"""

from __future__ import annotations

import numpy as np

MIN_EIGENVALUE = 1e-4
# The bias is the weight of a constant feature. A large constant leaves it almost unregularized.
BIAS_FEATURE = 10.0
TOLERANCE = 1e-9


def whitening_matrix(landmark_kernel: np.ndarray) -> np.ndarray:
    """Return the projection from landmark similarities to features. Redundant landmarks add no features."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    above_threshold = eigenvalues > MIN_EIGENVALUE
    return eigenvectors[:, above_threshold] / np.sqrt(eigenvalues[above_threshold])


def fit_svm(
    similarities: np.ndarray,
    landmark_kernel: np.ndarray,
    labels: np.ndarray,
    costs: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit a maximum-margin classifier to labels of 1 and -1, and return the landmark coefficients and bias.

    Uses the squared hinge loss, weighted per example by ``costs``. The loss is piecewise quadratic, so
    Newton's method converges to its minimum in a few steps (Chapelle, Neural Computation 2007).
    """
    projection = whitening_matrix(landmark_kernel)
    signed_features = (
        np.column_stack([similarities @ projection, np.full(len(labels), BIAS_FEATURE)])
        * labels[:, None]
    )

    def compute_loss(weights: np.ndarray) -> float:
        return (
            weights @ weights / 2
            + costs @ np.maximum(1 - signed_features @ weights, 0) ** 2
        )

    weights, previous_loss = np.zeros(signed_features.shape[1]), np.inf
    while (current_loss := compute_loss(weights)) < previous_loss * (1 - TOLERANCE):
        violates_margin = signed_features @ weights < 1
        weighted_features = (
            2 * signed_features[violates_margin].T * costs[violates_margin]
        )
        step = (
            np.linalg.solve(
                np.eye(len(weights))
                + weighted_features @ signed_features[violates_margin],
                weighted_features.sum(1),
            )
            - weights
        )
        while compute_loss(weights + step) > current_loss:
            step /= 2
        weights, previous_loss = weights + step, current_loss
    return projection @ weights[:-1], float(weights[-1] * BIAS_FEATURE)
