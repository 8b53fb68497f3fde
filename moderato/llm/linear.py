"""Linear models and calibration for bounded training samples."""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def log_loss(
    logits: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the weighted cross-entropy loss and its gradient with respect to the logits."""
    return weights @ (np.logaddexp(0, logits) - targets * logits), weights * (
        sigmoid(logits) - targets
    )


def minimise(
    objective: Objective, x0: np.ndarray, tolerance: float = 1e-6
) -> np.ndarray:
    """Run L-BFGS on a convex, non-negative `objective` until the relative improvement is at most `tolerance`."""
    x, (loss, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    while gradient.any():
        step = -_inverse_hessian_times(gradient, history)
        while (trial := objective(x + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        improvement = loss - trial[0]
        x, (loss, gradient) = x + step, trial
        if not improvement > tolerance * max(loss, 1.0):
            break
    return x


def _inverse_hessian_times(vector: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return vector / np.linalg.norm(vector)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff / (grad_diff @ grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector


class Calibration(NamedTuple):
    """Platt scaling: log-odds as a non-decreasing linear function of a model's raw scores."""

    slopes: tuple[float, ...]
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, scores: Sequence[np.ndarray], labels: np.ndarray, weights: np.ndarray
    ) -> "Calibration":
        """Fit with label smoothing, so the slopes stay finite even when the classes are perfectly separable."""
        n_positive = labels.sum()
        targets = np.where(
            labels == 1,
            (n_positive + 1) / (n_positive + 2),
            1 / (len(labels) - n_positive + 2),
        )
        inputs = np.array([*scores, np.ones(len(labels))])

        def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
            loss, logit_gradient = log_loss(coefficients @ inputs, targets, weights)
            return loss, inputs @ logit_gradient

        *slopes, intercept = minimise(objective, np.zeros(len(inputs)), 1e-9).tolist()
        if min(slopes) < 0:
            return cls.fit(
                [score * (slope > 0) for score, slope in zip(scores, slopes)],
                labels,
                weights,
            )
        return cls(tuple(slopes), intercept)

    def log_odds(self, *scores):
        return (
            sum(score * slope for score, slope in zip(scores, self.slopes))
            + self.intercept
        )
