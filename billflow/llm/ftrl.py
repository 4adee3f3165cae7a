"""Sparse multinomial logistic regression trained with follow-the-regularised-leader.

The update keeps, per feature and class, an adjusted gradient sum and a sum of
squared gradients; weights follow from them in closed form, with an L1 part that
leaves most weights at zero and an L2 part that keeps the others small.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Example:
    """One training row: feature indices, their values and the class number."""
    features: np.ndarray
    values: np.ndarray
    label: int


def softmax(logits: np.ndarray) -> np.ndarray:
    shifted = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return shifted / shifted.sum(axis=-1, keepdims=True)


class FtrlModel:
    """Weights of shape (features + 1, classes); the last row is the intercept."""

    def __init__(self, n_features: int, n_classes: int, rate: float = 0.5, smoothing: float = 1.0,
                 l1: float = 0.0, l2: float = 0.0):
        self.rate, self.smoothing, self.l1, self.l2 = rate, smoothing, l1, l2
        self.sums = np.zeros((n_features + 1, n_classes))
        self.squares = np.zeros((n_features + 1, n_classes))

    def weights(self, rows=slice(None)) -> np.ndarray:
        sums, squares = self.sums[rows], self.squares[rows]
        shrunk = np.sign(sums) * np.maximum(np.abs(sums) - self.l1, 0)
        return -shrunk / ((self.smoothing + np.sqrt(squares)) / self.rate + self.l2)

    def learn(self, example: Example) -> None:
        rows = np.r_[example.features, len(self.sums) - 1]
        values = np.r_[example.values, 1.0]
        weights = self.weights(rows)
        error = softmax(values @ weights)
        error[example.label] -= 1
        gradient = values[:, None] * error
        before = self.squares[rows]
        after = before + gradient ** 2
        self.sums[rows] += gradient - (np.sqrt(after) - np.sqrt(before)) / self.rate * weights
        self.squares[rows] = after

    def fit(self, examples: list[Example], epochs: int, seed: int = 0) -> "FtrlModel":
        order = np.random.default_rng(seed)
        for _ in range(epochs):
            for i in order.permutation(len(examples)):
                self.learn(examples[i])
        return self


def temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits that gives the held-out labels the highest likelihood."""
    if not len(labels):
        return 1.0
    choices = np.exp(np.linspace(-0.5, 4, 91))
    loss = [-np.log(np.maximum(softmax(logits / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])
