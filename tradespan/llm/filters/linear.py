"""Logistic regression on sparse features, trained on soft (probabilistic) labels."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tradespan.llm.support.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    to_lists,
    flatten_lists,
)

FEATURE_FIELDS = "features array<int>, values array<float>"


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class Features:
    """Sparse feature matrix in coordinate (COO) format, with one row per text. Duplicate entries are summed."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns] * self.values, self.n_rows)

    def column_totals(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, row_weights[self.rows] * self.values, n_columns
        )

    def fields(self) -> dict[str, pa.Array]:
        """Convert the rows to Arrow list arrays matching the ``FEATURE_FIELDS`` schema."""
        order = np.lexsort((self.columns, self.rows))
        offsets = lengths_to_offsets(np.bincount(self.rows, None, self.n_rows))
        return {
            "features": to_lists(self.columns[order].astype(np.int32), offsets),
            "values": to_lists(self.values[order].astype(np.float32), offsets),
        }


@dataclass(frozen=True)
class LinearScorer:
    weights: np.ndarray
    bias: float

    def score(self, features: Features) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return sigmoid(features.times(self.weights) + self.bias)


def collect_examples(examples: DataFrame, max_rows: int) -> tuple[Features, np.ndarray]:
    """Collect ``FEATURE_FIELDS`` and ``target`` for up to ``max_rows`` examples, ordered by a hash of ``text``."""
    keyed_df = examples.select(
        xxhash64("text").alias("order"), "features", "values", "target"
    )
    table = keyed_df.repartition("order").orderBy("order").limit(max_rows).toArrow()
    (columns, offsets), (values, _) = (
        flatten_lists(table[name].combine_chunks()) for name in ("features", "values")
    )
    return (
        Features(len(table), offsets_to_row_indices(offsets), columns, values),
        table["target"].to_numpy(),
    )


def fit_linear(
    features: Features,
    targets: np.ndarray,
    n_columns: int,
    penalty: float,
    default: float,
) -> LinearScorer:
    """Minimise cross-entropy plus an L2 ``penalty``, adding one featureless pseudo-example with target ``default``."""

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        labels = np.append(targets, default)
        log_odds = np.append(features.times(weights), 0) + params[-1]
        errors = sigmoid(log_odds) - labels
        loss = (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + penalty / 2 * weights @ weights
        return loss, np.append(
            features.column_totals(errors, n_columns) + penalty * weights, errors.sum()
        )

    params = _minimise(loss_and_gradient, np.zeros(n_columns + 1))
    return LinearScorer(params[:-1], float(params[-1]))


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a smooth, convex objective using L-BFGS with backtracking line search."""
    history = deque(maxlen=10)
    loss, gradient = objective(params)
    for _ in range(200):
        if np.abs(gradient).max() < 1e-3:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        else:
            direction = direction / np.linalg.norm(direction)
        for step, grad_diff in history:
            direction = direction + step * (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            )
        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        if trial[0] >= loss:
            break
        if direction @ (trial[1] - gradient) > 1e-10:
            history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    return params
