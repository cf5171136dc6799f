"""A second-order factorisation machine for binary labels (Rendle, 2010), on batches of sparse rows.

Each feature has a weight and a short vector of latent factors; two features interact through the dot product of their
vectors. The sum over all pairs is half of "the square of the sum minus the sum of the squares", so a row is scored in
linear time.
"""

from dataclasses import dataclass

import numpy as np

from twinshelf.llm.arrays import bounds_to_row_indices, mark_run_starts, take_rows


@dataclass(frozen=True)
class SparseRows:
    """Feature indices and values in compressed sparse row (CSR) layout. Rows must not be empty."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at `row_indices`."""
        features, bounds = take_rows(self.features, self.bounds, row_indices)
        return SparseRows(
            features, take_rows(self.values, self.bounds, row_indices)[0], bounds
        )


def initialize_parameters(num_features: int, rank: int, seed: int) -> np.ndarray:
    """Create a parameter matrix with one column per feature: a zero weight followed by `rank` small random factors."""
    parameters = (
        np.random.default_rng(seed)
        .normal(0, 0.01, (1 + rank, num_features))
        .astype(np.float32)
    )
    parameters[0] = 0
    return parameters


def predict_probabilities(parameters: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Return the probability of label 1 for each row."""
    return _forward(parameters, rows)[0]


def apply_adagrad_step(
    parameters: np.ndarray,
    squared_grad_sums: np.ndarray,
    rows: SparseRows,
    labels: np.ndarray,
    rate: float,
    penalty: float,
) -> None:
    """Apply one AdaGrad step on the logistic loss of `rows`, updating `parameters` and `squared_grad_sums` in place."""
    probabilities, terms, sums = _forward(parameters, rows)
    row_indices = bounds_to_row_indices(rows.bounds)
    entry_gradients = sums[:, row_indices] - terms
    entry_gradients[0] = 1
    entry_gradients *= ((probabilities - labels) / len(labels))[
        row_indices
    ] * rows.values

    order = np.argsort(rows.features, kind="stable")
    starts = np.flatnonzero(mark_run_starts(rows.features[order]))
    active_features = rows.features[order[starts]]
    gradient = (
        np.add.reduceat(entry_gradients[:, order], starts, axis=1)
        + penalty * parameters[:, active_features]
    )
    squared_grad_sums[:, active_features] += gradient**2
    parameters[:, active_features] -= (
        rate * gradient / np.sqrt(squared_grad_sums[:, active_features])
    )


def _forward(
    parameters: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms = parameters.take(rows.features, axis=1) * rows.values
    sums = np.add.reduceat(terms, rows.bounds[:-1], axis=1, dtype=np.float64)
    sum_of_squares = np.add.reduceat(
        (terms[1:] ** 2).sum(axis=0), rows.bounds[:-1], dtype=np.float64
    )
    logits = sums[0] + ((sums[1:] ** 2).sum(axis=0) - sum_of_squares) / 2
    return (1 + np.tanh(logits / 2)) / 2, terms, sums
