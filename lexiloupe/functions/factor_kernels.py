"""NumPy kernels for non-negative matrix factorisation (NMF), run per Arrow batch inside a task.

The matrix X is approximated by the product of document loadings W and term values H. Arrays in
this module have one row per theme and one column per document, term or non-zero cell.
"""

from __future__ import annotations

import numpy as np

from lexiloupe.errors import NotConverged
from lexiloupe.functions.sparse import SparseRows

# After this many coordinate descent sweeps, it is faster to solve the few unconverged columns
# individually.
_BATCH_SWEEPS = 500
_MAX_UPDATES = 200_000
_UPDATES_PER_CHECK = 5
_PRECISION = 1e-10


def nonnegative_least_squares(gram: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Minimise x^T G x / 2 - b^T x over x >= 0 for each column b of `targets`.

    Uses coordinate descent. Convergence is checked per column, so a column's result does not
    depend on the rest of the batch.
    """
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1
    gram, targets = gram / np.outer(scale, scale), targets / scale[:, None]
    tolerance = _PRECISION * np.abs(targets).max(axis=0)
    solution = np.zeros_like(targets)
    active_cols = np.flatnonzero(tolerance)
    for _ in range(_BATCH_SWEEPS):
        if not len(active_cols):
            break
        previous = solution.take(active_cols, axis=1)
        updated = previous.copy()
        for theme, target in enumerate(targets.take(active_cols, axis=1)):
            # Avoid a matrix product: its rounding would depend on a column's position in the batch.
            estimate = sum(weight * row for weight, row in zip(gram[theme], updated))
            updated[theme] = np.maximum(0, updated[theme] + target - estimate)
        solution[:, active_cols] = updated
        active_cols = active_cols[
            np.abs(updated - previous).max(axis=0) > tolerance[active_cols]
        ]
    for column in active_cols:
        solution[:, column] = _solve_by_active_set(gram, targets[:, column])
    return np.where(solution > 10 * tolerance, solution / scale[:, None], 0.0)


def _solve_by_active_set(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve one column exactly with the active set method (Lawson and Hanson, 1974).

    Each step strictly improves the objective, so no support set is visited twice.
    """
    best = np.zeros_like(target)
    while True:
        support, point = best > 0, best
        support[np.argmax(target - gram @ best)] = True
        while True:
            candidate = np.linalg.lstsq(
                gram * np.outer(support, support), target * support, None
            )[0]
            candidate *= support
            if not (infeasible := np.flatnonzero(candidate < 0)).size:
                break
            step_limits = point[infeasible] / (
                point[infeasible] - candidate[infeasible]
            )
            point = np.maximum(point + step_limits.min() * (candidate - point), 0)
            support[infeasible[step_limits.argmin()]] = False
        if candidate @ target <= best @ target * (1 + 1e-15):
            return best
        best = candidate


class Frobenius:
    """Squared loss over all cells, minimised by alternating non-negative least squares."""

    name = "frobenius"
    tolerance = 1e-4
    start_smoothing = 0.0

    @staticmethod
    def loadings(
        rows: SparseRows, values: np.ndarray, theme_gram: np.ndarray
    ) -> np.ndarray:
        """Solve for W with H fixed, given H at each cell and the Gram matrix H H^T."""
        return nonnegative_least_squares(
            theme_gram, rows.sum_by_document(values * rows.weights)
        )

    @staticmethod
    def assess(
        rows: SparseRows,
        values: np.ndarray,
        theme_gram: np.ndarray,
        loadings: np.ndarray,
    ) -> tuple[float, np.ndarray]:
        """Return the batch loss and each cell's contribution to its term's sufficient statistics."""
        cell_stats = rows.per_cell(loadings) * rows.weights
        estimate_sq_norm = np.vdot(loadings @ loadings.T, theme_gram)
        return (
            rows.weights @ rows.weights
            - 2 * np.vdot(cell_stats, values)
            + estimate_sq_norm,
            cell_stats,
        )

    @staticmethod
    def improve(
        values: np.ndarray, term_stats: np.ndarray, loading_gram: np.ndarray
    ) -> np.ndarray:
        """Update H for a batch of terms, up to a per-theme scale, from `term_stats` and W^T W."""
        return nonnegative_least_squares(loading_gram, term_stats)


class KullbackLeibler:
    """Generalised KL divergence, minimised by the multiplicative updates of Lee and Seung (2000).

    Has the same interface as `Frobenius`. The methods assume that each theme's values sum to 1.
    """

    name = "kl"
    tolerance = 1e-3
    start_smoothing = 0.3
    # A document has converged once its loss is provably within this fraction of the minimum.
    _SLACK = 3e-3
    _NEGLIGIBLE_LOSS = 1e-5
    # Multiplicative updates cannot recover from zero, so floor each value at this fraction of its
    # term's total.
    _FLOOR = 1e-5

    @classmethod
    def loadings(
        cls, rows: SparseRows, values: np.ndarray, theme_gram: np.ndarray
    ) -> np.ndarray:
        loadings = rows.sum_by_document(values * (rows.weights / values.sum(axis=0)))
        active_docs = np.arange(len(rows.lengths))
        for _ in range(_MAX_UPDATES // _UPDATES_PER_CHECK):
            current = loadings.take(active_docs, axis=1)
            for _ in range(_UPDATES_PER_CHECK):
                estimates = np.einsum("kc,kc->c", rows.per_cell(current), values)
                multipliers = rows.sum_by_document(values * (rows.weights / estimates))
                current *= multipliers
            loadings[:, active_docs] = current
            # By duality, the largest multiplier bounds a document's optimality gap.
            gap = current.sum(axis=0) * (multipliers.max(axis=0) - 1)
            loss = rows.sum_by_document(
                (rows.weights * np.log(rows.weights / estimates))[None]
            )[0]
            unconverged = gap > cls._SLACK * loss + cls._NEGLIGIBLE_LOSS
            if not unconverged.any():
                return loadings
            values = values.compress(rows.per_cell(unconverged), axis=1)
            rows = rows.subset(unconverged)
            active_docs = active_docs[unconverged]
        raise NotConverged(f"some loadings still moved after {_MAX_UPDATES} updates")

    @staticmethod
    def assess(
        rows: SparseRows,
        values: np.ndarray,
        theme_gram: np.ndarray,
        loadings: np.ndarray,
    ) -> tuple[float, np.ndarray]:
        cell_loadings = rows.per_cell(loadings)
        ratios = rows.weights / np.einsum("kc,kc->c", cell_loadings, values)
        return (
            rows.weights @ (np.log(ratios) - 1) + loadings.sum(),
            cell_loadings * ratios,
        )

    @classmethod
    def improve(
        cls, values: np.ndarray, term_stats: np.ndarray, loading_gram: np.ndarray
    ) -> np.ndarray:
        updated = values * term_stats
        return np.maximum(updated, cls._FLOOR * updated.sum(axis=0))


Loss = type[Frobenius] | type[KullbackLeibler]
LOSSES: dict[str, Loss] = {loss.name: loss for loss in (Frobenius, KullbackLeibler)}
