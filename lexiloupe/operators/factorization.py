"""Non-negative matrix factorisation (NMF) of a TF-IDF matrix, treating missing entries as zeros.

MLlib has no equivalent: its ALS treats missing entries as unobserved and does not support KL loss.
Here each iteration is one pass over the documents. Each task solves for the loadings of its own
documents and emits per-term sums, which are used to update the term values. Loadings are never kept
between passes, so lineage does not grow and a failed task can simply be retried.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from contextlib import closing
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from lexiloupe.errors import InvalidSettings, NotConverged
from lexiloupe.functions.factor_kernels import LOSSES, Loss
from lexiloupe.functions.sparse import SparseRows
from lexiloupe.operators.matrix import Matrix, select_matrix_columns
from lexiloupe.operators.seeding import ThemeInitializer
from lexiloupe.operators.term_values import TermValues
from lexiloupe.operators.vectorizer import Vectorizer
from lexiloupe.session import run_concurrently

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 1000


class Themes:
    """The theme-term factor: `values` with one weight per term and theme, and its Gram matrix."""

    def __init__(self, values: TermValues):
        self.values = values
        self.gram = values.total(lambda _, block: block @ block.T)

    @classmethod
    def normalized(cls, values: TermValues, n_terms: int) -> Themes:
        """Normalise each stored theme to sum to 1. An all-zero theme becomes uniform."""
        sums = values.total(lambda _, block: block.sum(axis=1, keepdims=True))
        divisors = np.where(sums, sums, n_terms)
        return cls(values.map(lambda _, block: (block + (sums == 0)) / divisors))


def project(rows: DataFrame, themes: Themes, loss: Loss) -> DataFrame:
    """Replace each document's `term_ids` and `weights` with its `loadings` on fixed themes."""
    gram = themes.gram
    return Matrix(rows).with_results(
        themes.values,
        lambda _, cells, values: loss.loadings(cells, values, gram),
        "loadings",
    )


@dataclass(frozen=True)
class Factorization:
    """The fitted themes, with the loss function, its final value and the iteration count."""

    themes: Themes
    loss: Loss
    final_loss: float
    iterations: int


class Factorizer:
    """Fits any number of NMF models to one materialised matrix."""

    def __init__(self, rows: DataFrame, vectorizer: Vectorizer):
        self._rows = select_matrix_columns(rows)
        self._n_terms = vectorizer.n_terms
        self._seeder = ThemeInitializer(rows, vectorizer)

    def fit(self, n_themes: int, loss_name: str) -> Factorization:
        """Fit a single factorisation."""
        return self.fit_all([(n_themes, loss_name)])[0]

    def fit_all(self, configs: Iterable[tuple[int, str]]) -> list[Factorization]:
        """Fit one factorisation per `(n_themes, loss_name)` pair, concurrently."""
        with Matrix(self._rows) as matrix:
            spark = self._rows.sparkSession
            return run_concurrently(
                spark, lambda config: self._fit(matrix, *config), configs
            )

    def _fit(self, matrix: Matrix, n_themes: int, loss_name: str) -> Factorization:
        """Alternately update the two factors until the loss converges."""
        if loss_name not in LOSSES:
            raise InvalidSettings(
                f"loss must be one of {list(LOSSES)}, not {loss_name!r}"
            )
        loss, previous_loss = LOSSES[loss_name], np.inf
        values = self._seeder.start(n_themes, loss.start_smoothing).stored()
        for iteration in range(1, MAX_ITERATIONS + 1):
            themes = Themes.normalized(values, self._n_terms)
            current_loss, updated_values = _update_themes(matrix, themes, loss)
            if previous_loss - current_loss <= loss.tolerance * current_loss + 1e-9:
                updated_values.close()
                log_format = "%d themes: %s loss %.6f after %d iterations"
                logger.info(log_format, n_themes, loss_name, current_loss, iteration)
                return Factorization(themes, loss, current_loss, iteration)
            values.close()
            previous_loss = current_loss
            values = updated_values
        raise NotConverged(
            f"the {loss_name} loss still fell after {MAX_ITERATIONS} iterations"
        )


def _update_themes(
    matrix: Matrix, themes: Themes, loss: Loss
) -> tuple[float, TermValues]:
    """Run one pass. Return the loss of `themes` and the updated values, stored but unnormalised."""
    gram = themes.gram

    def compute_batch_stats(
        _, cells: SparseRows, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        loadings = loss.loadings(cells, values, gram)
        batch_loss, term_stats = loss.assess(cells, values, gram, loadings)
        return (
            np.column_stack([np.full(len(gram), batch_loss), loadings @ loadings.T]),
            term_stats,
        )

    totals, term_stats = matrix.sum_by_term(
        themes.values, compute_batch_stats, len(gram)
    )
    with closing(term_stats):
        values_with_stats = themes.values.beside(term_stats)
        updated_values = values_with_stats.map(
            lambda _, block: loss.improve(*np.split(block, 2), totals[:, 1:])
        )
        return max(0.0, float(totals[0, 0])), updated_values.stored()
