"""Distributed training of linear classifiers on a full vocabulary of any size.

The optimiser is orthant-wise L-BFGS (Andrew and Gao, 2007), preconditioned with the Hessian
diagonal so that rare terms converge as fast as common ones. In its vector-free form (Chen, Wang and
Zhou, 2014) a step needs only a few dot products of recent steps and gradients, so no vector has to
fit on one machine. Several objectives, each with several trial step lengths, share one pass over
the documents. Converged objectives are dropped from later passes and from the history.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col, get, lit, when

from lexiloupe.columns import ID, LABEL, POSITIVE
from lexiloupe.errors import NotConverged
from lexiloupe.functions.descent_kernels import (
    PLACE_SLOTS,
    TRACE_SLOTS,
    Kernels,
    Objective,
    mix,
)
from lexiloupe.operators.matrix import Matrix
from lexiloupe.operators.term_values import TermValues, zero_values
from lexiloupe.operators.vectorizer import FittedCorpus
from lexiloupe.session import MAX_MODEL_VALUES, limit
from lexiloupe.sources.scratch import materialize

logger = logging.getLogger(__name__)

MAX_PASSES = 1000
# A fit has converged once the objective's relative decrease over three steps is below this.
TOLERANCE = 1e-5
HISTORY_SIZE = 8

_CONVERGENCE_WINDOW = 3


@dataclass(frozen=True)
class TrainingExamples:
    """Materialised training rows with the label as `sign` and an intercept term of weight 1."""

    rows: DataFrame
    n_terms: int

    @classmethod
    def from_rows(cls, rows: DataFrame, n_terms: int) -> TrainingExamples:
        """Materialise training examples from matrix rows labelled positive or negative."""
        with_intercept = rows.select(
            ID,
            when(col(LABEL) == POSITIVE, 1.0).otherwise(-1.0).alias("sign"),
            array_append("term_ids", lit(n_terms).cast("long")).alias("term_ids"),
            array_append("weights", 1.0).alias("weights"),
        )
        return cls(materialize(with_intercept), n_terms)

    @classmethod
    def of(cls, corpus: FittedCorpus) -> TrainingExamples:
        """Build training examples from all documents of a labelled corpus."""
        return cls.from_rows(corpus.rows(), corpus.vectorizer.require_terms().n_terms)


@dataclass(frozen=True)
class Solution:
    """The fitted `coefficient` per `term_id`, the intercept, and the number of passes needed."""

    coefficients: DataFrame
    intercept: float
    n_passes: int


@dataclass
class _OptimizerState:
    """One objective's accepted values and its next step scale, which is 0 after convergence."""

    objective: Objective
    values: list[float] = field(default_factory=lambda: [np.inf] * _CONVERGENCE_WINDOW)
    scale: float = 1.0
    solution: Solution | None = None

    def choose(
        self, trial_values: np.ndarray, expected_changes: np.ndarray
    ) -> int | None:
        """Return the best trial meeting the Armijo condition, or shrink the step if none does."""
        meets_armijo = trial_values < self.values[-1] + 1e-4 * np.minimum(
            expected_changes, 0
        )
        best = int(np.where(meets_armijo, trial_values, np.inf).argmin())
        if meets_armijo[best]:
            decrease = self.values[-_CONVERGENCE_WINDOW] - trial_values[best]
            self.scale = float(decrease > TOLERANCE * trial_values[best])
            self.values.append(trial_values[best])
            return best
        step_lengths = self.objective.loss.step_lengths
        is_stalled = (
            np.abs(expected_changes).max() <= 1e-6 * TOLERANCE * self.values[-1]
        )
        self.scale *= 0.0 if is_stalled else 0.3 * min(step_lengths) / max(step_lengths)
        return None


class _IterateHistory:
    """The recent iterates of the objectives that have not yet converged, newest first.

    Each iterate is stored once, never rewritten, and released when it leaves the history window.
    """

    def __init__(self, start: TermValues):
        self._places = [start]

    @property
    def newest(self) -> TermValues:
        """The current points, gradients and curvatures."""
        return self._places[0]

    def history(self) -> TermValues:
        """Concatenate the latest iterate with the points and gradients of the earlier ones."""
        return reduce(lambda newer, older: newer.beside(older), self._places)

    def append(self, place: TermValues) -> None:
        """Store `place` as the latest iterate, evicting the oldest if the history is full."""
        previous = self.newest.pick(range(place.width // PLACE_SLOTS * TRACE_SLOTS))
        self._places[:1] = place.pinned(), previous
        if len(self._places) > HISTORY_SIZE + 1:
            self._places.pop().close()

    def keep(self, active_mask: np.ndarray) -> None:
        """Restrict later reads to the objectives selected by `active_mask`."""
        self._places = [
            iterate.pick(np.flatnonzero(np.resize(active_mask, iterate.width)))
            for iterate in self._places
        ]

    def close(self) -> None:
        """Release all stored iterates."""
        for iterate in self._places:
            iterate.close()


def minimize(
    examples: TrainingExamples, objectives: Sequence[Objective]
) -> list[Solution]:
    """Minimise each objective independently, starting from zero.

    Rescanning the cached documents is cheaper than shuffling term values to them, so objectives
    run in batches if only some of their histories fit within the model size limit.
    """
    values_per_objective = (examples.n_terms + 1) * (
        PLACE_SLOTS + TRACE_SLOTS * HISTORY_SIZE
    )
    batch_size = limit(
        examples.rows.sparkSession, MAX_MODEL_VALUES
    ) // values_per_objective or len(objectives)
    states = [_OptimizerState(objective) for objective in objectives]
    with Matrix(examples.rows) as matrix:
        for start in range(0, len(states), batch_size):
            _run_until_converged(matrix, examples, states[start : start + batch_size])
    return [state.solution for state in states]


def _run_until_converged(
    matrix: Matrix, examples: TrainingExamples, states: list[_OptimizerState]
) -> None:
    """Iterate until every objective converges, setting `solution` on each state."""
    spark = examples.rows.sparkSession
    n_terms = examples.n_terms
    with closing(
        _IterateHistory(zero_values(spark, n_terms + 1, PLACE_SLOTS * len(states)))
    ) as iterates:
        for n_passes in range(1, MAX_PASSES + 1):
            kernels = Kernels([state.objective for state in states], n_terms)
            _run_iteration(matrix, iterates, kernels, states)
            active_mask = np.array([state.scale > 0 for state in states])
            for index in np.flatnonzero(~active_mask):
                states[index].solution = _build_solution(
                    iterates.newest.pick([index]), n_terms, n_passes
                )
                logger.info("a classifier settled after %d passes", n_passes)
            if not active_mask.any():
                return
            if not active_mask.all():
                iterates.keep(active_mask)
                states = list(itertools.compress(states, active_mask))
    raise NotConverged(f"a classifier's objective still fell after {MAX_PASSES} passes")


def _run_iteration(
    matrix: Matrix,
    iterates: _IterateHistory,
    kernels: Kernels,
    states: list[_OptimizerState],
) -> None:
    """Evaluate all trial steps in one pass and append the resulting iterates to the history."""
    history = iterates.history()
    grams = history.total(kernels.gram)
    direction_coeffs = np.array(
        [state.scale * mix(gram) for state, gram in zip(states, grams)]
    )
    trial_stats, trials = history.map_with_totals(
        partial(kernels.propose, mixes=direction_coeffs)
    )
    penalties, expected_changes = trial_stats.T
    with closing(trials):
        totals, term_sums = matrix.sum_by_term(
            trials, kernels.assess, trials.width + len(states)
        )
        with closing(term_sums):
            losses = totals[: trials.width, 0]
            n_docs = totals[-1, 0]
            trial_results = map(
                kernels.by_objective, (losses / n_docs + penalties, expected_changes)
            )
            chosen = list(map(_OptimizerState.choose, states, *trial_results))
            apply_step = partial(kernels.move, chosen=chosen, n_docs=n_docs)
            iterates.append(
                iterates.newest.beside(trials).beside(term_sums).map(apply_step)
            )


def _build_solution(point: TermValues, n_terms: int, n_passes: int) -> Solution:
    stored = point.stored()
    intercept = stored.total(
        lambda term_ids, block: block[:, term_ids == n_terms].sum(axis=1)
    )
    terms = stored.table.filter(col("term_id") < n_terms)
    coefficients = terms.select("term_id", get("values", 0).alias("coefficient"))
    return Solution(coefficients, intercept.item(), n_passes)
