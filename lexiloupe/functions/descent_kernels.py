"""NumPy kernels for fitting linear classifiers, applied to batches of documents or terms.

The optimiser *state* has three slots (`PLACE_SLOTS`), each with one row per objective: the
coefficients, gradient and curvature. Earlier states retain only the first two (`TRACE_SLOTS`).
A *history* is the current state followed by earlier states, newest first. *Trials* are line search
candidates, with one row per objective and step length.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lexiloupe.functions.sparse import SparseRows

PLACE_SLOTS = 3
TRACE_SLOTS = 2

_MIN_CURVATURE = 1e-3


class MarginLoss(NamedTuple):
    """The loss ln(1 + exp(sharpness * (corner - m))) / sharpness for a signed margin m.

    Steps are preconditioned by the curvature of this loss with its sharpness set to `guide`. Each
    pass evaluates all `step_lengths`, which are multiples of the quasi-Newton step.
    """

    sharpness: float
    corner: float
    guide: float
    step_lengths: tuple[float, ...]


# Log loss is smooth enough that the full step is almost always appropriate.
LOG_LOSS = MarginLoss(sharpness=1.0, corner=0.0, guide=1.0, step_lengths=(1.0,))
# Smoothed hinge loss: within 0.007 of the exact hinge at the corner, and equal to 6 decimals from
# 0.1 away. The curvature changes whenever a document's margin crosses the corner, so the best step
# length varies widely.
HINGE_LOSS = MarginLoss(
    sharpness=100.0, corner=1.0, guide=8.0, step_lengths=(0.6, 1.2, 2.4)
)


class Objective(NamedTuple):
    """Elastic net objective: mean loss + l1 * sum(|w|) + l2 * sum(w^2) / 2."""

    loss: MarginLoss
    l1: float
    l2: float


def mix(gram: np.ndarray) -> np.ndarray:
    """Run the L-BFGS two-loop recursion on the Gram matrix of the basis vectors.

    The basis consists of the previous steps, their gradient differences and the pseudo-gradient.
    Returns the coefficients of the quasi-Newton step in that basis.
    """
    n_steps = len(gram) // 2
    pairs = [(step, step + n_steps) for step in range(n_steps)]
    pairs = [
        (s, y) for s, y in pairs if gram[s, y] > 1e-3 * np.sqrt(gram[s, s] * gram[y, y])
    ]
    direction, alphas = -np.eye(len(gram))[-1], {}
    for s, y in pairs:
        alphas[s] = gram[s] @ direction / gram[s, y]
        direction[y] -= alphas[s]
    direction *= next((gram[s, y] / gram[y, y] for s, y in pairs), 0.25)
    for s, y in reversed(pairs):
        direction[s] += alphas[s] - gram[y] @ direction / gram[s, y]
    return direction


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


class Kernels:
    """Kernels for one optimiser pass over several objectives. The intercept is not regularised."""

    def __init__(self, objectives: Sequence[Objective], intercept_id: int):
        self._l1, self._l2 = np.array([(obj.l1, obj.l2) for obj in objectives]).T[
            :, :, None
        ]
        self._intercept_id = intercept_id
        losses = [obj.loss for obj in objectives]
        n_trials = [len(loss.step_lengths) for loss in losses]
        self._owners = np.repeat(np.arange(len(losses)), n_trials)
        self._firsts = np.cumsum(n_trials) - n_trials
        trial_params = [
            (loss.sharpness, loss.corner, loss.guide, length)
            for loss in losses
            for length in loss.step_lengths
        ]
        self._sharpness, self._corner, self._guide, self._length = np.array(
            trial_params
        ).T[:, :, None]

    def by_objective(self, per_trial: np.ndarray) -> list[np.ndarray]:
        """Split per-trial values into one array per objective."""
        return np.split(per_trial, self._firsts[1:])

    def gram(self, term_ids: np.ndarray, history: np.ndarray) -> np.ndarray:
        """Return the Gram matrix of each objective's L-BFGS basis vectors."""
        basis, _ = self._basis(term_ids, self._slots(history))
        return basis @ basis.transpose(0, 2, 1)

    def propose(
        self, term_ids: np.ndarray, history: np.ndarray, mixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each trial's penalty and first-order objective change, and the trial points.

        Trials lie along the search directions whose basis coefficients are `mixes`. With an L1
        penalty, coefficients that would change sign are clipped to zero.
        """
        slots = self._slots(history)
        objective_ids = self._owners
        l1, l2 = (weight[objective_ids] for weight in self._penalties(term_ids))
        coefs = slots[0][objective_ids]
        pseudo_grad = self._slope(term_ids, slots)[objective_ids]
        basis, scale = self._basis(term_ids, slots)
        direction = np.einsum("kb,kbt->kt", mixes, basis) / scale
        trials = coefs + self._length * direction[objective_ids]
        trials[(l1 > 0) & (trials * np.where(coefs != 0, coefs, -pseudo_grad) <= 0)] = 0
        penalty = l1 * np.abs(trials) + l2 * trials**2 / 2
        change = pseudo_grad * (trials - coefs)
        return np.column_stack([penalty.sum(axis=1), change.sum(axis=1)]), trials

    def assess(
        self, batch: pa.RecordBatch, rows: SparseRows, trials: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Evaluate the trials on a batch and return the batch totals and per-cell derivatives.

        The totals are each trial's loss, then each objective's document count. The derivatives
        are each trial's gradients, then each objective's curvatures. Curvature is only used to
        precondition later steps, so it is averaged over an objective's trials.
        """
        signs = batch["sign"].to_numpy()
        slack = self._corner - signs * rows.sum_by_document(trials * rows.weights)
        losses = np.logaddexp(0, self._sharpness * slack) / self._sharpness
        gradients = -signs * _sigmoid(self._sharpness * slack)
        probs = _sigmoid(self._guide * slack)
        trial_curvatures = self.by_objective(
            self._guide * probs * (1 - probs) + _MIN_CURVATURE
        )
        curvatures = np.stack([group.mean(axis=0) for group in trial_curvatures])
        per_cell = rows.per_cell(np.vstack([gradients, curvatures]))
        per_cell *= rows.weights
        per_cell[len(gradients) :] *= rows.weights
        return (
            np.vstack([losses, np.ones_like(curvatures)]).sum(axis=1, keepdims=True),
            per_cell,
        )

    def move(
        self,
        term_ids: np.ndarray,
        values: np.ndarray,
        chosen: Sequence[int | None],
        n_docs: float,
    ) -> np.ndarray:
        """Compute the next state from the current state, its trials and their summed derivatives.

        An objective whose entry in `chosen` is None keeps its current state.
        """
        (state, trial_results), (_, l2) = self._after_place(values), self._penalties(
            term_ids
        )
        chosen_rows = self._firsts + [index or 0 for index in chosen]
        trials, gradients, curvatures = np.split(
            trial_results, [len(self._owners), 2 * len(self._owners)]
        )
        coefs = trials[chosen_rows]
        next_state = np.stack(
            [
                coefs,
                gradients[chosen_rows] / n_docs + l2 * coefs,
                curvatures / n_docs + l2,
            ]
        )
        is_unchanged = np.array([index is None for index in chosen])
        return np.concatenate(np.where(is_unchanged[:, None], state, next_state))

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return values.reshape(
            len(values) // len(self._l1), len(self._l1), values.shape[1]
        )

    def _after_place(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        state, rest = np.split(values, [PLACE_SLOTS * len(self._l1)])
        return self._slots(state), rest

    def _penalties(self, term_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        is_penalised = term_ids != self._intercept_id
        return self._l1 * is_penalised, self._l2 * is_penalised

    def _slope(self, term_ids: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return the L1 pseudo-gradient, which soft-thresholds the gradient of zero coefficients."""
        (coefs, gradient), (l1, _) = slots[:TRACE_SLOTS], self._penalties(term_ids)
        return gradient + np.where(
            coefs != 0, l1 * np.sign(coefs), -np.clip(gradient, -l1, l1)
        )

    def _basis(
        self, term_ids: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the L-BFGS basis for the active terms, scaled to unit curvature, and the scale."""
        (coefs, gradient, curvature), past_states = np.split(slots, [PLACE_SLOTS])
        pseudo_grad = self._slope(term_ids, slots)
        scale = np.sqrt(curvature) + 1e-30
        steps = -np.diff(past_states[0::TRACE_SLOTS], axis=0, prepend=[coefs])
        grad_diffs = -np.diff(past_states[1::TRACE_SLOTS], axis=0, prepend=[gradient])
        basis = np.concatenate(
            [steps * scale, grad_diffs / scale, [pseudo_grad / scale]]
        )
        return (basis * ((coefs != 0) | (pseudo_grad != 0))).transpose(1, 0, 2), scale
