"""Select whole documents to match a token budget as closely as possible, given counts per length.

A proportional allocation across lengths first brings the total within one document of the budget.
A bounded knapsack then refines it by adding and removing documents. Any optimal solution can be
reached by adding only while below the budget and removing only while above it (Pisinger, 1999), so
the dynamic programming (DP) table only needs sums within the maximum document length of the budget.
The result is exact for any input size.
"""

import bisect

import numpy as np

_UNREACHABLE = np.iinfo(np.int64).max


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each size to select so that the total is closest to `budget`.

    `sizes` is in descending order, and `counts` holds the number of documents available for each.
    Ties go to the lower total.
    """
    if not len(sizes):
        return np.zeros_like(counts)
    size_gcd = int(np.gcd.reduce(sizes))
    sizes = sizes // size_gcd
    goal = min((2 * budget + size_gcd - 1) // (2 * size_gcd), int(sizes @ counts))
    selected = _allocate_proportionally(sizes, counts, goal, rng)
    # With the sizes shuffled, a few documents are enough to cover nearly all reachable sums.
    order = rng.permutation(len(sizes))
    knapsack = _Knapsack(sizes[order], selected[order], int(sizes @ selected) - goal)
    knapsack.fill((counts - selected)[order])
    selected[order] += knapsack.changes(
        beyond_goal=(budget - goal * size_gcd) / size_gcd
    )
    return selected


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Round each size's share of the budget stochastically, carrying the error to the next size."""
    selected = np.zeros_like(counts)
    total = int(sizes @ counts)
    cumulative = 0
    allocated = 0
    for index, (size, count) in enumerate(zip(sizes.tolist(), counts.tolist())):
        cumulative += size * count
        quota = budget * cumulative // total - allocated
        selected[index] = n_docs = min(
            max((quota + int(rng.integers(size))) // size, 0), count
        )
        allocated += size * n_docs
    return selected


class _Knapsack:
    """DP table of the sums around the budget (slot `_goal`), with backpointers for each sum.

    Selected documents are removed in a fixed order, `_line`. For each sum, `_passed` records how
    far removal has advanced through that order. Of two paths to the same sum, the one with the
    lower `_passed` dominates the other, so only that path is kept.
    """

    def __init__(self, sizes: np.ndarray, selected: np.ndarray, excess: int):
        self._sizes, self._goal = sizes, int(sizes.max())
        self._start = self._goal + excess
        self._passed = np.full(2 * self._goal + 1, _UNREACHABLE)
        self._passed[self._start] = 0
        indices = np.flatnonzero(selected)
        ends = np.cumsum(selected[indices])
        self._line = list(
            zip(indices.tolist(), (ends - selected[indices]).tolist(), ends.tolist())
        )
        # Removals at or after this position in `_line` have been tried from every over-budget sum.
        self._tried_from = _UNREACHABLE
        # Step ids start at 1. Each move creates a batch of steps and stores their predecessors.
        self._last_step = np.zeros(len(self._passed), np.int64)
        self._first_steps, self._moves = [1], []

    def fill(self, available: np.ndarray) -> None:
        """Try adding the `available` documents one size at a time, until the goal is reached."""
        self._remove_from(np.array([self._start]))
        for index in np.flatnonzero(available):
            if self._is_met:
                break
            slots = np.flatnonzero(self._passed < _UNREACHABLE)
            for _ in range(available[index]):
                slots = slots[slots < self._goal]
                if self._is_met or not len(slots):
                    break
                slots = self._remove_from(
                    self._move(slots, index, 1, self._passed[slots])
                )

    def changes(self, beyond_goal: float) -> np.ndarray:
        """Backtrack from the sum closest to the budget and return the count delta for each size."""
        reachable = np.flatnonzero(self._passed < _UNREACHABLE)
        step = self._last_step[
            reachable[np.abs(reachable - self._goal - beyond_goal).argmin()]
        ]
        deltas = np.zeros_like(self._sizes)
        while step:
            move_index = bisect.bisect_right(self._first_steps, step) - 1
            index, delta, predecessors = self._moves[move_index]
            deltas[index] += delta
            step = predecessors[step - self._first_steps[move_index]]
        return deltas

    @property
    def _is_met(self) -> bool:
        return self._passed[self._goal] < _UNREACHABLE

    def _remove_from(self, improved: np.ndarray) -> np.ndarray:
        """Try removals from over-budget `improved` slots; return `improved` plus any new ones."""
        for index, start, end in self._line:
            if self._is_met or start >= self._tried_from:
                break
            slots, improved_batches = improved, [improved]
            while len(
                slots := slots[(slots > self._goal) & (self._passed[slots] < end)]
            ):
                slots = self._move(
                    slots, index, -1, np.maximum(self._passed[slots], start) + 1
                )
                improved_batches.append(slots)
            improved = np.unique(np.concatenate(improved_batches))
        self._tried_from = 0
        return improved

    def _move(
        self, slots: np.ndarray, index: int, delta: int, positions: np.ndarray
    ) -> np.ndarray:
        """Add or remove one document at each of `slots` and return the improved target slots."""
        targets = slots + delta * self._sizes[index]
        is_better = positions < self._passed[targets]
        targets = targets[is_better]
        previous_positions = self._passed[targets[targets > self._goal]]
        self._tried_from = previous_positions.max(initial=self._tried_from)
        self._moves.append((index, delta, self._last_step[slots[is_better]]))
        self._passed[targets] = positions[is_better]
        self._last_step[targets] = self._first_steps[-1] + np.arange(len(targets))
        self._first_steps.append(self._first_steps[-1] + len(targets))
        return targets
