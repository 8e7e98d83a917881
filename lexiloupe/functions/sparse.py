"""NumPy views of the Arrow batches that iterative fits work on inside a task.

Arrays here have one row per theme, cluster or model, and one column per document, term or cell.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Lists of `width` values each, as the columns of an array."""
    return np.ascontiguousarray(lists.flatten().to_numpy().reshape(-1, width).T)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """The inverse of `to_matrix`."""
    offsets = np.arange(matrix.shape[1] + 1, dtype=np.int32) * len(matrix)
    return pa.ListArray.from_arrays(offsets, matrix.T.ravel())


def to_record_batch(table: pa.Table) -> pa.RecordBatch:
    """All rows of a table, which may have none, as one batch."""
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )


class SparseRows:
    """The non-zero cells of some documents, one document after the other."""

    def __init__(self, lengths: np.ndarray, term_ids: np.ndarray, weights: np.ndarray):
        self.lengths = lengths
        self.term_ids = term_ids
        self.weights = weights
        self._filled = np.flatnonzero(lengths)
        self._starts = (np.cumsum(lengths) - lengths)[self._filled]

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> SparseRows:
        """A view of the lists `term_ids` and `weights` of a batch."""
        cells = (batch[name].flatten().to_numpy() for name in ("term_ids", "weights"))
        return cls(batch["term_ids"].value_lengths().to_numpy(), *cells)

    def subset(self, wanted: np.ndarray) -> SparseRows:
        """The documents where `wanted` is true."""
        cells = self.per_cell(wanted)
        return type(self)(
            self.lengths[wanted], self.term_ids[cells], self.weights[cells]
        )

    def per_cell(self, per_document: np.ndarray) -> np.ndarray:
        """Repeat each document's values for each of its cells."""
        return np.repeat(per_document, self.lengths, axis=-1)

    def owners(self) -> np.ndarray:
        """The position of each cell's document."""
        return self.per_cell(np.arange(len(self.lengths)))

    def sum_by_document(self, per_cell: np.ndarray) -> np.ndarray:
        """Add up the cells of each document."""
        sums = np.zeros((len(per_cell), len(self.lengths)))
        if len(self._filled):
            sums[:, self._filled] = np.add.reduceat(per_cell, self._starts, axis=1)
        return sums

    def sum_by_term(self, per_cell: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct term ids, and the sum of each one's cells."""
        encoded = pa.array(self.term_ids).dictionary_encode()
        slots = encoded.indices.to_numpy()
        term_ids = encoded.dictionary.to_numpy()
        return term_ids, np.stack(
            [np.bincount(slots, row, len(term_ids)) for row in per_cell]
        )
