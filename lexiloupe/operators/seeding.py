"""Deterministic initialization of themes and clusters from the co-occurrence of frequent terms."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from lexiloupe.errors import InvalidSettings
from lexiloupe.functions.sparse import SparseRows
from lexiloupe.operators.term_values import TermValues, zero_values
from lexiloupe.operators.vectorizer import Vectorizer
from lexiloupe.sources.shipping import ship_package

ANCHOR_TERMS = 256
MAX_DIRECTIONS = 128


class ThemeInitializer:
    """Initializes fits from the Gram matrix of the anchors, the 256 most frequent terms.

    The Gram matrix is computed once. The fits themselves cover the full vocabulary.
    """

    def __init__(self, rows: DataFrame, vectorizer: Vectorizer):
        self._spark = rows.sparkSession
        self._n_terms = vectorizer.require_terms().n_terms
        ranked_terms_df = vectorizer.vocabulary.orderBy(desc("df"), "term_id").select(
            "term_id"
        )
        self._anchors = np.sort(
            [row.term_id for row in ranked_terms_df.take(ANCHOR_TERMS)]
        )
        ship_package(self._spark)
        self._gram = _compute_gram_matrix(rows, self._anchors)

    def start(self, count: int, smoothing: float = 0.0) -> TermValues:
        """Return `count` positive initial vectors, adding `smoothing` times their mean to each."""
        if not 1 <= count <= MAX_DIRECTIONS:
            raise InvalidSettings(
                f"ask for 1 to {MAX_DIRECTIONS} themes or clusters, not {count}"
            )
        anchors, components = self._anchors, _spectral_init(self._gram, count)
        components += smoothing * components.mean(axis=0)
        # Placeholder for non-anchor terms. The first pass replaces it, regardless of its magnitude.
        default_value = 1e-3 / self._n_terms

        def get_initial_values(term_ids: np.ndarray, _: np.ndarray) -> np.ndarray:
            indices = np.searchsorted(anchors, term_ids).clip(max=len(anchors) - 1)
            return np.where(
                anchors[indices] == term_ids, components[:, indices], default_value
            )

        return zero_values(self._spark, self._n_terms, count).map(get_initial_values)


def _compute_gram_matrix(rows: DataFrame, term_ids: np.ndarray) -> np.ndarray:
    """Compute XᵀX for a small set of columns. `term_ids` must be in ascending order."""
    n_terms = len(term_ids)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_terms, n_terms))
        for batch in batches:
            cells = SparseRows.of(batch)
            col_indices = np.searchsorted(term_ids, cells.term_ids).clip(
                max=n_terms - 1
            )
            is_selected = term_ids[col_indices] == cells.term_ids
            row_indices = cells.per_cell(np.arange(len(batch)))
            dense = np.zeros((len(batch), n_terms))
            dense[row_indices[is_selected], col_indices[is_selected]] = cells.weights[
                is_selected
            ]
            gram += dense.T @ dense
        nonzero_indices = np.flatnonzero(np.tril(gram))
        yield pa.record_batch(
            {"slot": nonzero_indices, "value": gram.flat[nonzero_indices]}
        )

    partial_df = rows.select("term_ids", "weights").mapInArrow(
        compute_partial_gram, "slot long, value double"
    )
    sums = partial_df.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    lower_triangle = np.zeros((n_terms, n_terms))
    lower_triangle.flat[sums["slot"].to_numpy()] = sums["value"].to_numpy()
    return lower_triangle + np.tril(lower_triangle, -1).T


def _spectral_init(gram: np.ndarray, n_themes: int) -> np.ndarray:
    """Return the leading eigenvectors, rotated to be nearly non-negative (Huang et al., 2014).

    A few passes from this initialization reach a better optimum than dozens from a random one.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    leading_vectors = (eigenvectors * np.sqrt(eigenvalues.clip(min=0)))[:, ::-1][
        :, :n_themes
    ]
    basis = np.zeros((len(gram), n_themes))
    basis[:, : leading_vectors.shape[1]] = leading_vectors * np.where(
        (leading_vectors**3).sum(axis=0) < 0, -1, 1
    )
    rotated = basis
    for _ in range(200):
        u, _, vt = np.linalg.svd(basis.T @ rotated.clip(min=0))
        rotated = basis @ u @ vt
    # A little seeded noise keeps themes distinct when the matrix rank is lower than `n_themes`.
    components = rotated.clip(min=0).T
    components += (
        1e-3 * components.mean() * np.random.default_rng(0).random(components.shape)
    )
    return components / components.sum(axis=1, keepdims=True)
