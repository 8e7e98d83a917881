"""Test that theme IDs are stable across model versions and a new theme gets the last ID."""

import itertools
import random

import numpy as np
import pytest
from lexiloupe.operators.theme_matching import solve_linear_assignment
from lexiloupe.queries.themes import emerging_themes
from tests import plain
from tests.comparing import collect_rows
from tests.made_up import documents


def max_assignment_gain(gains: np.ndarray) -> float:
    rows = range(len(gains))
    assignments = itertools.permutations(range(gains.shape[1]), len(gains))
    return max(gains[rows, columns].sum() for columns in assignments)


@pytest.mark.parametrize("shape", [(1, 1), (1, 4), (3, 3), (4, 6), (5, 5)])
def test_linear_assignment_is_optimal(shape):
    for seed in range(60):
        gains = np.random.default_rng(seed).random(shape).round(seed % 3)
        columns = solve_linear_assignment(gains)
        assert len(set(columns)) == len(gains)
        assert gains[range(len(gains)), columns].sum() == pytest.approx(
            max_assignment_gain(gains)
        )


def test_both_model_versions_match_dense_reference(spark, folder):
    rows = collect_rows(emerging_themes(spark, folder))
    weights = {tuple(row[:3]): row[3] for row in rows}
    theme_stats = {(*row[:2], *row[4:]) for row in rows}
    all_terms = sorted({row[2] for row in rows})
    unit_vectors = []
    theme_sizes = []
    for version, docs in enumerate(
        [plain.documents(folder), plain.new_documents(folder)], 1
    ):
        tfidf, themes = plain.Tfidf.fit(docs, folder), range(5 + version)
        aligned_weights = np.array(
            [[weights.get((version, k, term), 0) for term in all_terms] for k in themes]
        )
        unit_vectors.append(
            aligned_weights / np.linalg.norm(aligned_weights, axis=1, keepdims=True)
        )
        right = np.array(
            [[weights.pop((version, k, term)) for term in tfidf.idf] for k in themes]
        )
        x = tfidf.matrix(docs)
        left = plain.best_left_squared(x, right)
        assert right.min() >= 0 and right.sum(axis=1) == pytest.approx(
            np.ones(len(themes))
        )
        refit_loss = plain.squared_loss(x, left, plain.best_left_squared(x.T, left.T).T)
        assert refit_loss > 0.998 * plain.squared_loss(x, left, right)
        theme_sizes += [
            *np.bincount(left[left.any(axis=1)].argmax(axis=1), minlength=len(themes))
        ]
    assert not weights

    cosines = unit_vectors[0] @ unit_vectors[1].T
    assert cosines.trace() == pytest.approx(max_assignment_gain(cosines))
    _, _, n_docs, similarities = zip(*sorted(theme_stats))
    assert similarities == pytest.approx(
        [*cosines.diagonal()] * 2 + [cosines[:, 6].max()]
    )
    assert list(n_docs) == theme_sizes
