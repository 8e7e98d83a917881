"""Test that factorizations reach a local optimum, using a dense brute-force reference."""

import itertools

import numpy as np
import pytest
from lexiloupe.functions import factor_kernels
from lexiloupe.functions.factor_kernels import nonnegative_least_squares
from lexiloupe.operators import factorization
from lexiloupe.operators.themes import coherences
from lexiloupe.queries import themes
from lexiloupe.session import create_small_df
from tests import plain
from tests.comparing import collect_rows
from tests.made_up import documents

# Loss name -> (loss function, left-factor solver given the right factor, max relative improvement).
LOSS_CHECKS = {
    "frobenius": (plain.squared_loss, plain.best_left_squared, 0.001),
    "kl": (plain.kl_loss, plain.best_left_kl, 0.005),
}


def to_dense_factors(
    factors_df, docs: list[dict], tfidf: plain.Tfidf
) -> tuple[np.ndarray, np.ndarray]:
    values = {tuple(key): value for *key, value in collect_rows(factors_df)}
    n_themes, remainder = divmod(len(values), len(docs) + len(tfidf.idf))
    assert remainder == 0
    left = [
        [values["review", str(doc["review_id"]), k] for k in range(n_themes)]
        for doc in docs
    ]
    right = [[values["term", term, k] for term in tfidf.idf] for k in range(n_themes)]
    return np.array(left), np.array(right)


@pytest.mark.parametrize(
    ("query", "name"), [(themes.nmf_frobenius, "frobenius"), (themes.nmf_kl, "kl")]
)
def test_nmf_converges_to_local_optimum(spark, folder, query, name):
    docs, (loss, solve_left, tolerance) = plain.documents(folder), LOSS_CHECKS[name]
    tfidf = plain.Tfidf.fit(docs, folder)
    x = tfidf.matrix(docs)
    left, right = to_dense_factors(query(spark, folder), docs, tfidf)
    assert left.min() >= 0 and right.min() >= 0 and not left[~x.any(axis=1)].any()
    assert right.sum(axis=1) == pytest.approx(np.ones(6))

    final_loss = loss(x, left, right)
    assert loss(x, solve_left(x, right), right) > (1 - tolerance) * final_loss
    assert loss(x, left, solve_left(x.T, left.T).T) > (1 - tolerance) * final_loss
    rank_one_factor = (
        np.abs(np.linalg.svd(x)[2][:1])
        if name == "frobenius"
        else x.sum(axis=0, keepdims=True)
    )
    assert final_loss < loss(x, solve_left(x, rank_one_factor), rank_one_factor)


@pytest.mark.parametrize("batch_sweeps", [1, 500])
def test_nonnegative_least_squares_matches_exhaustive_search(monkeypatch, batch_sweeps):
    monkeypatch.setattr(factor_kernels, "_BATCH_SWEEPS", batch_sweeps)
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 12))
    right = rng.random((5, 12)) ** 3
    right[3] = 0
    solution = nonnegative_least_squares(right @ right.T, right @ x.T)
    assert solution.T == pytest.approx(plain.best_left_squared(x, right), abs=1e-7)


def test_selection_ranks_models_by_exact_coherence(spark, folder):
    docs = plain.documents(folder)
    tfidf = plain.Tfidf.fit(docs, folder)
    doc_mask_by_term = dict(zip(tfidf.idf, tfidf.matrix(docs).T > 0))
    rows = themes.nmf_selection(spark, folder).collect()
    assert len(rows) == 2 * (3 + 6 + 9)
    best = min(rows, key=lambda row: (-row.model_coherence, row.n_themes, row.loss))
    for row in rows:
        pairs = list(
            itertools.combinations(map(doc_mask_by_term.get, row.top_terms.split()), 2)
        )
        assert len(pairs) == 45
        assert row.coherence == pytest.approx(
            np.mean([np.log(((a & b).sum() + 1) / a.sum()) for a, b in pairs])
        )
        theme_coherences = [other.coherence for other in rows if other[:2] == row[:2]]
        assert row.model_coherence == pytest.approx(np.mean(theme_coherences))
        assert row.best == (row[:2] == best[:2])


def test_coherence_collects_one_count_per_term_pair(spark, configure, monkeypatch):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 300)
    term_presence = np.random.default_rng(0).random((2000, 15)) < 0.5
    term_presence[0] = False
    docs_df = create_small_df(
        spark,
        ([np.flatnonzero(row)] for row in term_presence),
        "term_ids array<bigint>",
    )
    term_lists = [list(range(12, 2, -1)), [1, 12, 5], [4]]
    row_counts = []
    original_collect = type(docs_df).collect

    def collect_spy(df):
        row_counts.append(len(rows := original_collect(df)))
        return rows

    def reference_coherence(term_ids: list[int]) -> float:
        pairs = itertools.combinations(term_presence.T[term_ids], 2)
        return np.mean([np.log(((a & b).sum() + 1) / a.sum()) for a, b in pairs] or [0])

    monkeypatch.setattr(type(docs_df), "collect", collect_spy)
    assert coherences(docs_df, term_lists) == pytest.approx(
        list(map(reference_coherence, term_lists))
    )
    assert row_counts == [10**2 + 3**2 + 1]
