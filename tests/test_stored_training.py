"""Tests for training classifiers, themes and clusters using only a published feature set."""

import numpy as np
import pytest
from lexiloupe.operators.cleaning import Cleaner
from lexiloupe.operators.vectorizer import Vectorizer
from lexiloupe.queries.sentiment import train_from_feature_set
from lexiloupe.queries.themes import themes_from_feature_set
from lexiloupe.settings import Settings
from tests import plain
from tests.comparing import collect_rows


def forbid_text_processing(monkeypatch: pytest.MonkeyPatch) -> None:
    monkeypatch.delattr(Cleaner, "clean")
    monkeypatch.delattr(Vectorizer, "counts")


def test_classifiers_match_reference_implementations(spark, folder):
    docs = plain.documents(folder)
    train_docs = plain.filter_by_quarters(docs, 1, 2, 3)
    test_docs = plain.filter_by_quarters(docs, 0)
    tfidf = plain.Tfidf.fit(docs, folder, Settings(ngram=2))
    x_train = tfidf.matrix(train_docs)
    y_train = plain.to_signed_labels(train_docs)
    x_test = tfidf.matrix(test_docs)
    rows = sorted(collect_rows(train_from_feature_set(spark, folder)))
    assert [row[1:3] for row in rows] == [
        (doc["review_id"], doc["avis"]) for doc in test_docs
    ] * 3
    assert all((score > 0) == (predicted == "positif") for *_, score, predicted in rows)
    svm_scores, logistic_scores, bayes_scores = np.array(
        [row[3] for row in rows]
    ).reshape(3, -1)

    pos_totals, neg_totals = (
        1 + x_train[y_train == sign].sum(axis=0) for sign in (1, -1)
    )
    log_ratios = np.log(pos_totals / pos_totals.sum()) - np.log(
        neg_totals / neg_totals.sum()
    )
    assert bayes_scores == pytest.approx(
        x_test @ log_ratios + np.log((y_train > 0).sum() / (y_train < 0).sum())
    )
    weights, intercept = plain.fit_logistic_regression(x_train, y_train, 0, 1e-4)
    expected_probs = plain.sigmoid(x_test @ weights + intercept)
    assert plain.sigmoid(logistic_scores) == pytest.approx(expected_probs, abs=0.005)
    weights, intercept = plain.fit_svm(x_train, y_train, 1e-3)
    assert np.mean((svm_scores > 0) == (x_test @ weights + intercept > 0)) >= 0.97


def test_annotates_new_reviews_with_term_counts_and_clusters(spark, folder):
    docs = plain.new_documents(folder)
    features = plain.Tfidf.fit(docs, folder).matrix(docs)
    rows = sorted(themes_from_feature_set(spark, folder).collect())
    assert [row[:2] for row in rows] == [
        (d["review_id"], (v > 0).sum()) for d, v in zip(docs, features)
    ]
    clusters = np.array([row.cluster for row in rows])
    assert set(clusters) - {None} == set(range(6))
    for row, vector in zip(rows, features):
        if row.n_terms:
            centroid = features[clusters == row.cluster].mean(axis=0)
            assert row.distance == pytest.approx(
                np.linalg.norm(vector - centroid), abs=1e-6
            )
        else:
            assert row[2:] == (None,) * 5
