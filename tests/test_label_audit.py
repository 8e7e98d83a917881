"""Test the audit of manual labels against out-of-fold predictions from exact reference models."""

import hashlib
from collections import defaultdict

import pytest
from lexiloupe.queries.sentiment import label_audit
from tests import plain
from tests.comparing import collect_rows


def assert_audit(rows: list[tuple], folder: str, threshold: float) -> None:
    docs = {
        doc["review_id"]: doc
        for doc in plain.documents(folder)
        if doc["avis"] is not None
    }
    labels_by_text = defaultdict(set)
    probabilities_by_text = defaultdict(set)
    expected_by_fold = []
    for doc in docs.values():
        labels_by_text[doc["text"]].add(doc["avis"])
    for fold in range(4):
        train_docs = plain.filter_by_quarters([*docs.values()], *{0, 1, 2, 3} - {fold})
        tfidf = plain.Tfidf.fit(train_docs, folder)
        signed_labels = plain.to_signed_labels(train_docs)
        weights, intercept = plain.fit_logistic_regression(
            tfidf.matrix(train_docs), signed_labels, 0, 1e-4
        )
        margins = tfidf.matrix([*docs.values()]) @ weights + intercept
        expected_by_fold.append(dict(zip(docs, plain.sigmoid(margins))))

    assert sorted(review_id for review_id, *_ in rows) == list(docs)
    for review_id, label, fold, probability, conflict, verdict in rows:
        text = docs[review_id]["text"]
        probabilities_by_text[text].add(probability)
        assert (label, fold) == (
            docs[review_id]["avis"],
            hashlib.md5(text.encode()).digest()[0] // 64,
        )
        assert probability == pytest.approx(expected_by_fold[fold][review_id], abs=0.01)
        assert conflict == ({"positif", "négatif"} <= labels_by_text[text])
        label_probability = {"positif": probability, "négatif": 1 - probability}.get(
            label
        )
        expected = (
            "invalid"
            if label_probability is None
            else "suspect" if label_probability < threshold else "ok"
        )
        assert verdict == expected
    assert all(
        len(probabilities) == 1 for probabilities in probabilities_by_text.values()
    )


def test_label_audit_matches_reference_on_sample_data(spark, sample_folder):
    assert_audit(collect_rows(label_audit(spark, sample_folder)), sample_folder, 0.1)
