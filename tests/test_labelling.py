"""Test classification on an arbitrary label column against reference formulas."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col
from lexiloupe.operators.metrics import class_metrics
from lexiloupe.queries.sentiment import train_any_label
from lexiloupe.session import create_small_df
from tests import plain
from tests.comparing import assert_rows_equal
from tests.made_up import write_dataset


def expected_rows(folder: str) -> list[tuple]:
    docs = plain.build_documents(plain.table(folder, "delivery_reviews"))
    for doc in docs:
        is_test = hashlib.md5(doc["text"].encode()).hexdigest() < "4"
        doc["split"] = (
            "unlabelled" if doc["motif"] is None else "test" if is_test else "train"
        )
    train_docs = [doc for doc in docs if doc["split"] == "train"]
    tfidf = plain.Tfidf.fit(train_docs, folder)
    classes = sorted({doc["motif"] for doc in train_docs})
    class_masks = np.array(
        [[doc["motif"] == label for doc in train_docs] for label in classes]
    )
    smoothed_weights = 1 + class_masks @ tfidf.matrix(train_docs)
    log_likelihoods = np.log(
        smoothed_weights / smoothed_weights.sum(axis=1, keepdims=True)
    )
    scores = np.log(class_masks.mean(axis=1)) + tfidf.matrix(docs) @ log_likelihoods.T
    return [
        (
            doc["review_id"],
            doc["split"],
            doc["motif"],
            classes[best],
            1 / np.exp(s - s[best]).sum(),
        )
        for doc, s, best in zip(docs, scores, scores.round(9).argmax(axis=1))
    ]


def test_predictions_match_dense_naive_bayes(spark, folder):
    assert_rows_equal(train_any_label(spark, folder), expected_rows(folder))


def test_predictions_use_priors_when_vocabulary_is_empty(spark, tmp_path):
    rows = [(n, f"seul{n}", None, "ab"[n % 3 > 0]) for n in range(30)]
    predictions_df = train_any_label(
        spark, write_dataset(tmp_path, delivery_reviews=rows)
    )
    prior_df = predictions_df.filter("split = 'train'").agg(
        avg((col("label") == "b").cast("int"))
    )
    assert_rows_equal(
        predictions_df.select("predicted", "probability"),
        [("b", prior_df.first()[0])] * 30,
    )


def test_metrics_by_class(spark):
    pairs = [("a", "a"), ("a", "a"), ("a", "b"), ("c", "a")]
    assert_rows_equal(
        class_metrics(create_small_df(spark, pairs, "label string, predicted string")),
        [
            ("a", 2, 1, 1, 2 / 3, 2 / 3, 2 / 3, 0.5),
            ("b", 0, 1, 0, 0.0, 0.0, 0.0, 0.5),
            ("c", 0, 0, 1, 0.0, 0.0, 0.0, 0.5),
        ],
    )
