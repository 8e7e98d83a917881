"""Tests that theme queries are consistent with the deterministic NMF factors."""

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pytest

from lexiloupe.operators.themes import with_main_themes
from lexiloupe.queries import sentiment, themes
from lexiloupe.session import create_small_df
from tests import plain
from tests.comparing import assert_rows_equal, collect_rows
from tests.made_up import SENTIMENT_WORDS, TOPIC_WORDS
from tests.test_factorization import to_dense_factors


@dataclass
class FittedThemes:
    docs: list[dict]
    tfidf: plain.Tfidf
    loadings: np.ndarray
    values: np.ndarray

    def top_terms(self, theme: int) -> list[tuple[str, float]]:
        return sorted(
            zip(self.tfidf.idf, self.values[theme]), key=lambda pair: -pair[1]
        )[:10]

    def name(self, theme: int | None) -> str | None:
        return (
            None
            if theme in (None, -1)
            else " ".join(t for t, _ in self.top_terms(theme)[:3])
        )

    def main_themes(self) -> list[int]:
        return [int(row.argmax()) if row.any() else -1 for row in self.loadings]


def top_two_themes(loadings: np.ndarray) -> list[int | None]:
    return (
        [int(k) for k in np.argsort(-loadings, kind="stable") if loadings[k] > 0]
        + [None, None]
    )[:2]


@pytest.fixture(scope="module")
def fitted(spark, odd_folder) -> FittedThemes:
    docs = plain.documents(odd_folder)
    tfidf = plain.Tfidf.fit(docs, odd_folder)
    return FittedThemes(
        docs,
        tfidf,
        *to_dense_factors(themes.nmf_frobenius(spark, odd_folder), docs, tfidf),
    )


def test_with_main_themes_handles_ties_and_zero_loadings(spark):
    rows = [(1, [0.0, 2.0, 2.0]), (2, [0.0, 0.0, 1.0]), (3, [0.0, 0.0, 0.0])]
    labeled_df = with_main_themes(
        create_small_df(spark, rows, "id int, loadings array<double>"), "abc"
    )
    assert_rows_equal(
        labeled_df.drop("loadings"),
        [(1, 1, 0.5, 2, 0.5, "b"), (2, 2, 1.0, None, None, "c"), (3, *[None] * 5)],
    )


def test_extract_themes_returns_top_terms_and_review_counts(spark, odd_folder, fitted):
    theme_counts = Counter(fitted.main_themes())
    expected = [
        (
            theme,
            rank,
            *weighted_term,
            theme_counts[theme],
            theme_counts[theme] / len(fitted.docs),
        )
        for theme in range(6)
        for rank, weighted_term in enumerate(fitted.top_terms(theme), 1)
    ]
    assert_rows_equal(themes.extract_themes(spark, odd_folder), expected)


def test_theme_labels_match_top_two_loadings(spark, odd_folder, fitted):
    def build_expected_row(doc: dict, loadings: np.ndarray) -> tuple:
        main, second = (
            (k, None if k is None else loadings[k] / loadings.sum())
            for k in top_two_themes(loadings)
        )
        return doc["review_id"], *main, *second, fitted.name(main[0])

    assert_rows_equal(
        themes.theme_labels(spark, odd_folder),
        map(build_expected_row, fitted.docs, fitted.loadings),
    )


def test_theme_report_includes_sentiment_counts_and_example_review(
    spark, odd_folder, fitted
):
    def build_expected_row(theme: int) -> tuple:
        doc_indices = [
            i for i, main in enumerate(fitted.main_themes()) if main == theme
        ]
        label_counts = Counter(fitted.docs[i]["avis"] for i in doc_indices)
        example = {}
        if doc_indices and theme >= 0:
            example = fitted.docs[
                max(doc_indices, key=lambda i: fitted.loadings[i, theme])
            ]
        counts = len(doc_indices), label_counts["positif"], label_counts["négatif"]
        return (
            theme,
            fitted.name(theme),
            *counts,
            example.get("review_id"),
            example.get("text"),
        )

    assert_rows_equal(
        themes.theme_report(spark, odd_folder), map(build_expected_row, range(-1, 6))
    )


@pytest.mark.parametrize(
    ("query", "column", "group_of"),
    [
        (
            themes.theme_sentiment_trend,
            "posted_at",
            lambda timestamp: timestamp.date().replace(day=1),
        ),
        (themes.product_themes, "product_id", int),
    ],
)
def test_theme_distribution_by_group(
    spark, odd_folder, fitted, query, column, group_of
):
    assignments = [
        (group_of(doc[column]), theme, doc["avis"])
        for doc, theme in zip(fitted.docs, fitted.main_themes())
        if doc[column] is not None
    ]
    group_counts = Counter(group for group, *_ in assignments)
    label_counts = Counter(assignments)
    expected = [
        (
            group,
            theme,
            fitted.name(theme),
            n,
            label_counts[group, theme, "négatif"],
            n / group_counts[group],
        )
        for (group, theme), n in Counter(row[:2] for row in assignments).items()
    ]
    assert_rows_equal(query(spark, odd_folder), expected)


def test_theme_importance_ranks_most_predictive_theme_first(spark, odd_folder, fitted):
    rows = themes.theme_importance(spark, odd_folder).orderBy("rank").collect()
    importances = [row.importance for row in rows]
    assert importances == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(1)
    assert [row.name for row in rows] == [fitted.name(row.theme) for row in rows]
    assert (
        rows[0].name.split()[0] in TOPIC_WORDS["quality"] + SENTIMENT_WORDS["négatif"]
    )
    assert rows[0].test_accuracy > 0.85
    assert rows[0].n_train == len(plain.filter_by_quarters(fitted.docs, 1, 2, 3))


def test_summaries_use_review_titles_and_correct_counts(spark, odd_folder, fitted):
    rows = themes.theme_prose_summaries(spark, odd_folder).collect()
    theme_counts = Counter(fitted.main_themes())
    assert sorted(row.theme for row in rows) == list(range(6))
    assert {"Colis", "Fermoir", "Conseiller"} <= {row.title for row in rows}
    for row in rows:
        top_terms = ", ".join(term for term, _ in fitted.top_terms(row.theme)[:5])
        assert re.match(
            rf"{theme_counts[row.theme]} reviews \(\d+% of all\) are mainly about: {top_terms}\.",
            row.summary,
        )
        assert ("mostly negative" in row.summary) == (row.title == "Fermoir")


def test_new_reviews_get_optimal_loadings_sentiment_and_themes(
    spark, odd_folder, fitted
):
    docs = plain.new_documents(odd_folder)
    rows = sorted(collect_rows(themes.theme_project_unseen(spark, odd_folder)))
    assert [row[:2] for row in rows] == [
        (doc["review_id"], k) for doc in docs for k in range(6)
    ]
    loadings = np.array([row[2] for row in rows]).reshape(-1, 6)
    optimal_loadings = plain.best_left_squared(fitted.tfidf.matrix(docs), fitted.values)
    assert loadings == pytest.approx(optimal_loadings, abs=1e-6)

    predictions = sorted(collect_rows(sentiment.predict_sentiment(spark, odd_folder)))
    expected = [
        (*prediction, *top_two_themes(row), fitted.name(top_two_themes(row)[0]))
        for prediction, row in zip(predictions, loadings)
    ]
    assert_rows_equal(themes.analyze_reviews(spark, odd_folder), expected)
