"""Sentiment model for raw text, with leakage-free training, validation and model comparison.

The vocabulary and IDF are always fitted on the same documents as the classifier, so no
information leaks from held-out data into the model.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from lexiloupe.columns import CLEANED, ID, LABEL, NEGATIVE, POSITIVE, SENTIMENTS, TEXT
from lexiloupe.operators.classifiers import (
    DEFAULT_CANDIDATES,
    NAIVE_BAYES,
    PENALTIES,
    Candidate,
    Classifier,
    fit_linear,
    fit_nested_naive_bayes,
    require_both_labels,
    require_kind,
    score,
)
from lexiloupe.operators.cleaning import Cleaner, clean_variants
from lexiloupe.operators.corpus import FOLDS, split_labelled_docs
from lexiloupe.operators.descent import TrainingExamples
from lexiloupe.operators.layout import get_top_k
from lexiloupe.operators.metrics import ModelQuality, evaluate_models
from lexiloupe.operators.vectorizer import FittedCorpus, Vectorizer, clean_for_reuse
from lexiloupe.session import run_concurrently_if_small, create_small_df
from lexiloupe.settings import NGRAM_LIMITS, RECOMMENDED, STANDARD_GRID, Settings
from lexiloupe.sources.scratch import materialize, scratch_scope
from lexiloupe.sources.store import Record, Store
from lexiloupe.sources.word_lists import WordLists

SENTIMENT_MODEL = "sentiment_model"
PENALTY_STRENGTHS = (0.01, 0.001, 0.0001)
CANDIDATES = tuple(
    itertools.starmap(Candidate, itertools.product(PENALTIES, PENALTY_STRENGTHS))
)


@dataclass(frozen=True)
class SentimentModel:
    """A fitted pipeline of text cleaning, vectorization and classification."""

    vectorizer: Vectorizer
    classifier: Classifier

    def predict(self, docs: DataFrame) -> DataFrame:
        """Replace `text` with `margin`, positive-class `probability` and the `predicted` label."""
        return self.predict_cleaned(self.vectorizer.cleaner.clean(docs))

    def predict_sentence(self, sentence: str) -> dict:
        """Return the `margin`, `probability` and `predicted` label for a single string."""
        spark = self.vectorizer.vocabulary.sparkSession
        docs = create_small_df(spark, [(0, sentence)], f"{ID} bigint, {TEXT} string")
        return self.predict(docs).drop(ID).first().asDict()

    def predict_cleaned(self, cleaned_df: DataFrame) -> DataFrame:
        """Like `predict`, for documents already preprocessed by this model's cleaner."""
        return score(self.vectorizer, {"only": self.classifier}, cleaned_df).drop(
            "model"
        )

    def reasons(self, docs: DataFrame, k: int = 3) -> DataFrame:
        """Return each document's top `k` terms by magnitude of signed margin `contribution`."""
        terms = self.vectorizer.terms.with_numbers(
            self.classifier.coefficients, "term_id"
        )
        weights = replace(self.vectorizer, terms=terms).transform(docs)
        contributions = weights.withColumn(
            "contribution", col("weight") * col("coefficient")
        )
        order_by = [F.round(F.abs("contribution"), 9).desc(), "term"]
        return get_top_k(contributions, order_by, k, by=[ID]).select(
            ID, "rank", "term", "contribution"
        )

    def coefficients(self) -> DataFrame:
        """Return each `term` with its `coefficient`, plus an `(intercept)` row."""
        terms = self.vectorizer.vocabulary.join(self.classifier.coefficients, "term_id")
        intercept = [("(intercept)", self.classifier.intercept)]
        return terms.select("term", "coefficient").union(
            create_small_df(
                terms.sparkSession, intercept, "term string, coefficient double"
            )
        )

    def save(
        self,
        location: str,
        reports: dict | None = None,
        name: str = SENTIMENT_MODEL,
        **facts,
    ) -> Record:
        """Commit the model and any report tables to the store at `location`."""
        tables = {
            "coefficients": self.classifier.coefficients,
            **self.vectorizer.tables(),
        }
        return Store(self.vectorizer.vocabulary.sparkSession, location).commit(
            name,
            {**tables, **(reports or {})},
            params=self.classifier.params,
            intercept=self.classifier.intercept,
            **facts,
            **self.vectorizer.facts(),
        )

    @classmethod
    def load(
        cls, spark: SparkSession, location: str, name: str = SENTIMENT_MODEL
    ) -> SentimentModel:
        """Load the active model from `location`, or the version saved there under `name`."""
        record = Store(spark, location).get(name)
        metadata = record.facts
        classifier = Classifier(
            record.read("coefficients"), metadata["intercept"], metadata["params"]
        )
        return cls(Vectorizer.from_record(record), classifier)


class Experiment:
    """Cleaned, labelled documents split into a test set and three training folds."""

    def __init__(self, cleaned_df: DataFrame, cleaner: Cleaner, settings: Settings):
        self._cleaned = cleaned_df
        self._cleaner = cleaner
        self._settings = settings

    @classmethod
    def of(
        cls, docs: DataFrame, word_lists: WordLists, settings: Settings = RECOMMENDED
    ) -> Experiment:
        """Split and clean raw documents, dropping those not labelled positive or negative."""
        train_df = split_labelled_docs(docs).filter(col("split") == "train")
        return cls.cleaning_with(
            docs, word_lists.learning_from(train_df).cleaner(settings), settings
        )

    @classmethod
    def cleaning_with(
        cls, docs: DataFrame, cleaner: Cleaner, settings: Settings
    ) -> Experiment:
        """Like `of`, but use an existing cleaner, such as one from a saved model."""
        split_df = split_labelled_docs(docs.select(ID, LABEL, TEXT))
        return cls(clean_for_reuse(split_df, cleaner), cleaner, settings)

    def _documents(self, condition: Column) -> DataFrame:
        return self._cleaned.filter(condition).drop("split", "fold")

    def _fit(self, condition: Column) -> FittedCorpus:
        cleaned_df = self._documents(condition)
        corpus = FittedCorpus(
            Vectorizer.fit(cleaned_df, self._cleaner, self._settings), cleaned_df
        )
        require_both_labels(corpus.label_sizes)
        return corpus

    @property
    def test(self) -> DataFrame:
        """The cleaned held-out documents."""
        return self._documents(col("split") == "test")

    @cached_property
    def training(self) -> FittedCorpus:
        """The training documents and their fitted vocabulary. Both labels must be present."""
        return self._fit(col("split") == "train")

    def fit(self, kind: str) -> SentimentModel:
        """Fit a `logistic`, `linear_svm` or `naive_bayes` model with default hyperparameters."""
        require_kind(kind)
        return (
            self.naive_bayes()
            if kind == NAIVE_BAYES
            else self.linear(DEFAULT_CANDIDATES[kind])
        )

    def linear(self, candidate: Candidate = Candidate()) -> SentimentModel:
        """Fit regularised logistic regression or a linear SVM on the full training set."""
        return self.linear_path([candidate])[0]

    def linear_path(self, candidates: Sequence[Candidate]) -> list[SentimentModel]:
        """Fit one model per candidate, sharing the passes over the training data."""
        classifiers = fit_linear(TrainingExamples.of(self.training), candidates)
        return [
            SentimentModel(self.training.vectorizer, classifier)
            for classifier in classifiers
        ]

    def naive_bayes(self) -> SentimentModel:
        """Fit multinomial naive Bayes on the full training set."""
        classifier = fit_nested_naive_bayes(self.training)[self._settings.ngram]
        return SentimentModel(self.training.vectorizer, classifier)

    def cross_validate(
        self, candidates: Sequence[Candidate]
    ) -> dict[Candidate, ModelQuality]:
        """Return each candidate's mean metrics from 3-fold cross-validation on the training set."""

        def evaluate_fold(fold: int) -> list[ModelQuality]:
            with scratch_scope(self._cleaned.sparkSession):
                corpus = self._fit(col("fold") != fold)
                classifiers = fit_linear(TrainingExamples.of(corpus), candidates)
                models = {
                    str(index): classifier
                    for index, classifier in enumerate(classifiers)
                }
                validation_df = self._documents(col("fold") == fold)
                metrics = evaluate_models(
                    score(corpus.vectorizer, models, validation_df)
                )
            return [metrics[name] for name in models]

        metrics_by_fold = run_concurrently_if_small(self._cleaned, evaluate_fold, FOLDS)
        return {
            candidate: ModelQuality(*map(fmean, zip(*candidate_metrics)))
            for candidate, *candidate_metrics in zip(candidates, *metrics_by_fold)
        }

    def compare_classifiers(self) -> dict[str, ModelQuality]:
        """Return test metrics for the three classifier types and a majority-class baseline."""
        training = self.training
        bayes = self.naive_bayes().classifier
        logistic, svm = fit_linear(
            TrainingExamples.of(training), [*DEFAULT_CANDIDATES.values()]
        )
        label_count_diff = (
            training.label_sizes[POSITIVE] - training.label_sizes[NEGATIVE]
        )
        models = {
            "logistic_l2": logistic,
            "linear_svm": svm,
            "naive_bayes_sentiment": bayes,
            "majority": Classifier(
                bayes.coefficients.limit(0), float(label_count_diff), {}
            ),
        }
        metrics = evaluate_models(score(training.vectorizer, models, self.test))
        return {name: metrics[name] for name in models}


def select_best_candidate(metrics: dict[Candidate, ModelQuality]) -> Candidate:
    """Select the highest macro F1, breaking ties by stronger regularisation, then penalty name."""
    return min(metrics, key=lambda c: (-metrics[c].macro_f1, -c.strength, c.penalty))


def negative_shares(
    docs: DataFrame, group_col: str, model: SentimentModel
) -> DataFrame:
    """Compute the share of negative documents per non-null group, predicting missing labels."""
    group_docs = docs.filter(col(group_col).isNotNull())
    is_labelled = col(LABEL).isin(*SENTIMENTS).eqNullSafe(True)
    labelled = group_docs.filter(is_labelled).select(group_col, LABEL)
    predicted = model.predict(
        group_docs.filter(~is_labelled).select(ID, group_col, TEXT)
    )
    combined = labelled.unionByName(
        predicted.select(group_col, "predicted"), allowMissingColumns=True
    )
    counts = combined.groupBy(group_col).agg(
        count("*").alias("n_docs"),
        count("predicted").alias("n_predicted"),
        count_if(coalesce(LABEL, "predicted") == NEGATIVE).alias("n_negative"),
    )
    return counts.withColumn("negative_share", col("n_negative") / col("n_docs"))


class ConfigurationScore(NamedTuple):
    """Feature count and classifier metrics for one preprocessing configuration."""

    settings: Settings
    n_features: int
    quality: ModelQuality


def rank_configurations(
    docs: DataFrame, word_lists: WordLists
) -> list[ConfigurationScore]:
    """Rank the 24 standard configurations by naive Bayes test F1, best first.

    A single scan produces all eight cleaning variants. The three n-gram limits of each variant
    share the same fitting and scoring passes.
    """
    variants = [
        settings for settings in STANDARD_GRID if settings.ngram == max(NGRAM_LIMITS)
    ]
    split_df = split_labelled_docs(docs.select(ID, LABEL, TEXT))
    word_lists = word_lists.learning_from(split_df.filter(col("split") == "train"))
    variants_df, columns = clean_variants(split_df, map(word_lists.cleaner, variants))
    variants_df = materialize(variants_df)

    def evaluate_variant(variant: Settings) -> list[ConfigurationScore]:
        with scratch_scope(docs.sparkSession):
            cleaner = word_lists.cleaner(variant)
            text = col(columns[cleaner][CLEANED]).alias(CLEANED)
            cleaned_df = variants_df.select(ID, LABEL, "split", "fold", text)
            experiment = Experiment(cleaned_df, cleaner, variant)
            vectorizer = experiment.training.vectorizer
            models = {
                str(n): clf
                for n, clf in fit_nested_naive_bayes(experiment.training).items()
            }
            metrics = evaluate_models(score(vectorizer, models, experiment.test))
            return [
                ConfigurationScore(
                    replace(variant, ngram=n), n_features, metrics[str(n)]
                )
                for n, n_features in vectorizer.nested_sizes().items()
            ]

    scores = itertools.chain(
        *run_concurrently_if_small(docs, evaluate_variant, variants)
    )
    return sorted(scores, key=lambda result: -round(result.quality.macro_f1, 9))
