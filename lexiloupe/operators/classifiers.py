"""Sentiment classifiers. All are linear in the TF-IDF weights, so one join scores any of them."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    inline,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from lexiloupe.columns import (
    CLEANED,
    ID,
    LABEL,
    NEGATIVE,
    POSITIVE,
    SENTIMENTS,
    columns_except,
)
from lexiloupe.errors import InvalidSettings, MissingLabel
from lexiloupe.functions.descent_kernels import HINGE_LOSS, LOG_LOSS, Objective
from lexiloupe.functions.weights import safe_divide, raw_tfidf, total, vector_norm
from lexiloupe.operators.descent import TrainingExamples, minimize
from lexiloupe.operators.lookup import LookupTable
from lexiloupe.operators.vectorizer import FittedCorpus, Vectorizer
from lexiloupe.sources.scratch import materialize

# The L1 ratio of each penalty. The rest of the regularisation strength goes to L2.
PENALTIES = {"l1": 1.0, "l2": 0.0, "elastic_net": 0.5}
MARGIN_LOSSES = {"logistic": LOG_LOSS, "linear_svm": HINGE_LOSS}
NAIVE_BAYES = "naive_bayes"


class Candidate(NamedTuple):
    """Hyperparameters for minimising the mean loss of `kind` plus `strength` times `penalty`."""

    penalty: str = "l2"
    strength: float = 0.0001
    kind: str = "logistic"

    def objective(self) -> Objective:
        """Build the objective from the loss and the L1 and L2 regularisation weights."""
        if self.penalty not in PENALTIES or self.kind not in MARGIN_LOSSES:
            raise InvalidSettings(
                f"{self} needs one of {[*PENALTIES]} and of {[*MARGIN_LOSSES]}"
            )
        l1 = self.strength * PENALTIES[self.penalty]
        return Objective(MARGIN_LOSSES[self.kind], l1, self.strength - l1)


DEFAULT_CANDIDATES = {
    "logistic": Candidate(),
    "linear_svm": Candidate("l2", 0.001, "linear_svm"),
}
KINDS = (*DEFAULT_CANDIDATES, NAIVE_BAYES)


@dataclass(frozen=True)
class Classifier:
    """A `coefficient` per `term_id` and an intercept. A margin above 0 means a positive review."""

    coefficients: DataFrame
    intercept: float
    params: Mapping


def require_both_labels(label_counts: Mapping[str, int]) -> None:
    """Raise `MissingLabel` unless both sentiments have training documents."""
    if not all(label_counts.get(label) for label in SENTIMENTS):
        raise MissingLabel(
            f"training needs {POSITIVE} and {NEGATIVE} documents, but has {label_counts}"
        )


def require_kind(kind: str) -> None:
    """Raise `InvalidSettings` unless `kind` is a supported classifier type."""
    if kind not in KINDS:
        raise InvalidSettings(f"the kinds of classifier are {KINDS}, not {kind!r}")


def fit_linear(
    examples: TrainingExamples, candidates: Sequence[Candidate]
) -> list[Classifier]:
    """Fit one classifier per candidate, sharing data passes. Intercepts are not regularised."""
    solutions = minimize(examples, [candidate.objective() for candidate in candidates])
    return [
        Classifier(solution.coefficients, solution.intercept, candidate._asdict())
        for solution, candidate in zip(solutions, candidates)
    ]


def fit_nested_naive_bayes(training: FittedCorpus) -> dict[int, Classifier]:
    """Fit naive Bayes for each n-gram limit up to the vectoriser's, in one aggregation by term."""
    ngram_limits = range(1, training.vectorizer.settings.ngram + 1)
    cells = training.vectorizer.nested_weights(training.cleaned)
    classifiers = fit_naive_bayes(
        cells, training.label_sizes, [f"weight_{n}" for n in ngram_limits]
    )
    return dict(zip(ngram_limits, classifiers))


def fit_naive_bayes(
    cells: DataFrame,
    label_counts: Mapping[str, int],
    weight_cols: Sequence[str] = ("weight",),
) -> list[Classifier]:
    """Fit multinomial naive Bayes with add-one smoothing for each column in `weight_cols`.

    Coefficients are log odds. The vocabulary comes from the labelled document-term `cells`, and
    `label_counts` holds the number of documents per label.
    """
    require_both_labels(label_counts)
    is_positive = col(LABEL) == POSITIVE
    smoothed_sums = {
        f"{label}_{weight_col}": 1 + F.sum(col(weight_col) * has_label.cast("int"))
        for label, has_label in (("positive", is_positive), ("negative", ~is_positive))
        for weight_col in weight_cols
    }
    by_term = cells.groupBy("term_id")
    term_sums = materialize(
        by_term.agg(*(expr.alias(name) for name, expr in smoothed_sums.items()))
    )
    totals = term_sums.agg(*(total(name).alias(name) for name in smoothed_sums)).first()

    def log_likelihood(name: str) -> Column:
        return log(try_divide(name, lit(totals[name])))

    def build_classifier(weight_col: str) -> Classifier:
        log_odds = log_likelihood(f"positive_{weight_col}") - log_likelihood(
            f"negative_{weight_col}"
        )
        prior_log_odds = math.log(label_counts[POSITIVE] / label_counts[NEGATIVE])
        coefficients = term_sums.select("term_id", log_odds.alias("coefficient"))
        return Classifier(coefficients, prior_log_odds, {"kind": NAIVE_BAYES})

    return list(map(build_classifier, weight_cols))


def score(
    vectorizer: Vectorizer,
    classifiers: Mapping[str, Classifier],
    cleaned_docs: DataFrame,
) -> DataFrame:
    """Return the `margin`, `probability` and `predicted` label per document and `model`.

    All classifiers are scored in one pass. A term without a coefficient is out of vocabulary for
    that classifier, and a document with no known terms is scored by the intercept alone.
    """
    coefficient_cols = {
        name: f"_coefficient_{index}" for index, name in enumerate(classifiers)
    }
    terms = vectorizer.terms
    for name, classifier in classifiers.items():
        renamed = classifier.coefficients.withColumnRenamed(
            "coefficient", coefficient_cols[name]
        )
        terms = terms.with_numbers(renamed, "term_id")
    counts = replace(vectorizer, terms=terms).counts(cleaned_docs, keep_unknown=True)

    def margin_struct(name: str) -> Column:
        raw_weight = col("_raw")
        coefficient = col(coefficient_cols[name])
        norm = vector_norm(
            when(coefficient.isNotNull(), raw_weight), vectorizer.settings.norm
        )
        margin = classifiers[name].intercept + safe_divide(
            F.sum(raw_weight * coefficient), norm
        )
        return struct(lit(name).alias("model"), margin.alias("margin"))

    by_document = counts.withColumn("_raw", raw_tfidf()).groupBy(
        *columns_except(cleaned_docs, CLEANED)
    )
    return _with_prediction(
        by_document.agg(inline(array(*map(margin_struct, classifiers))))
    )


def score_from_cells(
    classifier: Classifier, docs: DataFrame, cells: DataFrame
) -> DataFrame:
    """Like `score`, but for one classifier and using the precomputed weights in `cells`."""
    joined = LookupTable.measure(classifier.coefficients, "term_id").join(cells)
    dot_products = joined.groupBy(ID).agg(
        F.sum(col("weight") * col("coefficient")).alias("margin")
    )
    margin = classifier.intercept + coalesce("margin", lit(0.0))
    return _with_prediction(
        docs.join(dot_products, ID, "left").withColumn("margin", margin)
    )


def _with_prediction(scored: DataFrame) -> DataFrame:
    return scored.withColumns(
        {
            "probability": 1 / (1 + exp(-col("margin"))),
            "predicted": when(col("margin") > 0, POSITIVE).otherwise(NEGATIVE),
        }
    )
