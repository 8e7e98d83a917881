"""Text quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over transformed text features. Its covariance is shrunk
towards the pooled covariance and a multiple of the identity, with both amounts tuned by
cross-validation. Good text clusters tightly while low-quality text varies widely, so the classes
are not linearly separable.
"""

import itertools
import math
import operator
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, coalesce, col, lit

from lexiloupe.columns import require_columns
from lexiloupe.functions.text import has_text
from lexiloupe.llm.characters import (
    CharKind,
    code_points,
    iter_texts,
    classify_code_points,
)
from lexiloupe.llm.sampling import Sample, text_sampling_hash
from lexiloupe.sources.shipping import ship_package

MAX_EXAMPLES = 10_000
MIN_SCORE = 0.7

_N_STATISTICS = 13
_N_FOLDS = 5
_POOLINGS = (0.0, 0.01, 0.03, 0.1, 0.3, 0.6)
_SHRINKAGES = (0.01, 0.03, 0.1, 0.3)
_MIN_VARIANCE = 1e-3
_SHORT_WORD_LENGTH = 3
_SENTENCE_ENDS = tuple('.?!"”»。')


def text_statistics(text: str) -> np.ndarray:
    """Compute language-agnostic features for a text, or NaNs if it has no words.

    To stabilise variance, lengths use a log or inverse square root transform and ratios use an
    arcsine square root transform. No feature diverges as a good text gets longer.
    """
    words = text.split()
    if not words:
        return np.full(_N_STATISTICS, np.nan)
    char_counts = np.bincount(
        classify_code_points(code_points(text)), minlength=len(CharKind)
    )
    n_visible = max(1, len(text) - char_counts[CharKind.SPACE])
    word_counts = Counter(words)
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    n_trigrams = len(words) - 2
    ratios = [
        char_counts[CharKind.CAPITAL] / n_visible,
        char_counts[CharKind.DIGIT] / n_visible,
        char_counts[CharKind.PUNCTUATION] / n_visible,
        char_counts[CharKind.SYMBOL] / n_visible,
        sum(n for word, n in word_counts.items() if len(word) <= _SHORT_WORD_LENGTH)
        / len(words),
        max(word_counts.values()) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        (
            1 - len(set(zip(words, words[1:], words[2:]))) / n_trigrams
            if n_trigrams > 0
            else 0
        ),
        1 - len(set(lines)) / len(lines),
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / len(lines),
    ]
    avg_word_length = n_visible / len(words)
    avg_line_length = len(words) / len(lines)
    length_features = [
        len(words) ** -0.5,
        math.log(avg_word_length),
        avg_line_length**-0.5,
    ]
    return np.concatenate([length_features, np.arcsin(np.sqrt(ratios))])


def _batch_statistics(texts: pa.Array) -> np.ndarray:
    return np.array([text_statistics(text) for text in iter_texts(texts)]).reshape(
        -1, _N_STATISTICS
    )


class _Gaussian:
    """Multivariate normal density that caches the inverse Cholesky factor of its covariance."""

    def __init__(self, mean: np.ndarray, covariance: np.ndarray):
        cholesky_factor = np.linalg.cholesky(covariance)
        self._mean = mean
        self._whitening = np.linalg.inv(cholesky_factor).T
        self._log_volume = np.log(np.diag(cholesky_factor)).sum()

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density up to a constant: -(Mahalanobis distance^2 + log det) / 2."""
        whitened = (features - self._mean) @ self._whitening
        return -0.5 * (whitened**2).sum(axis=1) - self._log_volume


class Discriminant:
    """Class-conditional densities of good and bad texts over standardised features."""

    def __init__(
        self,
        features: np.ndarray,
        is_good: np.ndarray,
        pooling: float,
        shrinkage: float,
    ):
        self._scale = np.maximum(features.std(axis=0), _MIN_VARIANCE**0.5)
        class_samples = [
            features[is_good] / self._scale,
            features[~is_good] / self._scale,
        ]
        covariances = [np.cov(samples.T, bias=True) for samples in class_samples]
        pooled = np.mean(covariances, axis=0)

        def regularise(covariance: np.ndarray) -> np.ndarray:
            blended = (1 - pooling) * covariance + pooling * pooled
            ridge = shrinkage * np.diag(blended).mean() + _MIN_VARIANCE
            return (1 - shrinkage) * blended + ridge * np.eye(len(blended))

        self._good, self._bad = (
            _Gaussian(samples.mean(axis=0), regularise(covariance))
            for samples, covariance in zip(class_samples, covariances)
        )

    def log_ratio(self, features: np.ndarray) -> np.ndarray:
        """Return the log-likelihood ratio of good to bad for each feature vector."""
        scaled = features / self._scale
        return self._good.log_density(scaled) - self._bad.log_density(scaled)


@dataclass(frozen=True)
class QualityModel:
    """Fitted quality classifier.

    `prior` is the fraction of good texts, and is used as the score if there is no discriminant.
    """

    prior: float
    discriminant: Discriminant | None = None

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace `score`, the probability of good quality, keeping all rows.

        Null texts and texts with no words score 0. Other columns are preserved regardless of name.
        """
        return documents.withColumn("score", self._score_column(documents))

    def drop_rejected(
        self, documents: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Filter `documents` to rows scoring at least `min_score`, without changing any columns."""
        return documents.filter(self._score_column(documents) >= min_score)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the quality score for each row of the feature matrix."""
        scores = np.full(len(features), self.prior)
        if self.discriminant:
            log_odds = self.discriminant.log_ratio(features) + math.log(
                self.prior / (1 - self.prior)
            )
            scores = _sigmoid(log_odds)
        return np.where(np.isnan(features[:, 0]), 0.0, scores)

    def _score_column(self, documents: DataFrame) -> Column:
        require_columns(documents, "text")
        ship_package(documents.sparkSession)

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(_batch_statistics(texts)))

        return quality_score(col("text").cast("string"))


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> QualityModel:
    """Train a model from `labels`, which has `doc_id` and the `label` column (1 good, 0 bad).

    Texts are deduplicated for both the prior and the fit. The densities are fitted on at most
    `max_examples` texts, half per class; only their hashes are broadcast and only their features
    are collected. Other label values, null ids and texts with no words are ignored, and a text
    with conflicting labels counts in both classes. If either class has no examples, every text
    with words scores the fraction of good labels, or 1 if there are no valid labels.
    """
    require_columns(documents, "doc_id", "text")
    require_columns(labels, "doc_id", label)
    valid_labels = labels.filter(col(label).isin(0, 1) & col("doc_id").isNotNull())
    valid_labels = valid_labels.select("doc_id", (col(label) == 1).alias("label"))
    text_hashes = documents.filter(has_text("text")).select(
        "doc_id", text_sampling_hash(seed)
    )
    sample = Sample.of(
        text_hashes.join(valid_labels.distinct().hint("merge"), "doc_id"), max_examples
    )
    if len(sample.n_distinct) < 2:
        good_fraction = coalesce(avg(col("label").cast("int")), lit(1.0))
        return QualityModel(valid_labels.agg(good_fraction).first()[0])
    prior = sample.n_distinct[True] / sum(sample.n_distinct.values())
    features, is_good = _sample_statistics(sample.texts(documents, seed))
    param_grid = itertools.product(_POOLINGS, _SHRINKAGES)
    best_params = min(
        param_grid,
        key=lambda params: _cross_validate_brier_score(features, is_good, *params),
    )
    return QualityModel(prior, Discriminant(features, is_good, *best_params))


def _sample_statistics(chosen: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the features and labels of the sampled texts in a deterministic order."""
    ship_package(chosen.sparkSession)

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_batch_statistics(texts)), pa.list_(pa.float64()))

    features_col = extract_features(col("text").cast("string")).alias("point")
    feature_table = chosen.select("draw", "label", features_col).toArrow()
    examples = feature_table.sort_by([("draw", "ascending"), ("label", "ascending")])
    return np.array(examples["point"].to_pylist()), np.array(
        examples["label"].to_pylist()
    )


def _cross_validate_brier_score(
    features: np.ndarray, is_good: np.ndarray, pooling: float, shrinkage: float
) -> float:
    """Return the cross-validated Brier score, which a single mislabelled text cannot dominate."""
    error = 0.0
    for fold in range(_N_FOLDS):
        val_mask = np.arange(len(features)) % _N_FOLDS == fold
        if is_good[~val_mask].any() and not is_good[~val_mask].all():
            model = Discriminant(
                features[~val_mask], is_good[~val_mask], pooling, shrinkage
            )
            error += (
                (_sigmoid(model.log_ratio(features[val_mask])) - is_good[val_mask]) ** 2
            ).sum()
    return error


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -np.nan_to_num(log_odds)))
