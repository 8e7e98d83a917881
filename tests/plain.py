"""Brute-force reference implementations of the library's logic in pure Python and dense NumPy."""

import hashlib
import itertools
import math
import re
import unicodedata
from collections import Counter
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow.parquet as pq
from lexiloupe.settings import RECOMMENDED, Settings

REVIEW_COLUMNS = ("titre", "corps", "avis")


@cache
def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def build_documents(rows) -> list[dict]:
    docs = (
        {**row, "text": f"{row['titre'] or ''} {row['corps'] or ''}".strip()}
        for row in rows
    )
    return [doc for doc in docs if doc["text"]]


def documents(folder: str) -> list[dict]:
    return build_documents(
        sorted(table(folder, "reviews"), key=lambda row: row["review_id"])
    )


def new_documents(folder: str) -> list[dict]:
    feed = sorted(
        table(folder, "new_reviews"),
        key=lambda row: (row["review_id"], row["revision"]),
    )
    return build_documents({row["review_id"]: row for row in feed}.values())


def filter_by_quarters(docs: list[dict], *quarters: int) -> list[dict]:
    """Return labelled documents in the given hash buckets (0 is the test set, 1-3 are folds)."""
    return [
        doc
        for doc in docs
        if doc["avis"] in ("positif", "négatif")
        and hashlib.md5(doc["text"].encode()).digest()[0] // 64 in quarters
    ]


def to_signed_labels(docs: list[dict]) -> np.ndarray:
    return np.array([1.0 if doc["avis"] == "positif" else -1.0 for doc in docs])


@cache
def _load_word_lists(folder: str, lang: str) -> tuple[set, dict]:
    stop_words = {
        row["word"] for row in table(folder, "stop_words") if row["lang"] == lang
    }
    return stop_words, {
        row["form"]: row["lemma"] for row in table(folder, "lemma_lexicon")
    }


def clean(text: str, folder: str, settings: Settings = RECOMMENDED) -> str:
    stop_words, lexicon = _load_word_lists(folder, settings.lang)
    if settings.lowercase:
        text = text.lower()
    if settings.stopwords:
        text = " ".join(
            token for token in text.split() if token[1:] and token not in stop_words
        )
    if settings.lemmatization:
        text = " ".join(
            lexicon.get(token, token)
            for token in re.findall(r"\w+['’]?|\S", text)
            if any(unicodedata.category(character)[0] != "P" for character in token)
        )
    return text


def terms(text: str, folder: str, settings: Settings = RECOMMENDED) -> Counter:
    words = re.findall(r"\w+", clean(text, folder, settings))
    lengths = range(settings.min_ngram, settings.ngram + 1)
    return Counter(
        " ".join(words[i : i + n]) for n in lengths for i in range(len(words) - n + 1)
    )


@dataclass
class Tfidf:
    """Reference TF-IDF model that stores each vocabulary term's IDF in column order."""

    folder: str
    settings: Settings
    idf: dict[str, float]

    @classmethod
    def fit(cls, docs: list[dict], folder: str, settings: Settings = RECOMMENDED):
        doc_freq = Counter(
            term for doc in docs for term in terms(doc["text"], folder, settings)
        )
        vocabulary = sorted(
            t
            for t in doc_freq
            if settings.min_df <= doc_freq[t] <= settings.max_df * len(docs)
        )
        return cls(
            folder,
            settings,
            {t: 1 + math.log((1 + len(docs)) / (1 + doc_freq[t])) for t in vocabulary},
        )

    def matrix(self, docs: list[dict]) -> np.ndarray:
        term_index = {term: index for index, term in enumerate(self.idf)}
        matrix = np.zeros((len(docs), len(term_index)))
        for row, doc in zip(matrix, docs):
            for term, count in terms(doc["text"], self.folder, self.settings).items():
                if term in term_index:
                    row[term_index[term]] = (1 + math.log(count)) * self.idf[term]
            row /= np.linalg.norm(row, int(self.settings.norm[1])) or 1
        return matrix


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


def logistic_objective(x, y, weights, intercept, l1: float, l2: float) -> float:
    loss = np.logaddexp(0, -y * (x @ weights + intercept)).mean()
    return loss + l1 * np.abs(weights).sum() + l2 * (weights @ weights) / 2


def fit_logistic_regression(x, y, l1: float, l2: float) -> tuple[np.ndarray, float]:
    """Fit coefficients and intercept by accelerated proximal gradient descent until convergence."""
    x = np.hstack([x, np.ones((len(x), 1))])
    penalty_mask = np.arange(x.shape[1]) < x.shape[1] - 1
    step = 4 * len(x) / np.linalg.norm(x, 2) ** 2
    current = lookahead = np.zeros(x.shape[1])
    momentum_steps = 0
    while True:
        pre_prox = lookahead + step * (y * sigmoid(-y * (x @ lookahead))) @ x / len(x)
        updated = np.sign(pre_prox) * (
            np.abs(pre_prox) - step * l1 * penalty_mask
        ).clip(min=0)
        updated /= 1 + step * l2 * penalty_mask
        if np.abs(updated - lookahead).max() < 1e-8:
            return updated[:-1], updated[-1]
        momentum_steps = (
            momentum_steps + 1 if (updated - lookahead) @ (updated - current) > 0 else 0
        )
        current, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - current)


def fit_svm(x, y, reg_param: float) -> tuple[np.ndarray, float]:
    """Fit coefficients and intercept by sequential minimal optimisation (maximal violating pair)."""
    gram = x @ x.T
    dual_bound = 1 / (reg_param * len(x))
    lower = np.minimum(0, y * dual_bound)
    upper = np.maximum(0, y * dual_bound)
    duals, gradient = np.zeros(len(x)), y.copy()
    while True:
        i = np.where(duals < upper, gradient, -np.inf).argmax()
        j = np.where(duals > lower, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-6:
            return duals @ x, (gradient[i] + gradient[j]) / 2
        unclipped_step = (gradient[i] - gradient[j]) / max(
            gram[i, i] + gram[j, j] - 2 * gram[i, j], 1e-12
        )
        step = min(unclipped_step, upper[i] - duals[i], duals[j] - lower[j])
        duals[i], duals[j] = duals[i] + step, duals[j] - step
        gradient -= step * (gram[i] - gram[j])


def quality(y: np.ndarray, margins: np.ndarray) -> tuple[float, float]:
    """Return accuracy and macro F1."""
    y_pred = np.where(margins > 0, 1, -1)
    f1 = [
        2
        * ((y == s) & (y_pred == s)).sum()
        / max((y == s).sum() + (y_pred == s).sum(), 1)
        for s in (1, -1)
    ]
    return (y_pred == y).mean(), np.mean(f1)


def squared_loss(x, left, right) -> float:
    return ((x - left @ right) ** 2).sum()


def best_left_squared(x, right) -> np.ndarray:
    """Solve non-negative least squares for the left factor by enumerating every support."""
    gram, targets = right @ right.T, x @ right.T
    best = np.zeros_like(targets)
    best_gain = np.zeros(len(x))
    for support in map(np.array, itertools.product([False, True], repeat=len(right))):
        candidate = np.zeros_like(targets)
        candidate[:, support] = targets[:, support] @ np.linalg.pinv(
            gram[np.ix_(support, support)]
        )
        gain = np.where(
            (candidate >= 0).all(axis=1), (candidate * targets).sum(axis=1), 0
        )
        best[gain > best_gain] = candidate[gain > best_gain]
        best_gain = np.maximum(best_gain, gain)
    return best


def kl_loss(x, left, right) -> float:
    estimate, nonzero = left @ right, x > 0
    return (
        (x[nonzero] * np.log(x[nonzero] / estimate[nonzero])).sum()
        - x.sum()
        + estimate.sum()
    )


def best_left_kl(x, right) -> np.ndarray:
    left = np.ones((len(x), len(right)))
    for _ in range(500):
        left *= (x / (left @ right + 1e-300)) @ right.T / right.sum(axis=1)
    return left
