"""Language identification using averaged subword embeddings and a softmax (Joulin et al., 2017).

A text is represented by the mean embedding of its hashed subwords: the character n-grams of length
one to four in its words, including word boundaries. Executors extract subwords from a bounded
sample, the driver fits the model with stochastic gradient descent (SGD), and the model is then
broadcast to score all texts on the executors.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from lexiloupe.columns import require_columns
from lexiloupe.errors import InvalidSettings
from lexiloupe.llm.characters import (
    CharKind,
    code_points,
    iter_texts,
    classify_code_points,
)
from lexiloupe.llm.sampling import Sample, text_sampling_hash
from lexiloupe.sources.shipping import ship_package

UNDETERMINED = "und"

_LONGEST_SUBWORD = 4
_CHARACTERS_AT_ONCE = 1 << 16
# The 32-bit FNV prime, and 2^32 divided by the golden ratio for multiplicative hashing.
_ROLLING_FACTOR = np.uint32(16777619)
_MIXING_FACTOR = np.uint32(2654435769)
# Every fifth example of each language is held out from training and used for calibration.
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.1, 10, 21)
_DAMPINGS = (0, 10, 30, 100, 300)


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Hyperparameters for training a `LanguageModel`.

    Training uses at most `max_examples` distinct, untruncated texts, split evenly across languages.
    The model has 2^`hash_bits` embeddings of size `dimensions`. Its rejection threshold is the
    lowest score, no less than 0.5, at which the accepted calibration texts reach `precision`.
    """

    max_examples: int = 2000
    hash_bits: int = 16
    dimensions: int = 16
    epochs: int = 4
    learning_rate: float = 0.2
    precision: float = 0.99
    seed: int = 0

    def __post_init__(self):
        if min(self.max_examples, self.epochs, self.dimensions, self.hash_bits) < 1:
            raise InvalidSettings(f"all sizes must be positive: {self}")
        if self.dimensions << self.hash_bits > 1 << 25:
            raise InvalidSettings(f"the embeddings must fit into 128 MiB: {self}")


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A trained language classifier.

    `embeddings` has one column per subword hash, and `weights` has one row per language.

    Logits are divided by `temperature` and multiplied by n / (n + `damping`) for a text of n
    subwords, because the mean embedding alone does not reflect the uncertainty of short texts.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    damping: float = 0.0
    min_score: float = 0.5

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add the predicted language `lang_pred`, its calibrated `score` and a `rejected` flag.

        Texts that are null or contain no letters are labelled `und`, scored 0 and rejected, as are
        all texts if the model has no languages. Ties go to the language that sorts first. All rows
        and other columns are preserved, even for empty input, but existing columns with these three
        names are overwritten.
        """
        require_columns(documents, "text")
        ship_package(documents.sparkSession)
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)
        fields = {"lang_pred": pa.string(), "score": pa.float64()}

        @arrow_udf("lang_pred string, score double")
        def predict_language_udf(texts: pa.Array) -> pa.Array:
            return pa.array(
                map(broadcast_model.value.predict, iter_texts(texts)), pa.struct(fields)
            )

        prediction = predict_language_udf(col("text").cast("string"))
        return documents.withColumn("lang_pred", prediction).withColumns(
            {name: col("lang_pred")[name] for name in fields}
            | {"rejected": col("lang_pred.score") < self.min_score}
        )

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language of `text` and its probability."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        embedding_sum = np.zeros(len(self.embeddings))
        n_subwords = 0
        for hashes in _iter_subword_hashes(
            text, self.embeddings.shape[1].bit_length() - 1
        ):
            embedding_sum += self.embeddings.take(hashes, axis=1).sum(axis=1)
            n_subwords += len(hashes)
        probs = _softmax(
            self.weights
            @ embedding_sum
            / (n_subwords + self.damping)
            / self.temperature
        )
        return self.languages[probs.argmax()], float(probs.max())


class _Example(NamedTuple):
    language: int
    hashes: np.ndarray
    shares: np.ndarray
    n_subwords: int


def train_language_model(
    documents: DataFrame,
    label: str = "lang",
    config: LanguageTrainingConfig = LanguageTrainingConfig(),
) -> LanguageModel:
    """Train a model that predicts the `label` column from `text`.

    Rows with a null label or no letters are skipped, and texts are deduplicated. If no examples
    remain, the returned model has no languages.
    """
    require_columns(documents, "text", label)
    labelled = documents.select(col(label).cast("string").alias("label"), "text")
    examples = _sample_examples(labelled.filter(col("label").isNotNull()), config)
    if not examples:
        return LanguageModel((), np.zeros((0, 0)), np.zeros((0, 0)))
    train_set, calibration_set = [], []
    for language_examples in examples.values():
        for position, example in enumerate(language_examples, start=1):
            (train_set if position % _CALIBRATION_STRIDE else calibration_set).append(
                example
            )
    embeddings, weights = _fit_sgd(train_set, len(examples), config)
    if len(examples) < config.dimensions:
        # Both layers are linear, so fusing them gives the same logits with fewer lookups.
        embeddings = weights @ embeddings
        weights = np.eye(len(examples))
    model = LanguageModel(tuple(examples), np.ascontiguousarray(embeddings), weights)
    return (
        _calibrate(model, calibration_set, config.precision)
        if calibration_set
        else model
    )


def _iter_subword_hashes(text: str, hash_bits: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all subwords in `text`, in chunks of bounded size."""
    padded = f" {text.lower()} "
    for start in range(0, len(padded), _CHARACTERS_AT_ONCE):
        codes = code_points(
            padded[start : start + _CHARACTERS_AT_ONCE + _LONGEST_SUBWORD - 1]
        )
        in_word = classify_code_points(codes) <= CharKind.MARK
        codes = np.where(in_word, codes, np.uint32(ord(" ")))
        rolling_hashes = codes
        is_subword = in_word
        subword_hashes = []
        interior_in_word = np.ones(len(codes) - 1, bool)
        for length in range(1, _LONGEST_SUBWORD + 1):
            if length > 1:
                rolling_hashes = (
                    rolling_hashes[:-1] * _ROLLING_FACTOR + codes[length - 1 :]
                )
            if length == 2:
                is_subword = in_word[:-1] | in_word[1:]
            elif length > 2:
                is_subword = interior_in_word = (
                    interior_in_word[:-1] & in_word[length - 2 : -1]
                )
            subword_hashes.append(
                rolling_hashes[:_CHARACTERS_AT_ONCE].compress(
                    is_subword[:_CHARACTERS_AT_ONCE]
                )
            )
        yield np.concatenate(subword_hashes) * _MIXING_FACTOR >> np.uint32(
            32 - hash_bits
        )


def _sample_examples(
    labelled: DataFrame, config: LanguageTrainingConfig
) -> dict[str, list[_Example]]:
    """Collect a sample of examples, grouped by language.

    Each example stores at most one count per hash, so its size is bounded for any text length.
    """
    ship_package(labelled.sparkSession)
    n_hashes = 1 << config.hash_bits

    def count_subwords(text: str) -> tuple[np.ndarray, np.ndarray]:
        chunks = _iter_subword_hashes(text, config.hash_bits)
        counts = sum(np.bincount(hashes, minlength=n_hashes) for hashes in chunks)
        distinct_hashes = np.flatnonzero(counts)
        return distinct_hashes.astype(np.int32), counts[distinct_hashes].astype(
            np.float32
        )

    @arrow_udf("hashes array<int>, counts array<float>")
    def count_subwords_udf(texts: pa.Array) -> pa.Array:
        return_type = pa.struct(
            {"hashes": pa.list_(pa.int32()), "counts": pa.list_(pa.float32())}
        )
        return pa.array(map(count_subwords, iter_texts(texts)), return_type)

    with_letters = labelled.filter(col("text").rlike(r"\p{L}"))
    sample = Sample.of(
        with_letters.select("label", text_sampling_hash(config.seed)),
        config.max_examples,
    )
    sampled_texts = sample.texts(labelled, config.seed)
    features = sampled_texts.select(
        "label", "draw", count_subwords_udf("text").alias("subwords")
    )
    table = features.toArrow().sort_by([("label", "ascending"), ("draw", "ascending")])
    examples = {}
    for language, subwords in zip(table["label"].to_pylist(), table["subwords"]):
        hashes, counts = (
            subwords[name].values.to_numpy() for name in ("hashes", "counts")
        )
        language_examples = examples.setdefault(language, [])
        language_examples.append(
            _Example(len(examples) - 1, hashes, counts / counts.sum(), counts.sum())
        )
    return examples


def _fit_sgd(
    examples: list[_Example], n_languages: int, config: LanguageTrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy with per-example SGD, decaying the learning rate linearly to zero.

    Each embedding's update is scaled by its own past gradients, as in AdaGrad. Otherwise rare
    subwords, which are the most discriminative, would barely be updated.
    """
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((1 << config.hash_bits, config.dimensions), np.float32)
    weights = rng.normal(size=(n_languages, config.dimensions)).astype(np.float32)
    squared_grads = np.full(len(embeddings), 1e-8, np.float32)
    order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(config.epochs)]
    )
    for step, index in enumerate(order):
        language, hashes, frequencies, _ = examples[index]
        learning_rate = config.learning_rate * (1 - step / len(order))
        rows = embeddings.take(hashes, axis=0)
        mean = frequencies @ rows
        error = _softmax(weights @ mean)
        error[language] -= 1
        grad = error @ weights
        weights -= learning_rate * np.outer(error, mean)
        squared_grads[hashes] += frequencies**2 * (grad @ grad)
        embeddings[hashes] = rows - np.outer(
            learning_rate * frequencies / np.sqrt(squared_grads[hashes]), grad
        )
    return embeddings.T, weights


def _calibrate(
    model: LanguageModel, examples: list[_Example], precision: float
) -> LanguageModel:
    """Tune the temperature, damping and rejection threshold on held-out examples."""
    means = np.array(
        [model.embeddings[:, example.hashes] @ example.shares for example in examples]
    )
    logits = (means @ model.weights.T).astype(float)
    lengths = np.array([[example.n_subwords] for example in examples])
    labels = np.array([example.language for example in examples])
    # Label smoothing (Platt, 1999) prevents overconfidence on a perfectly classified sample.
    n_languages = len(model.languages)
    targets = (np.eye(n_languages)[labels] * len(labels) + 1) / (
        len(labels) + n_languages
    )

    def predict_probs(temperature: float, damping: float) -> np.ndarray:
        return _softmax(logits * lengths / (lengths + damping) / temperature)

    temperature, damping = max(
        itertools.product(_TEMPERATURES.tolist(), _DAMPINGS),
        key=lambda params: (targets * np.log(predict_probs(*params) + 1e-300)).sum(),
    )
    scores = predict_probs(temperature, damping).max(axis=1)
    descending_order = np.argsort(-scores, kind="stable")
    n_correct = np.cumsum((logits.argmax(axis=1) == labels)[descending_order])
    meets_precision = n_correct >= precision * np.arange(1, len(labels) + 1)
    threshold = (
        0.0
        if meets_precision[-1]
        else scores[descending_order][meets_precision].min(initial=1.0)
    )
    min_score = max(model.min_score, float(threshold))
    return replace(model, temperature=temperature, damping=damping, min_score=min_score)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
