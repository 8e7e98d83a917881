"""Multinomial naive Bayes for arbitrary class labels, packaged as a model that scores raw rows.

With add-one smoothing, a term's log likelihood is ln(1 + mass) − ln(class total), where mass is
its total weight in the class. The first part, the *gain*, is zero unless the term occurs in that
class, and the second is a constant *offset* per class. Only observed (term, class) pairs are
therefore stored and joined, never the full cross product.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    broadcast,
    col,
    collect_list,
    concat,
    exp,
    expm1,
    get,
    inline_outer,
    lit,
    log1p,
    sequence,
    struct,
    transform,
    when,
)

from lexiloupe.columns import CLEANED, ID, LABEL, ColumnNames, columns_except
from lexiloupe.errors import InvalidSettings, MissingLabel
from lexiloupe.functions.weights import safe_divide, raw_tfidf, vector_norm
from lexiloupe.operators.layout import with_non_inlined_column
from lexiloupe.operators.lookup import LookupTable
from lexiloupe.operators.vectorizer import FittedCorpus, Vectorizer
from lexiloupe.session import nested_literal, create_small_df
from lexiloupe.sources.scratch import materialize
from lexiloupe.sources.store import Record, Store

LABEL_MODEL = "label_model"
# Every document is scored for each class. Higher cardinality suggests an id or free-text column.
MAX_CLASSES = 10_000

_CLASS_INDEX_SCHEMA = f"class_index int, {LABEL} string"


@dataclass(frozen=True)
class LabelModel:
    """A text classifier bundled with its column names, text cleaner and vocabulary.

    `class_sizes` holds the training document count per class. It and `offsets` are ordered by
    label, in code-point order. `gains` has a `gain` for each observed (`term_id`, `class_index`).
    """

    names: ColumnNames
    vectorizer: Vectorizer
    class_sizes: dict[str, int]
    offsets: list[float]
    gains: DataFrame

    @classmethod
    def fit(cls, training: FittedCorpus, names: ColumnNames) -> LabelModel:
        """Fit on labelled documents with add-one smoothing. Requires at least two classes."""
        sizes = dict(
            sorted(training.cleaned.groupBy(LABEL).count().take(MAX_CLASSES + 1))
        )
        if len(sizes) < 2:
            raise MissingLabel(
                f"training needs two classes of {names.label}, but has {sizes}"
            )
        if len(sizes) > MAX_CLASSES:
            raise InvalidSettings(
                f"{names.label} has more than {MAX_CLASSES} different values"
            )

        class_index_df = create_small_df(
            training.cleaned.sparkSession, enumerate(sizes), _CLASS_INDEX_SCHEMA
        )
        label_weights_df = (
            training.weights()
            .groupBy("term_id", LABEL)
            .agg(F.sum("weight").alias("mass"))
        )
        class_weights_df = materialize(
            label_weights_df.join(broadcast(class_index_df), LABEL).drop(LABEL)
        )
        class_totals = dict(
            class_weights_df.groupBy("class_index").sum("mass").collect()
        )
        n_terms = max(training.vectorizer.n_terms, 1)
        offsets = [
            -math.log(n_terms + class_totals.get(index, 0.0))
            for index in range(len(sizes))
        ]
        gains_df = class_weights_df.select(
            "term_id", "class_index", log1p("mass").alias("gain")
        )
        return cls(names, training.vectorizer, sizes, offsets, gains_df)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Replace `text` with the `predicted` class and its `probability`."""
        return self.predict_cleaned(self.vectorizer.cleaner.clean(docs))

    def predict_cleaned(self, cleaned_df: DataFrame) -> DataFrame:
        """Like `predict`, for documents already processed by the model's cleaner.

        Scores are compared at 9 decimal places, and ties go to the first class. A document with no
        known terms is classified by the priors alone.
        """
        keys = columns_except(cleaned_df, CLEANED)
        index = col("class_index")
        gain = col("_gain")
        gain_entry = _score_entry(index, self._base_score(index) + gain, -expm1(-gain))
        by_document = self._gains_by_class(cleaned_df).groupBy(*keys, "_mass")
        scores_df = by_document.agg(
            collect_list(when(index.isNotNull(), gain_entry)).alias("_scores")
        )
        class_indices = sequence(lit(0), lit(len(self.offsets) - 1))
        base_entries = transform(
            class_indices, lambda i: _score_entry(i, self._base_score(i), lit(1.0))
        )
        best_df = _with_best_entry(
            scores_df.withColumn("_scores", concat("_scores", base_entries)), "_scores"
        )
        # Subtract the best score so that the sum cannot overflow or underflow on long texts.
        softmax_denominator = aggregate(
            "_scores",
            lit(0.0),
            lambda acc, entry: acc
            + entry.share * exp(entry.score - col("_best.score")),
        )
        predicted = get(
            nested_literal([*self.class_sizes], "array<string>"), col("_best.index")
        )
        return best_df.select(
            *keys,
            predicted.alias("predicted"),
            (1 / softmax_denominator).alias("probability"),
        )

    def _gains_by_class(self, cleaned_df: DataFrame) -> DataFrame:
        """Compute each document's total weight `_mass` and its `_gain` per class with matching terms."""
        class_gains = collect_list(struct("class_index", "gain")).alias("gains")
        vocabulary_df = self.vectorizer.vocabulary.select("term", "term_id", "idf")
        term_gains_df = materialize(
            vocabulary_df.join(
                self.gains.groupBy("term_id").agg(class_gains), "term_id"
            )
        )
        vectorizer = replace(
            self.vectorizer, terms=LookupTable.measure(term_gains_df, "term")
        )
        raw_weight = col("_raw")
        doc_window = Window.partitionBy(ID)
        norm = vector_norm(raw_weight, vectorizer.settings.norm, doc_window)
        tfidf_df = vectorizer.counts(cleaned_df, keep_unknown=True).withColumn(
            "_raw", raw_tfidf()
        )
        normalized_df = tfidf_df.withColumns(
            {
                "_weight": safe_divide(raw_weight, norm),
                "_mass": safe_divide(F.sum(raw_weight).over(doc_window), norm),
            }
        )
        keys = [*columns_except(cleaned_df, CLEANED), "_mass"]
        exploded_df = normalized_df.select(*keys, "_weight", inline_outer("gains"))
        gain = F.sum(col("_weight") * col("gain")).alias("_gain")
        return exploded_df.groupBy(*keys, "class_index").agg(gain)

    def _base_score(self, class_index: Column) -> Column:
        """Return a document's score for a class that contains none of its terms."""
        n_docs = sum(self.class_sizes.values())
        log_priors = [math.log(size / n_docs) for size in self.class_sizes.values()]
        prior_array, offset_array = (
            nested_literal(values, "array<double>")
            for values in (log_priors, self.offsets)
        )
        return get(prior_array, class_index) + col("_mass") * get(
            offset_array, class_index
        )

    def save(self, location: str) -> Record:
        """Commit the model to the store at `location`."""
        return Store(self.gains.sparkSession, location).commit(
            LABEL_MODEL,
            {"gains": self.gains, **self.vectorizer.tables()},
            columns=asdict(self.names),
            classes=self.class_sizes,
            offsets=self.offsets,
            **self.vectorizer.facts(),
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> LabelModel:
        """Load the model saved at `location`."""
        record = Store(spark, location).get(LABEL_MODEL)
        names = ColumnNames(**record.facts["columns"])
        vectorizer = Vectorizer.from_record(record)
        sizes = record.facts["classes"]
        offsets = record.facts["offsets"]
        return cls(names, vectorizer, sizes, offsets, record.read("gains"))


def _score_entry(class_index: Column, score: Column, share: Column) -> Column:
    """Build a class score struct.

    `share` is the fraction of exp(score) not already counted by a lower entry for the same class.
    """
    return struct(
        score.alias("score"), class_index.alias("index"), share.alias("share")
    )


def _with_best_entry(scores_df: DataFrame, entries_column: str) -> DataFrame:
    """Add the highest-scoring entry as `_best`, comparing scores at 9 decimal places.

    Rounding is slow, so only scores close to the maximum are rounded.
    """
    max_score_df = with_non_inlined_column(
        scores_df, "_top", array_max(col(entries_column)["score"])
    )
    candidates = F.filter(
        entries_column, lambda entry: entry.score >= col("_top") - 2e-9
    )
    sort_keys = transform(
        candidates,
        lambda entry: struct(
            F.round(entry.score, 9), -entry["index"], entry.alias("entry")
        ),
    )
    return with_non_inlined_column(max_score_df, "_best", array_max(sort_keys)["entry"])
