"""Sparse bag-of-words and TF-IDF matrices, stored as tables with one row per non-zero cell.

A document without vocabulary terms is an all-zero matrix row and so has no cell. Document counts
must therefore come from the documents, never from the cells.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from lexiloupe.columns import CLEANED, ID, LABEL, SENTIMENTS, columns_except
from lexiloupe.errors import EmptyVocabulary
from lexiloupe.functions.text import word_count
from lexiloupe.functions.weights import raw_tfidf, smooth_idf, vector_norm
from lexiloupe.operators.blocks import TermBlocks
from lexiloupe.operators.cleaning import Cleaner
from lexiloupe.operators.layout import with_row_number
from lexiloupe.operators.lookup import LookupTable
from lexiloupe.operators.tagger import Tagger
from lexiloupe.operators.terms import count_terms, is_within_df_bounds, with_terms
from lexiloupe.settings import RECOMMENDED, Settings
from lexiloupe.sources.scratch import materialize
from lexiloupe.sources.store import Record, Store
from lexiloupe.sources.word_lists import WordLists

VECTORIZER = "vectorizer"

_TAGGER_TABLES = ("readings", "pos_pairs")


def normalized(value: Column, norm: str = "l2") -> Column:
    """Divide a cell's value by its document's `l2`, `l1` or `max` norm. Zero rows stay zero."""
    doc_norm = vector_norm(value, norm, Window.partitionBy(ID))
    return coalesce(try_divide(value, doc_norm), value)


def build_vocabulary(
    frequencies: DataFrame, n_docs: int, settings: Settings
) -> DataFrame:
    """Prune terms by `df`, then add `term_id` (from 0, in code-point order) and `idf`."""
    pruned_df = frequencies.filter(is_within_df_bounds(col("df"), n_docs, settings))
    numbered_df = with_row_number(pruned_df, ["term"], "term_id")
    return numbered_df.select(
        "term", "term_id", "df", smooth_idf(col("df"), n_docs).alias("idf")
    )


@dataclass(frozen=True)
class Vectorizer:
    """The cleaning options and fitted vocabulary needed to vectorise raw text.

    Methods that take `cleaned_df` pass its other columns through to the result.
    """

    settings: Settings
    cleaner: Cleaner
    terms: LookupTable
    n_docs: int

    @classmethod
    def fit(
        cls, cleaned_df: DataFrame, cleaner: Cleaner, settings: Settings
    ) -> Vectorizer:
        """Fit a vocabulary on cleaned documents. The vocabulary may be empty."""
        blocks = TermBlocks(cleaned_df, settings)
        vocabulary = build_vocabulary(blocks.frequencies(), blocks.n_docs, settings)
        return cls(
            settings,
            cleaner,
            LookupTable.measure(vocabulary, "term", uses="df"),
            blocks.n_docs,
        )

    @property
    def vocabulary(self) -> DataFrame:
        """The table of `term`, `term_id`, `df` and `idf`."""
        return self.terms.table

    @property
    def n_terms(self) -> int:
        """The number of matrix columns."""
        return self.terms.n_rows

    def require_terms(self) -> Vectorizer:
        """Return this vectoriser, or raise `EmptyVocabulary` if it has no terms."""
        if self.n_terms == 0:
            min_docs, max_docs = self.settings.frequency_bounds(self.n_docs)
            raise EmptyVocabulary(
                f"no term occurs in {min_docs:g} to {max_docs:g} of the {self.n_docs} documents; "
                "lower min_df or raise max_df"
            )
        return self

    def counts(self, cleaned_df: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Return the count matrix: `tf` and the vocabulary columns per document and known term.

        With `keep_unknown`, every document has a row, with nulls for out-of-vocabulary terms.
        """

        def count_cells(docs: DataFrame) -> DataFrame:
            return count_terms(with_terms(docs, self.settings), keep_empty=keep_unknown)

        return self.terms.join(
            cleaned_df, "left" if keep_unknown else "inner", count_cells, by=ID
        )

    def weights(self, cleaned_df: DataFrame) -> DataFrame:
        """Return the TF-IDF matrix: the counts plus a `weight` normalised per document."""
        tfidf_df = self.counts(cleaned_df).withColumn("weight", raw_tfidf())
        return tfidf_df.withColumn(
            "weight", normalized(col("weight"), self.settings.norm)
        )

    def scaled_cells(self, cleaned_df: DataFrame, *columns: str) -> DataFrame:
        """Compute the `weights` matrix in Python workers, without sorting or shuffling cells.

        Each cell has the given vocabulary `columns`, `tf`, and `weight` = `tfidf` / `length`.
        """
        norm_specs = {"length": (lit(True), self.settings.norm)}
        cells_df = TermBlocks(cleaned_df, self.settings).cells(
            self.terms, columns, norm_specs
        )
        return cells_df.withColumn("weight", col("tfidf") / col("length"))

    def nested_sizes(self) -> dict[int, int]:
        """Return the vocabulary size for each n-gram limit up to this vectoriser's."""
        limits = range(1, self.settings.ngram + 1)
        sizes_df = self.vocabulary.agg(
            *(count_if(word_count("term") <= n) for n in limits)
        )
        return dict(zip(limits, sizes_df.first()))

    def nested_weights(self, cleaned_df: DataFrame) -> DataFrame:
        """Return cells by `term_id` with `weight_1` to `weight_<ngram>`, one per n-gram limit.

        A term's idf does not depend on the n-gram limit, so one pass covers all limits. A weight
        is null where the term's word count `n` exceeds the limit.
        """
        limits = range(1, self.settings.ngram + 1)
        n_words = col("n")
        terms = replace(
            self.terms, table=self.vocabulary.withColumn("n", word_count("term"))
        )
        norm_specs = {f"length_{n}": (n_words <= n, self.settings.norm) for n in limits}
        cells_df = TermBlocks(cleaned_df, self.settings).cells(
            terms, ["term_id", "n"], norm_specs
        )
        weights = {
            f"weight_{n}": when(n_words <= n, col("tfidf") / col(norm_col))
            for n, norm_col in zip(limits, norm_specs)
        }
        return cells_df.withColumns(weights).drop("tfidf", *norm_specs)

    def rows(self, cleaned_df: DataFrame) -> DataFrame:
        """Return one sparse TF-IDF row per document: ascending `term_ids` and their `weights`."""
        return TermBlocks(cleaned_df, self.settings).rows(
            self.terms, self.settings.norm
        )

    def transform(self, docs: DataFrame) -> DataFrame:
        """Clean raw documents and compute TF-IDF weights, ignoring out-of-vocabulary terms."""
        cleaned_df = self.cleaner.clean(docs)
        vocab_cols = columns_except(self.vocabulary, "term")
        cells_df = self.scaled_cells(cleaned_df, "term", *vocab_cols)
        return cells_df.select(
            "term", *columns_except(cleaned_df, CLEANED), "tf", *vocab_cols, "weight"
        )

    def save(self, location: str) -> Record:
        """Commit the vectoriser as a standalone artefact."""
        store = Store(self.vocabulary.sparkSession, location)
        return store.commit(VECTORIZER, self.tables(), **self.facts())

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Vectorizer:
        """Load the vectoriser saved at `location`."""
        return cls.from_record(Store(spark, location).get(VECTORIZER))

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables that `from_record` needs, along with `facts`, to restore this."""
        tables = {"vocabulary": self.vocabulary}
        if self.cleaner.lexicon is not None:
            tables["lexicon"] = self.cleaner.lexicon.table
        if tagger := self.cleaner.tagger:
            tables |= zip(_TAGGER_TABLES, (tagger.readings, tagger.pairs))
        return tables

    def facts(self) -> dict:
        """Return the commit metadata: the options and the matrix shape."""
        return {
            "settings": vars(self.settings),
            "n_docs": self.n_docs,
            "n_features": self.n_terms,
            "stop_words": self.cleaner.stop_words,
            "guesses_lemmas": self.cleaner.guesses,
        }

    @classmethod
    def from_record(cls, record: Record) -> Vectorizer:
        """Restore the vectoriser stored in a feature set or model, without refitting."""
        settings = Settings(**record.facts["settings"])
        cleaner = Cleaner(
            settings.lowercase,
            tuple(record.facts["stop_words"]) if settings.stopwords else None,
            (
                LookupTable.measure(record.read("lexicon"), "form")
                if settings.lemmatization
                else None
            ),
            (
                Tagger.of(*map(record.read, _TAGGER_TABLES))
                if settings.needs_tagger
                else None
            ),
            record.facts.get("guesses_lemmas", False),
        )
        terms = LookupTable.measure(record.read("vocabulary"), "term", uses="df")
        return cls(settings, cleaner, terms, record.facts["n_docs"])


def cells_to_sparse_rows(cells_df: DataFrame, keys: list[str]) -> DataFrame:
    """Group each document's cells into ascending `term_ids` and their `weights`.

    A cell with a null term id only preserves its document's row, whose arrays may then be empty.
    """
    cell = when(col("term_id").isNotNull(), struct("term_id", "weight"))
    rows_df = cells_df.groupBy(*keys).agg(
        sort_array(collect_list(cell)).alias("_cells")
    )
    array_cols = {"term_ids": col("_cells.term_id"), "weights": col("_cells.weight")}
    return rows_df.withColumns(array_cols).drop("_cells")


@dataclass(frozen=True)
class FittedCorpus:
    """Cleaned documents together with the vectoriser that was fitted on them."""

    vectorizer: Vectorizer
    cleaned: DataFrame

    def counts(self) -> DataFrame:
        """Return the corpus's count matrix."""
        return self.vectorizer.counts(self.cleaned)

    def weights(self) -> DataFrame:
        """Return the corpus's TF-IDF matrix."""
        return self.vectorizer.weights(self.cleaned)

    def rows(self) -> DataFrame:
        """Return the corpus's TF-IDF matrix with one row per document."""
        return self.vectorizer.rows(self.cleaned)

    @cached_property
    def label_sizes(self) -> dict[str, int]:
        """The number of documents with each sentiment label, positive and negative."""
        counts_df = self.cleaned.agg(
            *(count_if(col(LABEL) == label) for label in SENTIMENTS)
        )
        return dict(zip(SENTIMENTS, counts_df.first()))


def clean_for_reuse(docs: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Clean documents and materialise them for reuse, unless recomputing is cheaper."""
    cleaned_df = cleaner.clean(docs)
    is_cheap = cleaner.stop_words is None and cleaner.lexicon is None
    return cleaned_df if is_cheap else materialize(cleaned_df)


def fit_corpus(
    docs: DataFrame,
    word_lists: WordLists,
    settings: Settings = RECOMMENDED,
    allow_empty: bool = False,
) -> FittedCorpus:
    """Clean documents and fit their vocabulary, which must be non-empty unless `allow_empty`."""
    cleaner = word_lists.learning_from(docs).cleaner(settings)
    cleaned_df = clean_for_reuse(docs, cleaner)
    vectorizer = Vectorizer.fit(cleaned_df, cleaner, settings)
    return FittedCorpus(
        vectorizer if allow_empty else vectorizer.require_terms(), cleaned_df
    )
