"""Theme (topic) models that score raw text, and model selection by coherence."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from statistics import fmean
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from lexiloupe.functions.factor_kernels import LOSSES
from lexiloupe.operators.factorization import Factorization, Factorizer, Themes, project
from lexiloupe.operators.layout import get_top_k
from lexiloupe.operators.term_values import values_from_table
from lexiloupe.operators.vectorizer import Vectorizer
from lexiloupe.session import run_concurrently, create_small_df
from lexiloupe.sources.store import Record, Store

THEME_MODEL = "theme_model"
TOP_TERMS = 10


class TopTerm(NamedTuple):
    """One of a theme's highest-weighted terms."""

    term: str
    term_id: int
    weight: float


def top_terms_from_values(
    term_values: DataFrame, vocabulary: DataFrame, group_col: str
) -> DataFrame:
    """Return the top ten terms per `group_col`, such as a theme, from each term's `values`."""
    terms_df = term_values.join(vocabulary, "term_id")
    weights_df = terms_df.select(
        posexplode("values").alias(group_col, "weight"), "term", "term_id"
    )
    top_terms_df = get_top_k(
        weights_df, [desc("weight"), "term_id"], TOP_TERMS, by=[group_col]
    )
    return top_terms_df.select(group_col, "rank", *TopTerm._fields)


@dataclass(frozen=True)
class ThemeModel:
    """A fitted vectoriser and factorisation, with each theme's top ten terms."""

    vectorizer: Vectorizer
    factorization: Factorization
    top_terms: list[list[TopTerm]]

    @classmethod
    def fit(
        cls,
        rows_df: DataFrame,
        vectorizer: Vectorizer,
        n_themes: int = 6,
        loss: str = "frobenius",
    ) -> ThemeModel:
        """Fit a model on materialised matrix rows produced by `vectorizer`."""
        return cls.describing(
            vectorizer, Factorizer(rows_df, vectorizer).fit(n_themes, loss)
        )

    @classmethod
    def describing(
        cls, vectorizer: Vectorizer, factorization: Factorization
    ) -> ThemeModel:
        """Build a model from a factorisation, collecting each theme's top terms."""
        term_values = factorization.themes.values.table
        rows = sorted(
            top_terms_from_values(term_values, vectorizer.vocabulary, "theme").collect()
        )
        by_theme = itertools.groupby(rows, key=lambda row: row.theme)
        top_terms = [[TopTerm(*row[2:]) for row in group] for _, group in by_theme]
        return cls(vectorizer, factorization, top_terms)

    @property
    def names(self) -> list[str]:
        """A name for each theme, generated from its top three terms."""
        return [" ".join(top.term for top in terms[:3]) for terms in self.top_terms]

    def top_terms_table(self) -> DataFrame:
        """Return each `theme`'s top terms with their `rank` and `weight`."""
        rows = (
            (theme, rank, top.term, top.weight)
            for theme, terms in enumerate(self.top_terms)
            for rank, top in enumerate(terms, 1)
        )
        spark = self.vectorizer.vocabulary.sparkSession
        return create_small_df(
            spark, rows, "theme int, rank int, term string, weight double"
        )

    def loadings(self, docs: DataFrame) -> DataFrame:
        """Replace `text` with `loadings`, one per theme, without refitting the themes."""
        return self.project(self.vectorizer.rows(self.vectorizer.cleaner.clean(docs)))

    def project(self, rows_df: DataFrame) -> DataFrame:
        """Compute `loadings` for matrix rows produced by the model's vectoriser."""
        return project(rows_df, self.factorization.themes, self.factorization.loss)

    def save(self, location: str, reports: dict | None = None, **metadata) -> Record:
        """Commit the model together with any report tables."""
        factorization = self.factorization
        tables = {
            "term_values": factorization.themes.values.table,
            **self.vectorizer.tables(),
        }
        return Store(self.vectorizer.vocabulary.sparkSession, location).commit(
            THEME_MODEL,
            {**tables, **(reports or {})},
            loss=factorization.loss.name,
            n_themes=len(self.top_terms),
            final_loss=factorization.final_loss,
            iterations=factorization.iterations,
            names=self.names,
            top_terms=self.top_terms,
            **metadata,
            **self.vectorizer.facts(),
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> ThemeModel:
        """Load the model saved at `location`."""
        record = Store(spark, location).get(THEME_MODEL)
        metadata = record.facts
        shape = metadata["n_features"], metadata["n_themes"]
        themes = Themes(values_from_table(record.read("term_values"), *shape))
        factorization = Factorization(
            themes,
            LOSSES[metadata["loss"]],
            metadata["final_loss"],
            metadata["iterations"],
        )
        top_terms = [
            [TopTerm(*top) for top in terms] for terms in metadata["top_terms"]
        ]
        return cls(Vectorizer.from_record(record), factorization, top_terms)


def with_main_themes(loadings_df: DataFrame, theme_names: Sequence[str]) -> DataFrame:
    """Add the top two themes by positive loading, their shares and the main theme's name.

    Ties go to the lowest theme number. Where there is no such loading, the columns are null.
    """
    indexed_loadings = transform(
        "loadings",
        lambda value, theme: struct((-value).alias("negated"), theme.alias("theme")),
    )
    ranked_df = loadings_df.withColumns(
        {
            "_ranked": sort_array(
                F.filter(indexed_loadings, lambda pair: pair.negated < 0)
            ),
            "_total": aggregate("loadings", lit(0.0), lambda acc, value: acc + value),
        }
    )
    main = get("_ranked", 0)
    second = get("_ranked", 1)
    return ranked_df.withColumns(
        {
            "main_theme": main.theme,
            "main_share": -main.negated / col("_total"),
            "second_theme": second.theme,
            "second_share": -second.negated / col("_total"),
            "theme_name": get(lit(list(theme_names)), main.theme),
        }
    ).drop("_ranked", "_total")


def coherences(rows_df: DataFrame, term_lists: Sequence[Sequence[int]]) -> list[float]:
    """Return the UMass coherence of each term list (Mimno et al., 2011).

    This is the mean, over term pairs, of ln((co-document frequency + 1) / earlier term's df).
    """

    def compute_coherence(term_ids: Sequence[int], counts: np.ndarray) -> float:
        pairs = itertools.combinations(range(len(term_ids)), 2)
        log_ratios = [math.log((counts[a, b] + 1) / counts[a, a]) for a, b in pairs]
        return fmean(log_ratios) if log_ratios else 0.0

    return list(
        map(compute_coherence, term_lists, _count_cooccurrences(rows_df, term_lists))
    )


def _count_cooccurrences(
    rows_df: DataFrame, term_lists: Sequence[Sequence[int]]
) -> np.ndarray:
    """Count the documents containing both terms, for every pair of positions in each list.

    Each cell is looked up once regardless of the number of lists, and each task emits only its
    partial counts.
    """
    max_length = max(map(len, term_lists), default=0)
    shape = len(term_lists), max_length, max_length
    unique_ids = np.unique(np.fromiter(itertools.chain(*term_lists), np.int64))
    indices_by_list = [unique_ids.searchsorted(term_ids) for term_ids in term_lists]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape)
        for batch in batches:
            term_indices = pc.index_in(
                batch["term_ids"].flatten(), pa.array(unique_ids)
            )
            doc_indices = pc.list_parent_indices(batch["term_ids"]).filter(
                term_indices.is_valid()
            )
            is_present = np.zeros((len(unique_ids), len(batch)), bool)
            is_present[term_indices.drop_null().to_numpy(), doc_indices.to_numpy()] = (
                True
            )
            for pair_counts, indices in zip(counts, indices_by_list):
                incidence = is_present[indices].astype(float)
                pair_counts[: len(indices), : len(indices)] += incidence @ incidence.T
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {"slot": nonzero, "n_docs": counts.flat[nonzero].astype(np.int64)}
        )

    partial_df = rows_df.select("term_ids").mapInArrow(
        count_partition, "slot bigint, n_docs bigint"
    )
    totals = np.zeros(shape, np.int64)
    for flat_index, n_docs in partial_df.groupBy("slot").sum("n_docs").collect():
        totals.flat[flat_index] = n_docs
    return totals


class ThemeTrial(NamedTuple):
    """A candidate theme model with the coherence of each of its themes."""

    model: ThemeModel
    coherences: list[float]

    @property
    def coherence(self) -> float:
        """The mean coherence of the model's themes."""
        return fmean(self.coherences)


def rank_theme_models(
    rows_df: DataFrame,
    vectorizer: Vectorizer,
    theme_counts: Sequence[int] = (3, 6, 9),
    losses: Sequence[str] = tuple(LOSSES),
) -> list[ThemeTrial]:
    """Fit every combination and rank them by coherence, since the losses are not comparable.

    Ties are broken by fewer themes, then by the order of `losses`.
    """
    fitted = Factorizer(rows_df, vectorizer).fit_all(
        itertools.product(sorted(theme_counts), losses)
    )
    models = run_concurrently(
        rows_df.sparkSession,
        lambda factorization: ThemeModel.describing(vectorizer, factorization),
        fitted,
    )
    term_lists = [
        [top.term_id for top in terms] for model in models for terms in model.top_terms
    ]
    scores = iter(coherences(rows_df, term_lists))
    trials = [
        ThemeTrial(model, [next(scores) for _ in model.top_terms]) for model in models
    ]
    return sorted(trials, key=lambda trial: -trial.coherence)
