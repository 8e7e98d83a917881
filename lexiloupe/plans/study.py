"""The end-to-end study as one restartable job, from CSV files to annotated reviews."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lexiloupe.columns import CLEANED, ID, LABEL, ColumnNames
from lexiloupe.errors import InvalidSettings
from lexiloupe.operators.classifiers import Candidate
from lexiloupe.operators.corpus import fingerprint, signature, with_split
from lexiloupe.operators.sentiment import SENTIMENT_MODEL, Experiment, SentimentModel
from lexiloupe.operators.themes import THEME_MODEL, ThemeModel, with_main_themes
from lexiloupe.plans.feature_sets import FeatureSet
from lexiloupe.plans.loading import CLEAN_CORPUS, export_stages, load_csv_folder
from lexiloupe.plans.sentiment import publish_model
from lexiloupe.plans.sweep import refresh_feature_set
from lexiloupe.plans.themes import StoredThemes, publish_themes
from lexiloupe.settings import RECOMMENDED, Settings
from lexiloupe.sources.csv_files import list_files
from lexiloupe.sources.inputs import LOADED_CORPUS
from lexiloupe.sources.scratch import materialize, scratch_scope
from lexiloupe.sources.store import Store
from lexiloupe.sources.word_lists import WordLists

logger = logging.getLogger(__name__)

PHASES = ("features", "sentiment", "themes", "exports")
ANNOTATED = "annotated_reviews"


@dataclass(frozen=True)
class Study:
    """A pipeline defined by a CSV folder, an output location and options for the two models."""

    spark: SparkSession
    csv_folder: str
    output: str
    lists: WordLists
    settings: Settings = RECOMMENDED
    candidates: Sequence[Candidate] = (Candidate(),)
    n_themes: int = 6
    loss: str = "frobenius"
    names: ColumnNames = ColumnNames()

    @property
    def _store(self) -> Store:
        return Store(self.spark, self.output)

    def run(self, last_phase: str = PHASES[-1]) -> None:
        """Run the phases up to `last_phase`, skipping those completed for the same inputs."""
        if last_phase not in PHASES:
            raise InvalidSettings(f"the phases are {PHASES}, not {last_phase!r}")
        phases = PHASES[: PHASES.index(last_phase) + 1]
        files_fingerprint = fingerprint(list_files(self.spark, self.csv_folder))
        self._unless_current(
            LOADED_CORPUS, signature(files_fingerprint, vars(self.names)), self._load
        )
        refreshed = refresh_feature_set(
            self.spark, self.output, self.output, self.lists, self.settings
        )
        features_signature = refreshed.feature_set.record.facts["signature"]
        sentiment_signature = signature(features_signature, self.candidates)
        themes_signature = signature(features_signature, self.n_themes, self.loss)
        if "sentiment" in phases:
            self._unless_current(
                SENTIMENT_MODEL, sentiment_signature, self._train_sentiment
            )
        if "themes" in phases:
            self._unless_current(THEME_MODEL, themes_signature, self._find_themes)
        if "exports" in phases:
            self._unless_current(CLEAN_CORPUS, features_signature, self._export_corpus)
            self._unless_current(
                ANNOTATED,
                signature(sentiment_signature, themes_signature),
                self._annotate,
            )

    def annotated_reviews(self) -> DataFrame:
        """Return every document of a completed study with its split, prediction and main theme."""
        return self._store.get(ANNOTATED).read("predictions")

    def _unless_current(
        self, name: str, input_signature: str, build: Callable[..., None]
    ) -> None:
        if self._store.current(name, input_signature):
            logger.info("%s is already finished", name)
            return
        with scratch_scope(self.spark):
            build(signature=input_signature)

    def _features(self) -> FeatureSet:
        return FeatureSet(self._store.get(self.settings.name))

    def _load(self, **metadata) -> None:
        load_csv_folder(
            self.spark, self.csv_folder, self.output, self.names, **metadata
        )

    def _train_sentiment(self, **metadata) -> None:
        features = self._features()
        split_df = with_split(features.documents()).select(
            ID, LABEL, "split", "fold", CLEANED
        )
        experiment = Experiment(split_df, features.vectorizer().cleaner, self.settings)
        publish_model(self._store, experiment, self.candidates, **metadata)

    def _find_themes(self, **metadata) -> None:
        features = self._features()
        rows_df = materialize(features.rows())
        model = ThemeModel.fit(rows_df, features.vectorizer(), self.n_themes, self.loss)
        publish_themes(self._store, model, rows_df, **metadata)

    def _export_corpus(self, **metadata) -> None:
        export_stages(self._store, self._features().documents(), **metadata)

    def _annotate(self, **metadata) -> None:
        passthrough_cols = ["file_id", "record_no", LABEL, "split"]
        docs = with_split(self._features().documents()).select(
            ID, *passthrough_cols, CLEANED
        )
        scored_df = SentimentModel.load(self.spark, self.output).predict_cleaned(docs)
        themes = StoredThemes.load(self.spark, self.output)
        annotated_df = scored_df.join(
            with_main_themes(themes.loadings(), themes.names), ID
        ).select(
            ID,
            *passthrough_cols,
            "probability",
            "predicted",
            "main_theme",
            "theme_name",
        )
        self._store.export(ANNOTATED, "predictions", annotated_df, "csv", **metadata)
