"""TF-IDF features, sentiment analysis and topic modelling for large review datasets on Spark."""

from lexiloupe.columns import ColumnNames
from lexiloupe.operators.sentiment import Experiment, SentimentModel
from lexiloupe.operators.themes import ThemeModel
from lexiloupe.operators.vectorizer import Vectorizer, fit_corpus
from lexiloupe.session import build_session
from lexiloupe.settings import Settings
from lexiloupe.sources.inputs import read_documents
from lexiloupe.sources.word_lists import WordLists

__all__ = [
    "ColumnNames",
    "Experiment",
    "SentimentModel",
    "Settings",
    "ThemeModel",
    "Vectorizer",
    "WordLists",
    "build_session",
    "fit_corpus",
    "read_documents",
]
