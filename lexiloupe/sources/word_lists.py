"""Stop word lists and the lemma lexicon used for text cleaning."""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import IllegalArgumentException
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lexiloupe.errors import InvalidSettings
from lexiloupe.operators.cleaning import Cleaner
from lexiloupe.operators.lookup import LookupTable
from lexiloupe.operators.morphology import built_in_lexicon, learn_lexicon
from lexiloupe.operators.tagger import Tagger
from lexiloupe.settings import Settings
from lexiloupe.sources.inputs import TableSource, read_table
from lexiloupe.sources.scratch import materialize
from lexiloupe.sources.store import Store

# A stop list becomes a set literal in the query plan, so its size has to be bounded.
MAX_STOP_WORDS = 20_000
# Output name under which a learned lexicon is committed.
LEARNED_LEXICON = "learned_lexicon"


class WordLists:
    """Lazily loads a `(word, lang)` stop word table and a `(form, lemma)` lexicon.

    Stop words default to Spark's built-in lists. Without a lexicon, French lemmas are learned from
    `corpus` if it is given, and all other forms fall back to suffix heuristics. Context-aware
    lemmatization also requires the `readings` and `pos_pairs` tables described in `Tagger`.
    """

    def __init__(
        self,
        spark: SparkSession,
        stop_words: TableSource | None = None,
        lexicon: TableSource | None = None,
        readings: TableSource | None = None,
        pos_pairs: TableSource | None = None,
        corpus: DataFrame | None = None,
    ):
        self._spark = spark
        self._stop_source = stop_words
        self._lexicon_source = lexicon
        self._tagger_sources = readings, pos_pairs
        self._corpus = corpus
        self._stop_lists: dict[str, tuple[str, ...]] = {}

    def learning_from(self, docs: DataFrame) -> WordLists:
        """Return word lists that learn lemmas from `docs`, unless a lexicon or corpus is set."""
        if self._lexicon_source is not None or self._corpus is not None:
            return self
        return WordLists(
            self._spark, self._stop_source, None, *self._tagger_sources, docs
        )

    def stop_list(self, lang: str) -> tuple[str, ...]:
        """Return the sorted, distinct stop words for `lang`, or an empty tuple if it is unknown."""
        if lang not in self._stop_lists:
            self._stop_lists[lang] = tuple(sorted(self._read_stop_list(lang)))
        return self._stop_lists[lang]

    def _read_stop_list(self, lang: str) -> set[str]:
        if self._stop_source is None:
            return _load_default_stop_words(lang)
        stop_words_df = read_table(self._spark, self._stop_source, "word", "lang")
        lang_words_df = (
            stop_words_df.filter(col("lang") == lang).select("word").dropna().distinct()
        )
        rows = lang_words_df.take(MAX_STOP_WORDS + 1)
        if len(rows) > MAX_STOP_WORDS:
            raise InvalidSettings(
                f"the {lang} stop list has more than {MAX_STOP_WORDS} words"
            )
        return {row.word for row in rows}

    @cached_property
    def lexicon(self) -> LookupTable:
        """The form-to-lemma lookup table. For a form with several lemmas, the first sorted is used."""
        lemmas_df = (
            self._lexicon_table().groupBy("form").agg(F.min("lemma").alias("lemma"))
        )
        return LookupTable.measure(lemmas_df, "form")

    def _lexicon_table(self) -> DataFrame:
        source = self._lexicon_source
        if isinstance(source, str) and Store(self._spark, source).latest(
            LEARNED_LEXICON
        ):
            return Store(self._spark, source).get(LEARNED_LEXICON).read("lexicon")
        if source is not None:
            return read_table(self._spark, source, "form", "lemma")
        if self._corpus is not None:
            return materialize(learn_lexicon(self._corpus))
        return built_in_lexicon(self._spark)

    @cached_property
    def tagger(self) -> Tagger:
        """The part-of-speech tagger used for context-aware lemmatization."""
        if any(source is None for source in self._tagger_sources):
            raise InvalidSettings(
                "lemmas by context need tables of readings and of pos pairs"
            )
        return Tagger.of(
            *(read_table(self._spark, source) for source in self._tagger_sources)
        )

    def cleaner(self, settings: Settings) -> Cleaner:
        """Validate `settings` and build a `Cleaner` with the stages they enable."""
        settings.validate()
        stop_words = self.stop_list(settings.lang) if settings.stopwords else None
        if stop_words == ():
            raise InvalidSettings(f"there are no stop words for {settings.lang!r}")
        lexicon = self.lexicon if settings.lemmatization else None
        tagger = self.tagger if settings.needs_tagger else None
        use_suffix_rules = settings.lemmatization and self._lexicon_source is None
        return Cleaner(
            settings.lowercase, stop_words, lexicon, tagger, use_suffix_rules
        )


def _load_default_stop_words(lang: str) -> set[str]:
    try:
        stop_words = set(StopWordsRemover.loadDefaultStopWords(lang))
    except IllegalArgumentException:
        return set()
    # Spark's French list has "il" but not its plural.
    return stop_words | {"ils"} if lang == "french" else stop_words
