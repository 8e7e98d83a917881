"""Feature extraction settings and the standard configuration grid."""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass

from lexiloupe.errors import InvalidSettings

CLEANING_FLAGS = ("lowercase", "stopwords", "lemmatization")
NGRAM_LIMITS = (1, 2, 3)
LEMMA_KINDS = ("lexicon", "context")

# Pipeline steps whose output can be persisted, in execution order.
STEPS = (
    "step01_loaded",
    "step02_lowercased",
    "step03_no_stopwords",
    "step04_lemmatized",
    "step05_tfidf",
    "step06_normalized",
)


@dataclass(frozen=True)
class Settings:
    """Options for text cleaning, n-gram extraction, vocabulary pruning and normalization.

    The defaults are the recommended configuration. Terms are n-grams of `min_ngram` to `ngram`
    words. `min_df` and `max_df` are inclusive document frequency bounds: an int is a document
    count and a float is a fraction of the corpus. `lang` selects the stop-word list. `lemmas` is
    `lexicon` for one fixed lemma per word form, or `context` to disambiguate by POS tagging.
    """

    lowercase: bool = True
    stopwords: bool = True
    lemmatization: bool = True
    ngram: int = 1
    min_df: int | float = 2
    max_df: int | float = 0.8
    lang: str = "french"
    norm: str = "l2"
    min_ngram: int = 1
    lemmas: str = "lexicon"

    @classmethod
    def named(cls, name: str, **options) -> Settings:
        """Parse a configuration name such as `config_L1_S1_LEM0_NG2`, or one ending in `NG3-6`."""
        match = re.fullmatch(
            r"config_L([01])_S([01])_LEM([01])_NG(?:([0-9]+)-)?([0-9]+)", name
        )
        if match is None:
            raise InvalidSettings(f"{name!r} is not a name like config_L1_S1_LEM0_NG2")
        *flags, min_ngram, ngram = map(int, match.groups(default="1"))
        return cls(*map(bool, flags), ngram, **{"min_ngram": min_ngram, **options})

    @property
    def name(self) -> str:
        """The configuration name, which encodes the cleaning flags and the n-gram range."""
        flags = f"L{self.lowercase:d}_S{self.stopwords:d}_LEM{self.lemmatization:d}"
        ngram_range = (
            self.ngram if self.min_ngram == 1 else f"{self.min_ngram}-{self.ngram}"
        )
        return f"config_{flags}_NG{ngram_range}"

    @property
    def needs_tagger(self) -> bool:
        """Whether context-aware lemmatization is enabled, which requires the POS tagger."""
        return self.lemmatization and self.lemmas == "context"

    def validate(self) -> None:
        """Raise `InvalidSettings` if the n-gram range, norm or lemmatization mode is invalid."""
        if not 1 <= self.min_ngram <= self.ngram:
            ngram_range = f"{self.min_ngram} and {self.ngram}"
            raise InvalidSettings(
                f"term lengths need 1 <= min_ngram <= ngram, not {ngram_range}"
            )
        if self.norm not in ("l1", "l2"):
            raise InvalidSettings(f"norm must be l1 or l2, not {self.norm!r}")
        if self.lemmas not in LEMMA_KINDS:
            raise InvalidSettings(
                f"lemmas must be one of {LEMMA_KINDS}, not {self.lemmas!r}"
            )

    def frequency_bounds(self, n_docs):
        """Return `min_df` and `max_df` as document counts. `n_docs` is a number or a Column."""
        return tuple(
            n_docs * bound if isinstance(bound, float) else bound
            for bound in (self.min_df, self.max_df)
        )


RECOMMENDED = Settings()
LOWERCASE_ONLY = Settings(stopwords=False, lemmatization=False)

# The 24 standard configurations, with enabled flags first and the n-gram size varying fastest.
STANDARD_GRID = tuple(
    Settings(*flags, ngram)
    for flags in itertools.product((True, False), repeat=len(CLEANING_FLAGS))
    for ngram in NGRAM_LIMITS
)
