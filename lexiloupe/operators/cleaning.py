"""The three cleaning stages: lowercasing, stop-word removal and lemmatisation."""

from __future__ import annotations

import itertools
from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    lit,
    struct,
    substring,
)

from lexiloupe.columns import CLEANED, ID, LOWERCASED, NO_STOPWORDS, TEXT
from lexiloupe.functions.french import guess_lemma
from lexiloupe.functions.lemmas import lemmatize_texts
from lexiloupe.functions.text import (
    content_tokens,
    extract_word_forms,
    lemma_tokens,
    lowercase,
)
from lexiloupe.operators.corpus import signature
from lexiloupe.operators.layout import repartition_by_size
from lexiloupe.operators.lookup import LookupTable
from lexiloupe.operators.tagger import Tagger
from lexiloupe.operators.terms import TERMS, term_totals
from lexiloupe.operators.tokens import (
    collect_in_order,
    aggregate_by_document,
    explode_tokens,
)
from lexiloupe.sources.shipping import ship_package


def lemmatize(
    docs: DataFrame,
    column: str,
    lexicon: LookupTable,
    guess: bool = False,
    add_counts: bool = True,
) -> DataFrame:
    """Replace `column` with its lemmas, preserving token order and dropping punctuation.

    Out-of-vocabulary tokens are left unchanged. With `guess`, tokens are lowercased before lookup
    and out-of-vocabulary tokens fall back to French suffix rules. With `add_counts`, also add
    `n_tokens` (total tokens) and `n_found` (tokens matched in the lexicon).
    """
    if lexicon.fits_in_workers and not (guess or add_counts):
        return _lemmatize_within_rows(docs, column, lexicon)
    tokens = lemma_tokens(lowercase(column) if guess else column)
    form = col("form")
    tokens_df = lexicon.join(
        docs, "left", lambda df: explode_tokens(df, column, tokens), by=ID
    )
    lemma = coalesce("lemma", guess_lemma(form) if guess else form)
    lemmatized_df = aggregate_by_document(
        tokens_df,
        **{column: concat_ws(" ", collect_in_order(lemma))},
        n_tokens=count("form").cast("int"),
        n_found=count("lemma").cast("int"),
    )
    return lemmatized_df if add_counts else lemmatized_df.select(*docs.columns)


def _lemmatize_within_rows(
    docs: DataFrame, column: str, lexicon: LookupTable
) -> DataFrame:
    """Lemmatise `column` without a shuffle or sort. The lexicon must fit in worker memory."""
    ship_package(docs.sparkSession)
    broadcast_lexicon = lexicon.shared

    @arrow_udf("string")
    def look_up_lemmas(token_arrays: pa.Array) -> pa.Array:
        return lemmatize_texts(token_arrays, broadcast_lexicon.value)

    non_null_df = docs.filter(col(column).isNotNull())
    # Make the result non-nullable so that downstream filters don't re-evaluate the UDF.
    return non_null_df.withColumn(
        column, concat_ws("", look_up_lemmas(lemma_tokens(column)))
    )


@dataclass(frozen=True)
class Cleaner:
    """A configured cleaning pipeline. A stage set to False or None leaves the text unchanged.

    If both `tagger` and `lexicon` are set, lemmas are disambiguated by context. Otherwise `guesses`
    controls whether out-of-vocabulary forms fall back to suffix rules.
    """

    lowercase: bool
    stop_words: tuple[str, ...] | None
    lexicon: LookupTable | None
    tagger: Tagger | None = None
    guesses: bool = False

    @property
    def signature(self) -> str:
        """A digest of the configuration flags and word list contents."""
        digests = (
            resource.digest for resource in (self.lexicon, self.tagger) if resource
        )
        return signature(self.lowercase, self.stop_words, self.guesses, *digests)

    @property
    def joins_tokens(self) -> bool:
        """Whether lemmatisation uses a join, which requires a shuffle by document ID."""
        if self.lexicon is None:
            return False
        if self.tagger:
            return self.tagger.joins_tokens(self.lexicon)
        return self.guesses or not self.lexicon.fits_in_workers

    def lowercased(self, text: Column) -> Column:
        """Lowercase `text`, if enabled."""
        return lowercase(text) if self.lowercase else text

    def without_stop_words(self, text: Column) -> Column:
        """Remove any configured stop words from `text` without lowercasing it first."""
        if self.stop_words is None:
            return text
        return concat_ws(" ", content_tokens(text, self.stop_words))

    def lemmatized(self, docs: DataFrame, column: str = CLEANED) -> DataFrame:
        """Replace `column` with its lemmatised text, if a lexicon is configured."""
        if self.lexicon is None:
            return docs
        if self.tagger:
            return self.tagger.lemmatize(docs, column, self.lexicon).select(
                *docs.columns
            )
        return lemmatize(docs, column, self.lexicon, self.guesses, False)

    def add_lowercased(self, docs: DataFrame) -> DataFrame:
        """Add the lowercased text column."""
        return docs.withColumn(LOWERCASED, self.lowercased(col(TEXT)))

    def add_no_stopwords(self, docs: DataFrame) -> DataFrame:
        """Add a column with stop words removed, using case-sensitive, whole-token matching."""
        return docs.withColumn(NO_STOPWORDS, self.without_stop_words(col(LOWERCASED)))

    def add_lemmatized(self, docs: DataFrame) -> DataFrame:
        """Add the lemmatised text column. Stop-word removal is not reapplied to the lemmas."""
        return self.lemmatized(docs.withColumn(CLEANED, col(NO_STOPWORDS)))

    def with_stages(self, docs: DataFrame) -> DataFrame:
        """Add an output column for each stage, keeping `text`."""
        if self.joins_tokens:
            # Lemmatisation needs this shuffle, which is cheapest before adding more text columns.
            docs = repartition_by_size(docs, ID)
        return self.add_lemmatized(self.add_no_stopwords(self.add_lowercased(docs)))

    def filtered(self, text: Column) -> Column:
        """Apply the lowercasing and stop-word removal stages to `text`."""
        return self.without_stop_words(self.lowercased(text))

    def clean(self, docs: DataFrame) -> DataFrame:
        """Run all stages and replace `text` with the cleaned column."""
        return self.lemmatized(
            docs.withColumn(CLEANED, self.filtered(col(TEXT))).drop(TEXT)
        )


def clean_variants(
    docs: DataFrame, cleaners: Iterable[Cleaner]
) -> tuple[DataFrame, dict[Cleaner, dict[str, str]]]:
    """Apply multiple cleaners in a single scan, adding a column for each distinct stage output.

    Return the DataFrame and a stage-to-column mapping for each cleaner. A disabled stage maps to
    its input column, and cleaners share columns up to the stage where their configurations differ.
    """
    cleaners, column_cache, stage_columns = list(cleaners), {}, {}
    if any(cleaner.joins_tokens for cleaner in cleaners):
        # Lemmatisation needs this shuffle, which is cheapest before adding more text columns.
        docs = repartition_by_size(docs, ID)

    def add_column(stage: str, text: Column) -> str:
        nonlocal docs
        candidates = itertools.chain(
            [stage], (f"{stage}_{n}" for n in itertools.count(2))
        )
        name = next(name for name in candidates if name not in column_cache.values())
        docs = docs.withColumn(name, text)
        return name

    for cleaner in cleaners:
        lowered = filtered = cleaned = TEXT
        if cleaner.lowercase:
            if LOWERCASED not in column_cache:
                column_cache[LOWERCASED] = add_column(
                    LOWERCASED, cleaner.lowercased(col(TEXT))
                )
            lowered = filtered = cleaned = column_cache[LOWERCASED]
        if cleaner.stop_words is not None:
            if (key := (lowered, cleaner.stop_words)) not in column_cache:
                column_cache[key] = add_column(
                    NO_STOPWORDS, cleaner.without_stop_words(col(lowered))
                )
            filtered = cleaned = column_cache[key]
        if cleaner.lexicon is not None:
            if cleaner not in column_cache:
                column_cache[cleaner] = add_column(CLEANED, col(filtered))
                docs = cleaner.lemmatized(docs, column_cache[cleaner])
            cleaned = column_cache[cleaner]
        stage_columns[cleaner] = {
            LOWERCASED: lowered,
            NO_STOPWORDS: filtered,
            CLEANED: cleaned,
        }
    return docs, stage_columns


def preview_stages(docs: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Return the first document's truncated text before and after each stage."""

    def stage(name: str, before: Column | str, after: str, width: int = 80) -> Column:
        return struct(
            lit(name).alias("stage"),
            ID,
            substring(before, 1, width).alias("text_before"),
            substring(after, 1, width).alias("text_after"),
        )

    previews = array(
        stage("load", lit(None).cast("string"), TEXT, width=200),
        stage("lowercase", TEXT, LOWERCASED),
        stage("stopwords", LOWERCASED, NO_STOPWORDS),
        stage("lemmatization", NO_STOPWORDS, CLEANED),
    )
    return cleaner.with_stages(docs.orderBy(ID).limit(1)).select(inline(previews))


def find_missing_forms(docs: DataFrame, cleaner: Cleaner) -> DataFrame:
    """Return out-of-vocabulary forms in the lemmatisation input that contain a letter."""
    term_counts = term_totals(
        docs.select(extract_word_forms(cleaner.filtered(col(TEXT))).alias(TERMS))
    )
    word_forms = term_counts.filter(col("term").rlike(r"\p{L}")).withColumnRenamed(
        "term", "form"
    )
    return word_forms.join(cleaner.lexicon.table, "form", "left_anti")
