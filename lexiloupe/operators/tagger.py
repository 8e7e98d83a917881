"""POS-aware lemmatization: "montre" is unchanged in "ma montre" but "montrer" in "je montre"."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from lexiloupe.columns import ID, columns_except, require_columns
from lexiloupe.errors import InvalidSettings
from lexiloupe.functions.tagging import (
    COUNT_FIELDS,
    TAGGED_TYPE,
    decode_best_readings,
    tag_documents,
)
from lexiloupe.functions.text import is_punctuation, lowercase, tokens_with_punctuation
from lexiloupe.operators.corpus import fingerprint, signature
from lexiloupe.operators.lookup import LookupTable
from lexiloupe.operators.tokens import (
    collect_in_order,
    aggregate_by_document,
    explode_tokens,
)
from lexiloupe.sources.shipping import ship_package

READING_COLUMNS = ("reading_id", "form", "pos", "lemma", "score")
PAIR_COLUMNS = ("left_pos", "right_pos", "score")
# POS tag for tokens with no entry in the readings table.
UNKNOWN_POS = "X"
# Bounds the size of the square transition matrix that is sent to each task.
MAX_PARTS_OF_SPEECH = 1000


@dataclass(frozen=True)
class Tagger:
    """Part-of-speech (POS) tagger that disambiguates a word's readings using neighbouring tags.

    `readings` holds the POS tag, lemma and score of each reading of a lowercase form. `pairs` holds
    tag transition scores: duplicate pairs use the highest score and missing pairs score 0.
    Two taggers are equal if their tables have the same content.
    """

    readings: DataFrame = field(compare=False)
    pairs: DataFrame = field(compare=False)
    by_form: LookupTable = field(compare=False)
    pair_scores: np.ndarray = field(compare=False)
    digest: str

    @classmethod
    def of(cls, readings: DataFrame, pairs: DataFrame) -> Tagger:
        """Build a tagger by indexing the readings and transition score tables."""
        require_columns(readings, *READING_COLUMNS)
        require_columns(pairs, *PAIR_COLUMNS)
        readings = readings.select(*READING_COLUMNS)
        pairs = pairs.select(*PAIR_COLUMNS)
        tags, transitions = _build_transition_matrix(pairs.dropna())
        tag_id = array_position(lit(tags), col("pos")).cast("int").alias("tag")
        reading = struct(
            "reading_id", _reading_struct(tag_id, col("score"), col("lemma"))
        )
        by_form = (
            readings.dropna()
            .groupBy(col("form").alias("lowered"))
            .agg(
                sort_array(collect_set(reading))["reading"].alias("readings"),
                (F.min("lemma") != F.max("lemma")).alias("is_ambiguous"),
            )
        )
        digest = signature(fingerprint(readings), fingerprint(pairs))
        return cls(
            readings,
            pairs,
            LookupTable.measure(by_form, "lowered"),
            transitions,
            digest,
        )

    def lemmatize(
        self, docs: DataFrame, column: str, lexicon: LookupTable
    ) -> DataFrame:
        """Replace `column` with the lemmas of its best-scoring readings, dropping punctuation.

        Punctuation is still used as context. A token with no readings falls back to its lemma in
        `lexicon`, or is left unchanged. Ties between sequences go to the smaller reading id at the
        first differing token. Also adds `n_tokens`, `n_found` (tokens found in either table) and
        `n_in_context` (tokens whose readings have more than one lemma).
        """
        if not self.joins_tokens(lexicon):
            return self._lemmatize_within_rows(docs, column, lexicon)

        def explode_with_readings(df: DataFrame) -> DataFrame:
            tokens = explode_tokens(df, column, tokens_with_punctuation(column))
            return self.by_form.join(
                tokens.withColumn("lowered", lowercase("form")), "left"
            )

        def count_words(condition: Column) -> Column:
            return count_if(col("is_word") & condition).cast("int")

        fallback = array(_reading_struct(lit(1), lit(0), coalesce("lemma", "form")))
        token_struct = struct(
            coalesce("readings", fallback).alias("readings"), "is_word"
        )
        joined = lexicon.join(docs, "left", explode_with_readings, by=ID)
        aggregated = aggregate_by_document(
            joined.withColumn("is_word", ~is_punctuation("form")),
            **{column: collect_in_order(token_struct)},
            n_tokens=count_words(lit(True)),
            n_found=count_words(col("readings").isNotNull() | col("lemma").isNotNull()),
            n_in_context=count_words(col("is_ambiguous")),
        )
        lemmas = zip_with(
            column,
            self._choices(col(column)["readings"]),
            lambda token, index: when(
                token["is_word"], get(token["readings"], index)["lemma"]
            ),
        )
        return aggregated.withColumn(column, concat_ws(" ", lemmas))

    def joins_tokens(self, lexicon: LookupTable) -> bool:
        """Return whether either lookup table is too large for worker memory and needs a join."""
        return not (self.by_form.fits_in_workers and lexicon.fits_in_workers)

    def _lemmatize_within_rows(
        self, docs: DataFrame, column: str, lexicon: LookupTable
    ) -> DataFrame:
        ship_package(docs.sparkSession)
        by_form = self.by_form.shared
        lemmas = lexicon.shared
        transitions = self.pair_scores

        @arrow_udf(TAGGED_TYPE)
        def tag(documents: pa.Array) -> pa.Array:
            return tag_documents(documents, by_form.value, lemmas.value, transitions)

        def to_token_struct(form: Column) -> Column:
            is_word = (~is_punctuation(form)).alias("is_word")
            return struct(form.alias("form"), lowercase(form).alias("lowered"), is_word)

        tokens = transform(tokens_with_punctuation(column), to_token_struct)
        tagged = docs.filter(col(column).isNotNull()).withColumn(column, tag(tokens))
        return tagged.select(
            ID,
            *columns_except(docs, ID, column),
            concat_ws("", col(column)["text"]).alias(column),
            *(col(column)[name].alias(name) for name in COUNT_FIELDS),
        )

    def _choices(self, readings: Column) -> Column:
        ship_package(self.pairs.sparkSession)
        transitions = self.pair_scores

        @arrow_udf("array<int>")
        def choose_readings(documents: pa.Array) -> pa.Array:
            return decode_best_readings(documents, transitions)

        return choose_readings(readings)


def _reading_struct(tag: Column, score: Column, lemma: Column) -> Column:
    fields = tag.alias("tag"), score.cast("long").alias("score"), lemma.alias("lemma")
    return struct(*fields).alias("reading")


def _build_transition_matrix(pairs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Return the POS tags and their transition score matrix, indexed by tag id.

    Ids start at 1 with `UNKNOWN_POS`. Id 0 is reserved for other tags absent from `pairs`.
    """
    tags_df = pairs.select(explode(array("left_pos", "right_pos"))).distinct()
    tags = {row[0] for row in tags_df.take(MAX_PARTS_OF_SPEECH + 1)}
    if len(tags) > MAX_PARTS_OF_SPEECH:
        raise InvalidSettings(
            f"a tagger takes at most {MAX_PARTS_OF_SPEECH} parts of speech"
        )
    tag_ids = {
        tag: n
        for n, tag in enumerate([UNKNOWN_POS, *sorted(tags - {UNKNOWN_POS})], start=1)
    }
    transitions = np.zeros((len(tag_ids) + 1,) * 2, np.int64)
    for left, right, score in (
        pairs.groupBy("left_pos", "right_pos").max("score").collect()
    ):
        transitions[tag_ids[left], tag_ids[right]] = score
    return list(tag_ids), transitions
