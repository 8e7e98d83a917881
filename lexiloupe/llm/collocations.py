"""Mine collocations: phrases that occur far more often than the frequencies of their parts predict.

Only maximum-length windows are counted: each word plus the words that follow it, padded with nulls.
Every occurrence of a shorter phrase is a prefix of exactly one window, so a single ROLLUP over the
window columns gives the counts for all phrase lengths as well as the total word count.

Most windows are unique and would each add several rows to the rollup. A phrase cannot be more
frequent than any n-gram it contains, so each window is also truncated with nulls at the first
n-gram whose hash is infrequent (Park, Chen and Yu, 1995). This pruning does not affect counts that
reach the minimum.
"""

import functools
import operator
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    concat_ws,
    desc,
    explode,
    explode_outer,
    get,
    grouping,
    isnotnull,
    lit,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    translate,
    when,
)

from lexiloupe.columns import require_columns
from lexiloupe.errors import InvalidSettings
from lexiloupe.llm.sieve import BloomFilter
from lexiloupe.llm.tallies import find_frequent_hashes
from lexiloupe.operators.layout import with_row_number
from lexiloupe.operators.lookup import LookupTable
from lexiloupe.sources.scratch import materialize

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1000

# In a large corpus most bigrams are frequent, but most trigrams are still rare enough to prune.
_MAX_HASHED_WORDS = 3
# Phrases never span these punctuation marks or a line break.
_PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"
# Lowercases A-Z, maps tabs to spaces and maps every phrase delimiter to a semicolon.
_NORMALIZATION_TABLE = (
    f"{string.ascii_uppercase}\t{_PHRASE_DELIMITERS}",
    f"{string.ascii_lowercase} {';' * len(_PHRASE_DELIMITERS)}",
)


@dataclass(frozen=True)
class Phrases:
    """Thresholds for selecting candidate phrases.

    Candidates have 2 to `max_words` words and occur at least `min_count` times in a language.
    A candidate is dropped if it is nested in a longer one with at least `nested_percent` percent of
    its count. At 100, this only drops fragments that never occur outside the longer phrase.
    """

    max_words: int = 5
    min_count: int = 100
    nested_percent: int = 100

    def __post_init__(self):
        if self.max_words < 2 or min(self.min_count, self.nested_percent) < 1:
            raise InvalidSettings(
                f"phrases need two words, and a positive count and share: {self}"
            )


def mine_collocations(documents: DataFrame, config: Phrases = Phrases()) -> DataFrame:
    """Return the candidate phrases in `documents` (lang, text) with a 1-based `rank` per language.

    The `score` is floor(1000 * `count` * `n_words` / (`left_count` * `right_count`)) for the
    lowest-scoring two-way split of the phrase, with ties going to the earliest split. Phrases are
    ranked by score descending, then count descending, then `phrase`.

    See `count_phrases` for the tokenization rules. The result is empty if there are no candidates,
    e.g. for empty input. No other column of `documents` is read or returned.
    """
    counts = materialize(count_phrases(documents, config))
    candidates = _drop_nested_phrases(
        counts.filter(col("length") >= 2), config.nested_percent
    )
    scored_df = materialize(_score_weakest_splits(candidates, counts))
    ranked_df = with_row_number(
        scored_df, ["lang", desc("score"), desc("count"), "phrase"], "rank"
    )
    min_rank_lookup = LookupTable.measure(
        ranked_df.groupBy("lang").agg(F.min("rank").alias("first")), "lang"
    )
    return (
        min_rank_lookup.join(ranked_df)
        .withColumn("rank", col("rank") - col("first") + 1)
        .drop("first")
    )


def count_phrases(documents: DataFrame, config: Phrases = Phrases()) -> DataFrame:
    """Return the `length` and exact `count` of words and phrases that reach `min_count` per `lang`.

    The empty `phrase` holds the language's total word count. A-Z are lowercased, words are split on
    spaces and tabs, and a phrase never spans a line break or one of `.,;:!?`. Overlapping
    occurrences and duplicate rows are all counted. Null text is treated as empty, and a null
    language as `und`.
    """
    require_columns(documents, "lang", "text")
    word_cols = [f"word_{i}" for i in range(config.max_words)]
    windows = _prune_infrequent_windows(
        _build_word_windows(documents, word_cols), word_cols, config.min_count
    )
    window_counts = windows.groupBy("lang", *word_cols).count()
    length = sum(1 - grouping(word_col).cast("int") for word_col in word_cols)
    prefix_counts = window_counts.rollup("lang", *word_cols).agg(
        F.sum("count").alias("count"), length.alias("length")
    )
    is_unpadded = size(array_compact(array(*word_cols))) == col("length")
    is_frequent_phrase = (
        col("lang").isNotNull() & (col("count") >= config.min_count) & is_unpadded
    )
    phrase = concat_ws(" ", *word_cols).alias("phrase")
    return prefix_counts.filter(is_frequent_phrase).select(
        "lang", phrase, "length", "count"
    )


def _build_word_windows(documents: DataFrame, word_cols: list[str]) -> DataFrame:
    """Return one row per word with the next words in its segment, without a sort or shuffle."""
    segments_df = documents.select(
        coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)).alias("lang"),
        explode_outer(split(translate("text", *_NORMALIZATION_TABLE), ";")).alias(
            "piece"
        ),
    )
    tokenized_df = segments_df.select(
        "lang", array_remove(split("piece", " "), "").alias("words")
    )
    exploded_df = tokenized_df.select(
        "lang", "words", posexplode_outer("words").alias("at", word_cols[0])
    )
    next_words = (
        get("words", col("at") + n).alias(word_cols[n])
        for n in range(1, len(word_cols))
    )
    return exploded_df.filter(col("at").isNotNull()).select(
        "lang", word_cols[0], *next_words
    )


def _prune_infrequent_windows(
    windows: DataFrame, word_cols: list[str], min_count: int
) -> DataFrame:
    """Truncate each window at its first infrequent n-gram. Hash collisions only reduce pruning."""

    def hash_ngram(cols: list[str]) -> Column:
        is_complete = functools.reduce(operator.and_, map(isnotnull, cols))
        return when(is_complete, F.hash("lang", *cols))

    ngrams = [
        word_cols[:end][-_MAX_HASHED_WORDS:] for end in range(1, len(word_cols) + 1)
    ]
    hashes = windows.select(
        *(hash_ngram(ngram).alias(ngram[-1]) for ngram in ngrams[:_MAX_HASHED_WORDS])
    )
    bloom_filter = BloomFilter(
        materialize(find_frequent_hashes(hashes, min_count)), "hash"
    )
    for word_col, ngram in zip(word_cols, ngrams):
        flagged_df = bloom_filter.mark(
            windows.withColumn("hash", hash_ngram(ngram)), "passes"
        )
        may_be_frequent = col("passes") & col("hash").isNotNull()
        windows = flagged_df.withColumn(word_col, when(may_be_frequent, col(word_col)))
    return windows.select("lang", *word_cols)


def _drop_nested_phrases(candidates: DataFrame, nested_percent: int) -> DataFrame:
    """Drop candidates nested in a longer phrase with at least `nested_percent`% of their count.

    Only phrases one word longer need checking, since further extension cannot increase the count.
    """
    subphrases = array(
        _subphrase(lit(1), col("length") - 1), _subphrase(lit(2), col("length"))
    )
    subphrases_df = candidates.filter(col("length") > 2).withColumn(
        "phrase", explode(subphrases)
    )
    max_parent_counts = subphrases_df.groupBy("lang", "phrase").agg(
        F.max("count").alias("around")
    )
    is_nested = (100 * col("around") >= nested_percent * col("count")).eqNullSafe(True)
    joined_df = candidates.join(
        max_parent_counts.hint("merge"), ["lang", "phrase"], "left"
    )
    return joined_df.filter(~is_nested).drop("around")


def _score_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Score every split of each candidate and keep the lowest, with its left and right counts."""
    count_lookup = LookupTable.measure(
        counts.select("lang", col("phrase").alias("part"), col("count").alias("found")),
        "lang",
        "part",
    )
    split_pos = col("cut")
    splits_df = candidates.withColumn(
        "cut", explode(sequence(lit(1), col("length") - 1))
    )
    sides = {
        "left_count": _subphrase(lit(1), split_pos),
        "right_count": _subphrase(split_pos + 1, col("length")),
    }
    for count_col, subphrase in sides.items():
        splits_df = count_lookup.join(
            splits_df.withColumn("part", subphrase)
        ).withColumnRenamed("found", count_col)
    word_totals = counts.filter(col("length") == 0).select(
        "lang", col("count").alias("n_words")
    )
    score = collocation_score(*map(col, ("count", "n_words", *sides))).alias("score")
    weakest_split = F.min(struct(score, "cut", *sides)).alias("weakest")
    group_cols = ["lang", "phrase", "count", "n_words"]
    by_phrase = (
        LookupTable.measure(word_totals, "lang").join(splits_df).groupBy(*group_cols)
    )
    return by_phrase.agg(weakest_split).select(*group_cols, "weakest.*")


def collocation_score(
    count: Column, n_words: Column, left: Column, right: Column
) -> Column:
    """Compute the score of one split, using decimals to stay exact when products exceed 64 bits."""
    count, n_words, left, right = (
        n.cast("decimal(18,0)") for n in (count, n_words, left, right)
    )
    return call_function("div", count * n_words * SCORE_SCALE, left * right)


def _subphrase(start: Column, n_words: Column) -> Column:
    """Return up to `n_words` words of the `phrase` column, from the 1-based position `start`."""
    return array_join(F.slice(split("phrase", " "), start, n_words), " ")
