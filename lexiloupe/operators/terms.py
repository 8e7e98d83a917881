"""N-gram extraction, term frequencies and document frequencies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    concat,
    concat_ws,
    count,
    explode,
    get,
    inline,
    inline_outer,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from lexiloupe.columns import CLEANED, columns_except
from lexiloupe.functions.text import ngrams, words
from lexiloupe.settings import Settings

TERMS = "terms"


def with_terms(cleaned_df: DataFrame, settings: Settings) -> DataFrame:
    """Replace the cleaned text with a `terms` array of its n-grams, including duplicates."""
    tokenized = cleaned_df.withColumn(TERMS, words(CLEANED)).drop(CLEANED)
    ngram_range = range(settings.min_ngram, settings.ngram + 1)
    return tokenized.withColumn(
        TERMS, concat(*(ngrams(col(TERMS), n) for n in ngram_range))
    )


def word_windows(cleaned_df: DataFrame, ngram: int) -> tuple[DataFrame, list[str]]:
    """Return a sliding window of `ngram` word columns, one row per word, and the column names.

    Positions past the end of the text are null.
    """
    word_cols = [f"_word_{index}" for index in range(ngram)]
    shifted = (F.slice(TERMS, index + 1, size(TERMS)) for index in range(ngram))
    windows = cleaned_df.withColumn(TERMS, words(CLEANED)).select(
        *columns_except(cleaned_df, CLEANED),
        inline(arrays_zip(*shifted)).alias(*word_cols),
    )
    return windows, word_cols


def occurrences(cleaned_df: DataFrame, ngram: int) -> DataFrame:
    """Return one row per occurrence of each `term` of 1 to `ngram` words."""
    windows, word_cols = word_windows(cleaned_df, ngram)
    ngram_exprs = (
        when(col(last_col).isNotNull(), concat_ws(" ", *word_cols[: index + 1]))
        for index, last_col in enumerate(word_cols)
    )
    terms = windows.withColumn("term", explode(array(*ngram_exprs))).drop(*word_cols)
    return terms.filter(col("term").isNotNull())


def count_terms(docs: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per document and distinct `term` in `terms`, with its term frequency `tf`.

    Terms are sorted and run-length encoded within each row, which avoids both a shuffle and a hash
    table of all (document, term) pairs. Other columns are repeated on every output row, so keep
    them narrow. With `keep_empty`, a document with no terms yields one row with a null term.
    """
    terms, boundaries = col(TERMS), col("_edges")

    def is_run_boundary(index: Column) -> Column:
        return ~get(terms, index - 1).eqNullSafe(get(terms, index))

    def encode_run(end: Column, index: Column) -> Column:
        run_length = (end - get(boundaries, index)).cast("long")
        return struct(get(terms, end - 1).alias("term"), run_length.alias("tf"))

    sorted_df = docs.withColumn(TERMS, sort_array(terms))
    boundaries_df = sorted_df.withColumn(
        "_edges", F.filter(sequence(lit(0), size(terms)), is_run_boundary)
    )
    runs = transform(F.slice(boundaries, 2, size(boundaries)), encode_run)
    other_cols = columns_except(docs, TERMS)
    # A non-outer generator would make Spark infer a size filter and evaluate all of this twice.
    counts = boundaries_df.select(*other_cols, runs.alias("_runs")).select(
        *other_cols, inline_outer("_runs")
    )
    return counts if keep_empty else counts.filter(col("term").isNotNull())


def distinct_terms(docs: DataFrame) -> DataFrame:
    """Return one row per document and distinct `term`."""
    term = explode(array_distinct(TERMS)).alias("term")
    return docs.select(*columns_except(docs, TERMS), term)


def document_frequencies(docs: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the document frequency `df` of each `term`, overall or per group."""
    return distinct_terms(docs).groupBy(*group_cols, "term").agg(count("*").alias("df"))


def term_totals(docs: DataFrame) -> DataFrame:
    """Compute the total count `n_occurrences` and document frequency `n_docs` of each `term`."""
    by_term = count_terms(docs).groupBy("term")
    return by_term.agg(F.sum("tf").alias("n_occurrences"), count("*").alias("n_docs"))


def is_within_df_bounds(
    doc_freq: Column, n_docs: Column | int, settings: Settings
) -> Column:
    """Check that `doc_freq` is within the configured bounds for a corpus of `n_docs` documents."""
    return doc_freq.between(*settings.frequency_bounds(n_docs))


def pruning_status(doc_freq: Column, n_docs: int, settings: Settings) -> Column:
    """Classify a term as `rare`, `common` or `kept` using the document frequency bounds."""
    min_df, max_df = settings.frequency_bounds(n_docs)
    return (
        when(doc_freq < min_df, "rare")
        .when(doc_freq > max_df, "common")
        .otherwise("kept")
    )
