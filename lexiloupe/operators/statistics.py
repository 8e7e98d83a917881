"""Summary statistics for texts and sparse matrices. Matrix means include implicit zeros."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from lexiloupe.columns import ID, LABEL, NEGATIVE, POSITIVE, TEXT
from lexiloupe.functions.text import (
    content_tokens,
    lowercase,
    split_on_whitespace,
    words,
)
from lexiloupe.functions.weights import safe_divide, raw_tfidf, total, vector_norm
from lexiloupe.operators.layout import repartition_by_size, get_top_k
from lexiloupe.operators.lookup import LookupTable
from lexiloupe.operators.terms import is_within_df_bounds, term_totals, with_terms
from lexiloupe.operators.vectorizer import FittedCorpus, normalized
from lexiloupe.settings import Settings
from lexiloupe.sources.scratch import materialize

UNIT_LENGTH_TOLERANCE = 1.001e-5


def _order_by_score(score_col: str) -> list[Column | str]:
    """Order by descending score, then term. Round to 9 decimals so summation order breaks no ties."""
    return [F.round(score_col, 9).desc(), "term"]


def list_tokens(docs: DataFrame) -> DataFrame:
    """List each `token` and its `position` per tokenizer `kind`: `piece` (whitespace) or `word`."""
    tokens_by_kind = create_map(
        lit("piece"), split_on_whitespace(TEXT), lit("word"), words(TEXT)
    )
    tokenized = docs.select(ID, explode(tokens_by_kind).alias("kind", "tokens"))
    return tokenized.select(ID, "kind", posexplode("tokens").alias("position", "token"))


def mean_lengths(docs: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Compute mean token counts before and after stop-word removal, with and without lowercasing."""

    def summarize(lowercased: bool) -> Column:
        text = lowercase(TEXT) if lowercased else TEXT
        return struct(
            lit(lowercased).alias("lowercase"),
            count("*").alias("n_docs"),
            avg(size(split_on_whitespace(TEXT))).alias("mean_before"),
            avg(size(content_tokens(text, stop_words))).alias("mean_after"),
        )

    return docs.agg(inline(array(summarize(True), summarize(False))))


def profile_matrices(corpus: FittedCorpus) -> DataFrame:
    """Report the shape, density and value range of the TF-IDF matrix for each n-gram limit."""
    n_docs = corpus.vectorizer.n_docs

    def build_profile(ngram: int, n_features: int) -> Column:
        weight_col = f"weight_{ngram}"
        matrix_size = lit(float(n_docs * n_features) or None).cast("double")
        n_cells = count(weight_col)
        return struct(
            lit(ngram).alias("ngram"),
            lit(n_docs).cast("long").alias("n_docs"),
            lit(n_features).cast("long").alias("n_features"),
            n_cells.alias("n_cells"),
            (n_cells / matrix_size).alias("density"),
            when(n_cells < matrix_size, 0.0)
            .otherwise(F.min(weight_col))
            .alias("min_weight"),
            (F.sum(weight_col) / matrix_size).alias("mean_weight"),
            F.max(weight_col).alias("max_weight"),
        )

    profiles = [
        build_profile(*item) for item in corpus.vectorizer.nested_sizes().items()
    ]
    return corpus.vectorizer.nested_weights(corpus.cleaned).agg(
        inline(array(*profiles))
    )


def audit_norms(corpus: FittedCorpus, norms: Sequence[str] = ("l2", "l1")) -> DataFrame:
    """Normalize the matrix with each norm and summarize the row norms, including all-zero rows."""
    n_docs = lit(corpus.vectorizer.n_docs).cast("long")
    scaled = corpus.counts().select(
        ID, *(normalized(raw_tfidf(), n).alias(n) for n in norms)
    )
    row_norms = scaled.groupBy(ID).agg(
        *(vector_norm(col(n), n).alias(n) for n in norms)
    )

    def summarize_norm(norm: str) -> Column:
        n_zero = n_docs - count(norm)
        zero_row_norm = when(n_zero > 0, 0.0)
        n_unit = count_if(F.abs(col(norm) - 1) <= UNIT_LENGTH_TOLERANCE)
        return struct(
            lit(norm).alias("norm"),
            n_docs.alias("n_docs"),
            n_zero.alias("n_zero"),
            least(zero_row_norm, F.min(norm)).alias("min_norm"),
            greatest(zero_row_norm, F.max(norm)).alias("max_norm"),
            try_divide(total(norm), n_docs).alias("mean_norm"),
            (n_unit == n_docs).alias("all_unit"),
        )

    return row_norms.agg(inline(array(*map(summarize_norm, norms))))


def describe_terms(corpus: FittedCorpus) -> DataFrame:
    """Compute each vocabulary term's `df`, `total` count and `mean_tfidf` over all documents."""
    return (
        corpus.vectorizer.scaled_cells(corpus.cleaned, "term")
        .groupBy("term")
        .agg(
            count("*").alias("df"),
            F.sum("tf").alias("total"),
            (F.sum("weight") / corpus.vectorizer.n_docs).alias("mean_tfidf"),
        )
    )


def top_terms_by_weight(corpus: FittedCorpus, k: int = 10) -> DataFrame:
    """Return the top `k` vocabulary terms by mean TF-IDF weight."""
    ranked = get_top_k(describe_terms(corpus), _order_by_score("mean_tfidf"), k)
    return ranked.select("rank", "term", "mean_tfidf")


def top_terms_by_count(
    cleaned_df: DataFrame, settings: Settings, k: int = 10
) -> DataFrame:
    """Return the `k` most frequent terms after pruning. One aggregation serves both steps."""
    totals = term_totals(with_terms(cleaned_df, settings)).withColumnRenamed(
        "n_occurrences", "total"
    )
    vocabulary = totals.filter(
        is_within_df_bounds(col("n_docs"), cleaned_df.count(), settings)
    )
    return get_top_k(vocabulary, [desc("total"), "term"], k).select(
        "rank", "term", "total"
    )


def top_discriminative_terms(corpus: FittedCorpus, k: int = 20) -> DataFrame:
    """Return the `k` terms per sentiment whose mean weight most exceeds the other sentiment's."""
    label_counts = corpus.label_sizes

    def mean_weight(label: str) -> Column:
        return safe_divide(
            F.sum(when(col(LABEL) == label, col("weight"))), lit(label_counts[label])
        )

    def build_contrast(label: str, other_label: str) -> Column:
        return struct(
            lit(label).alias(LABEL),
            mean_weight(label).alias("mean_tfidf"),
            (mean_weight(label) - mean_weight(other_label)).alias("contrast"),
        )

    contrast_structs = array(
        build_contrast(POSITIVE, NEGATIVE), build_contrast(NEGATIVE, POSITIVE)
    )
    contrasts = corpus.weights().groupBy("term").agg(inline(contrast_structs))
    ranked = get_top_k(contrasts, _order_by_score("contrast"), k, by=[LABEL])
    return ranked.select(LABEL, "rank", "term", "mean_tfidf", "contrast")


def top_terms_per_group(corpus: FittedCorpus, group_col: str, k: int = 5) -> DataFrame:
    """Return the top `k` terms by mean weight for each non-null value of `group_col`."""
    docs = corpus.cleaned.filter(col(group_col).isNotNull())
    group_sizes = materialize(docs.groupBy(group_col).agg(count("*").alias("n_docs")))
    # Most (group, term) pairs are rare, so the aggregation barely reduces the row count.
    n_cells = corpus.vectorizer.terms.expected_matches(docs)
    weights = repartition_by_size(
        corpus.vectorizer.weights(docs), group_col, "term", n_cells=n_cells
    )
    sums = weights.groupBy(group_col, "term").agg(F.sum("weight").alias("weight"))
    with_sizes = LookupTable.measure(group_sizes, group_col).join(sums)
    means = with_sizes.withColumn("mean_tfidf", col("weight") / col("n_docs"))
    ranked = get_top_k(means, _order_by_score("mean_tfidf"), k, by=[group_col])
    return ranked.select(group_col, "rank", "term", "mean_tfidf", "n_docs")
