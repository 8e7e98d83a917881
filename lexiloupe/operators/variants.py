"""TF-IDF variants: feature hashing without a vocabulary, and a separate vocabulary per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, transform, xxhash64

from lexiloupe.columns import ID
from lexiloupe.functions.weights import raw_tfidf, smooth_idf
from lexiloupe.operators.layout import with_row_number
from lexiloupe.operators.lookup import LookupTable
from lexiloupe.operators.terms import (
    TERMS,
    count_terms,
    document_frequencies,
    is_within_df_bounds,
    with_terms,
)
from lexiloupe.operators.vectorizer import normalized
from lexiloupe.settings import Settings
from lexiloupe.sources.scratch import materialize


def hashed_weights(
    cleaned_df: DataFrame, settings: Settings, n_buckets: int = 1 << 20
) -> DataFrame:
    """Compute unpruned TF-IDF over a fixed number of hash buckets, regardless of corpus size."""

    def with_buckets(docs: DataFrame) -> DataFrame:
        buckets = transform(
            TERMS, lambda term: pmod(xxhash64(term), n_buckets).cast("int")
        )
        return with_terms(docs, settings).withColumn(TERMS, buckets)

    idf = smooth_idf(col("df"), cleaned_df.count()).alias("idf")
    idf_df = materialize(
        document_frequencies(with_buckets(cleaned_df)).select("term", "df", idf)
    )
    cells_df = LookupTable.measure(idf_df, "term", uses="df").join(
        cleaned_df, expand=lambda docs: count_terms(with_buckets(docs)), by=ID
    )
    weight = normalized(raw_tfidf(), settings.norm).alias("weight")
    return cells_df.select(ID, col("term").alias("bucket"), "tf", weight)


def weights_by_group(
    cleaned_df: DataFrame, group_col: str, settings: Settings
) -> DataFrame:
    """Compute TF-IDF with a separate vocabulary, term ids and idf for each value of `group_col`.

    `group_col` must not contain nulls. All groups are fitted by the same aggregations, keyed by
    group and term, so a large group is spread across partitions like any other corpus.
    """
    doc_counts_df = materialize(
        cleaned_df.groupBy(group_col).agg(count("*").alias("n_docs"))
    )
    group_sizes = LookupTable.measure(doc_counts_df, group_col)
    frequencies = document_frequencies(
        with_terms(group_sizes.join(cleaned_df), settings), [group_col, "n_docs"]
    )
    pruned_df = frequencies.filter(
        is_within_df_bounds(col("df"), col("n_docs"), settings)
    )
    numbered_df = with_row_number(pruned_df, [group_col, "term"], "position")
    offsets = LookupTable.measure(
        numbered_df.groupBy(group_col).agg(F.min("position").alias("start")), group_col
    )
    vocabulary = offsets.join(numbered_df).select(
        group_col,
        "term",
        (col("position") - col("start")).alias("term_id"),
        "df",
        smooth_idf(col("df"), col("n_docs")).alias("idf"),
    )
    cells_df = LookupTable.measure(vocabulary, group_col, "term", uses="df").join(
        cleaned_df, expand=lambda docs: count_terms(with_terms(docs, settings)), by=ID
    )
    weight = normalized(raw_tfidf(), settings.norm).alias("weight")
    return cells_df.select(ID, group_col, "term", "term_id", weight)
