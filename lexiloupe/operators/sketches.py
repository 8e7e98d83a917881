"""Single-pass, bounded-memory sketches for sizing a job before computing exact counts."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    size,
    struct,
    when,
    xxhash64,
)

from lexiloupe.columns import CLEANED, TEXT
from lexiloupe.functions.text import (
    content_tokens,
    lowercase,
    ngrams,
    split_on_whitespace,
    words,
)
from lexiloupe.operators.pruning import cleaning_variants
from lexiloupe.operators.terms import word_windows
from lexiloupe.settings import NGRAM_LIMITS, CLEANING_FLAGS
from lexiloupe.sources.scratch import materialize
from lexiloupe.sources.word_lists import WordLists

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
_HLL_BITS = 14
# A quantile's rank error is at most the document count divided by this value.
_QUANTILE_ACCURACY = 10_000


def estimate_vocabularies(docs: DataFrame, word_lists: WordLists) -> DataFrame:
    """Compute exact `n_occurrences` and approximate `n_terms` per cleaning variant and `ngram`."""
    windows, word_cols = word_windows(
        cleaning_variants(docs, word_lists), max(NGRAM_LIMITS)
    )
    # The sketch only needs each term's hash, so the n-gram strings are never built.
    hashes = {
        f"hash_{n}": when(col(word_cols[n - 1]).isNotNull(), xxhash64(*word_cols[:n]))
        for n in NGRAM_LIMITS
    }
    distinct_counts = (
        hll_sketch_estimate(hll_sketch_agg(name, _HLL_BITS)) for name in hashes
    )
    counts_by_length = (
        windows.withColumns(hashes)
        .groupBy(*CLEANING_FLAGS)
        .agg(
            array(*map(count, hashes)).alias("all"),
            array(*distinct_counts).alias("distinct"),
        )
    )

    def sum_counts(ngram: int) -> Column:
        # N-grams of different lengths are disjoint, so their counts can be summed.
        return struct(
            lit(ngram).alias("ngram"),
            sum(get("all", index) for index in range(ngram)).alias("n_occurrences"),
            sum(get("distinct", index) for index in range(ngram)).alias("n_terms"),
        )

    return counts_by_length.select(
        *CLEANING_FLAGS, inline(array(*map(sum_counts, NGRAM_LIMITS)))
    )


def estimate_length_quantiles(
    docs: DataFrame, stop_words: Sequence[str], permilles: Sequence[int]
) -> DataFrame:
    """Estimate token count quantiles `before` and `after` lowercasing and stop-word removal."""
    fractions = [permille / 1000 for permille in permilles]
    lengths = docs.select(
        size(split_on_whitespace(TEXT)).alias("before"),
        size(content_tokens(lowercase(TEXT), stop_words)).alias("after"),
    )
    summary = lengths.agg(
        count("*").alias("n_docs"),
        *(
            percentile_approx(c, fractions, _QUANTILE_ACCURACY).alias(c)
            for c in lengths.columns
        ),
    )

    def build_row(stage: str, index: int) -> Column:
        return struct(
            lit(stage).alias("stage"),
            lit(permilles[index]).alias("permille"),
            get(stage, index).alias("length"),
            "n_docs",
        )

    rows = (
        build_row(stage, index)
        for stage in lengths.columns
        for index in range(len(permilles))
    )
    return summary.select(inline(array(*rows)))


def frequent_terms(cleaned_df: DataFrame, ngram: int, share: float) -> DataFrame:
    """Find terms that make up at least `share` of the `n_total` n-grams of the same length `n`.

    Each task keeps one Misra-Gries summary per n-gram length, and only the summaries are shuffled.
    An `estimate` never overcounts, and undercounts by at most a quarter of the threshold. There
    are therefore no false negatives, and no term below 75% of the threshold is reported.
    """
    max_counters = int(np.ceil(4 / share))

    def update_summary(summary: pa.Table, terms: pa.Array) -> pa.Table:
        batch_counts = pa.table(pc.value_counts(terms).flatten(), schema=summary.schema)
        grouped = pa.concat_tables([summary, batch_counts]).group_by(
            "term", use_threads=False
        )
        summed = grouped.aggregate([("count", "sum")])
        counts = summed["count_sum"].to_numpy()
        if len(counts) > max_counters:
            counts = counts - np.partition(counts, -max_counters - 1)[-max_counters - 1]
        return pa.table([summed["term"], counts], schema=summary.schema).filter(
            counts > 0
        )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"term": "string", "count": "int64"})
        summaries = [schema.empty_table()] * ngram
        totals = [0] * ngram
        for batch in batches:
            for index, term_lists in enumerate(batch.columns):
                summaries[index] = update_summary(
                    summaries[index], term_lists.flatten()
                )
                totals[index] += len(term_lists.flatten())
        for n, (summary, n_total) in enumerate(zip(summaries, totals), 1):
            # A sentinel row with a null term holds the exact occurrence count.
            rows = pa.concat_tables(
                [summary, pa.table([[None], [n_total]], schema=schema)]
            )
            yield from rows.append_column(
                "n", pa.array([n] * len(rows), pa.int32())
            ).to_batches()

    tokenized = cleaned_df.select(words(CLEANED).alias("words"))
    terms = tokenized.select(
        *(ngrams(tokenized.words, n).alias(f"terms_{n}") for n in range(1, ngram + 1))
    )
    partial_counts = terms.mapInArrow(
        summarize_partition, "term string, count bigint, n int"
    )
    merged = materialize(
        partial_counts.groupBy("term", "n").agg(F.sum("count").alias("estimate"))
    )
    is_total = col("term").isNull()
    # One row per n-gram length, so this is small enough to broadcast.
    totals = merged.filter(is_total).select("n", col("estimate").alias("n_total"))
    with_totals = merged.filter(~is_total).join(broadcast(totals), "n")
    frequent = with_totals.filter(col("estimate") >= 0.75 * share * col("n_total"))
    return frequent.select("term", "n", "estimate", "n_total")
