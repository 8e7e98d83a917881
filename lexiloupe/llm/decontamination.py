"""Benchmark decontamination using a set similarity join with prefix filtering.

Each window of a benchmark item is a set of tokens: its word shingles with their offsets. A document
span that contains `needed` of a window's n tokens must contain at least one token from any subset
of size n - needed + 1 (Chaudhuri, Ganti and Kaushik, 2006). Only that prefix, made up of the tokens
rarest in the corpus, is joined. Length and position filters prune further candidates, and the rest
are verified word by word, so hash collisions cannot affect the result.

The corpus is tokenized once, and only documents with a candidate match are tokenized again. Windows
are deduplicated before the join, however many items share them. Windows that belong to the same set
of items, such as those from a shared prompt, form an equivalence class, and item ids are looked up
once per document and class.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lexiloupe.columns import require_columns
from lexiloupe.errors import InvalidSettings
from lexiloupe.llm.rows import document_key, drop_rows_by_key, with_nullable_key
from lexiloupe.llm.sieve import BloomFilter
from lexiloupe.llm.text import let, words
from lexiloupe.operators.lookup import LookupTable
from lexiloupe.sources.scratch import materialize, materialize_summary


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching benchmark text in a document.

    A window is `window_words` consecutive words of an item, or the entire item if it is shorter. It
    matches a document span of equal length if at least a `containment` fraction of its
    `shingle_words`-word shingles appear at the same offsets. A containment of 1 requires an exact
    word-for-word match.
    """

    window_words: int = 10
    shingle_words: int = 5
    containment: float = 1.0

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise InvalidSettings(
                f"sizes must be positive and containment in (0, 1]: {self}"
            )


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Report which words in each row of `documents` overlap with `benchmark` (item_id, text).

    Returns `doc_id`, `n_words`, `n_hit` (number of words covered by any match), `spans` (maximal
    runs of those words as 0-based positions, end exclusive) and `item_ids` (distinct, sorted as
    strings).

    Texts that are null or contain no words never match, on either side. An item with a null id
    still produces hits but is omitted from `item_ids`. Duplicate documents each get a row, while
    duplicate items count once. No other column is read or returned. An empty corpus returns no
    rows, and an empty benchmark produces no hits.
    """
    prefix_join = _PrefixJoin(documents, benchmark, config)
    hit_positions = coalesce("hit", array().cast("array<int>"))
    return (
        prefix_join.lengths()
        .join(prefix_join.hits().hint("merge"), "key", "left")
        .select(
            "key.doc_id",
            col("n_words").cast("long"),
            size(hit_positions).cast("long").alias("n_hit"),
            let(hit_positions, _runs).alias("spans"),
            coalesce("item_ids", array().cast("array<string>")).alias("item_ids"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows of `documents` that match any `benchmark` window. Other rows are unchanged."""
    occurrences = _PrefixJoin(documents, benchmark, config).occurrences()
    return drop_rows_by_key(
        documents, document_key(), occurrences.select("key").distinct()
    )


class _PrefixJoin:
    """Stages of the prefix-filtered join, which share one materialized postings table."""

    def __init__(
        self, documents: DataFrame, benchmark: DataFrame, config: OverlapConfig
    ):
        require_columns(documents, "doc_id", "text")
        require_columns(benchmark, "item_id", "text")
        self._overlap = config
        self._texts = with_nullable_key(documents.select(document_key(), "text"))
        # Expressions over the `window` column: shingle width, token count and required matches.
        self._width = least(size("window"), lit(config.shingle_words))
        self._n_tokens = size("window") - self._width + 1
        self._needed = ceil(F.round(self._n_tokens * config.containment, 9))
        self._item_windows = self._cut_into_windows(benchmark)
        self._tokens = materialize(self._window_tokens())
        self._postings = materialize(self._corpus_postings())

    def _cut_into_windows(self, benchmark: DataFrame) -> DataFrame:
        """Return one row per `item_id` (cast to string) and sliding `window` of its text."""
        window_size = self._overlap.window_words

        def build_sliding_windows(item_words: Column) -> Column:
            starts = sequence(
                lit(1), greatest(size(item_words) - window_size + 1, lit(1))
            )
            return transform(
                starts, lambda start: F.slice(item_words, start, window_size)
            )

        window = explode(let(words("text"), build_sliding_windows)).alias("window")
        return benchmark.select(col("item_id").cast("string"), window).filter(
            size("window") > 0
        )

    def _window_tokens(self) -> DataFrame:
        """Return one row per shingle of each distinct window."""
        return (
            self._item_windows.select("window")
            .distinct()
            .withColumn("offset", explode(sequence(lit(0), self._n_tokens - 1)))
            .withColumn("shingle", self._shingle("window", "offset", self._width))
        )

    def _shingle(self, words_col: str, start_col: str, width: Column) -> Column:
        offsets = range(self._overlap.shingle_words)
        shingle_words = (
            when(width > offset, get(words_col, col(start_col) + offset))
            for offset in offsets
        )
        return xxhash64(width, *shingle_words)

    def _corpus_postings(self) -> DataFrame:
        """Return possible benchmark shingle positions, plus a sentinel row at -1 per document."""
        # Collects at most `shingle_words` values, and only one unless some items are shorter.
        widths = [
            row[0] for row in self._tokens.select(self._width).distinct().collect()
        ] or [1]
        shingles = array(*(self._shingle("words", "position", lit(n)) for n in widths))
        shingles_df = (
            self._texts.select("key", words("text").alias("words"))
            .withColumn("position", explode_outer(sequence(lit(-1), size("words") - 1)))
            .withColumn("shingle", explode_outer(when(col("position") >= 0, shingles)))
            .select("key", size("words").alias("n_words"), "position", "shingle")
        )
        flagged_df = BloomFilter(self._tokens, "shingle").mark(shingles_df, "wanted")
        return flagged_df.filter(col("wanted") | (col("position") < 0)).drop("wanted")

    def lengths(self) -> DataFrame:
        """Return the `key` and `n_words` of every input row."""
        return self._postings.filter(col("position") < 0).select("key", "n_words")

    def _candidates(self) -> DataFrame:
        """Return candidates where a prefix token matches and the window fits in the document."""
        postings = self._postings.filter(col("position") >= 0)
        frequencies = postings.groupBy("shingle").count()
        by_frequency = Window.partitionBy("window").orderBy(
            asc_nulls_first("count"), "offset"
        )
        prefixes = (
            self._tokens.join(frequencies, "shingle", "left")
            .withColumn("rank", row_number().over(by_frequency))
            .filter(col("rank") <= self._n_tokens - self._needed + 1)
            .filter(col("count").isNotNull())
            .select("shingle", "offset", "window")
        )
        start = col("position") - col("offset")
        return (
            LookupTable.measure(materialize_summary(prefixes), "shingle")
            .join(postings)
            .filter(start.between(0, col("n_words") - size("window")))
            .select("key", start.alias("start"), "window")
            .distinct()
        )

    def occurrences(self) -> DataFrame:
        """Return the candidates that pass verification against the document's words."""
        candidates = materialize(self._candidates())
        # Duplicate rows are dropped map-side, and texts are shuffled before they are tokenized.
        candidate_docs = (
            BloomFilter(candidates, "key").keep(self._texts).dropDuplicates(["key"])
        )
        doc_span = F.slice("words", col("start") + 1, size("window"))
        return (
            candidate_docs.select("key", words("text").alias("words"))
            .join(candidates.hint("merge"), "key")
            .filter(self._contains_window(doc_span))
            .select("key", "start", "window")
        )

    def _contains_window(self, doc_span: Column) -> Column:
        if self._overlap.containment == 1:
            return doc_span == col("window")
        # Unrolled because a higher-order function would fall out of codegen and copy `words`.
        max_tokens = max(
            1, self._overlap.window_words - self._overlap.shingle_words + 1
        )
        shingle_matches = array(
            *(
                (self._n_tokens >= start)
                & (
                    F.slice(doc_span, start, self._width)
                    == F.slice("window", start, self._width)
                )
                for start in range(1, max_tokens + 1)
            )
        )
        return size(array_remove(shingle_matches, False)) >= self._needed

    def hits(self) -> DataFrame:
        """Return the sorted `hit` positions and `item_ids` for each contaminated document."""
        agg_exprs = (
            _collect_sorted_union(col(name)).alias(name) for name in ("hit", "item_ids")
        )
        return self.hits_by_class().groupBy("key").agg(*agg_exprs)

    def hits_by_class(self) -> DataFrame:
        """Return the `hit` positions and `item_ids` for each document and matched window class."""
        item_ids = sort_array(collect_set("item_id")).alias("item_ids")
        items_by_window = self._item_windows.groupBy("window").agg(item_ids)
        window_classes = materialize(
            items_by_window.withColumn("class", sha2(to_json("item_ids"), 256))
        )
        class_lookup = LookupTable.measure(window_classes.drop("item_ids"), "window")
        item_ids_lookup = LookupTable.measure(
            materialize(window_classes.drop("window").distinct()), "class"
        )
        hit_positions = sequence("start", col("start") + size("window") - 1)
        by_class = class_lookup.join(self.occurrences()).groupBy("key", "class")
        return item_ids_lookup.join(
            by_class.agg(_collect_sorted_union(hit_positions).alias("hit"))
        )


def _collect_sorted_union(array_col: Column) -> Column:
    """Aggregate an array column into one sorted array of its distinct elements."""
    return sort_array(array_distinct(flatten(collect_set(array_col))))


def _runs(positions: Column) -> Column:
    """Merge sorted, distinct positions into maximal contiguous [start, end) spans."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions, lambda pos, i: ~get(positions, i + step).eqNullSafe(pos + step)
        )

    return zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
