"""Daily aggregates over the stream of submissions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lit,
    posexplode_outer,
    struct,
    to_date,
    try_divide,
)
from pyspark.sql.streaming import StreamingQuery

from lexiloupe.columns import ID, NEGATIVE, POSITIVE, REVISION, TEXT
from lexiloupe.functions.text import lowercase, words
from lexiloupe.operators.corpus import to_documents
from lexiloupe.operators.layout import get_latest_rows
from lexiloupe.operators.lookup import LookupTable
from lexiloupe.operators.sentiment import SentimentModel
from lexiloupe.sources.ledger import (
    MergeOnReadStore,
    UpsertMergeRule,
    SumMergeRule,
    appended,
    filter_newer_changes,
)
from lexiloupe.sources.scratch import materialize
from lexiloupe.sources.store import Store
from lexiloupe.streaming.feed import start_stream

_SUBMISSIONS_MERGE_RULE = UpsertMergeRule([ID, REVISION], [REVISION])


class DailyCounts:
    """Maintains per-`day` totals of the metrics computed by `count`, plus a derived `share` column.

    A submission is a distinct (review id, revision) pair that has text. It is counted by event
    time, on the day it was posted, however late it arrives. Submissions without a timestamp are
    quarantined in a separate table.

    Deduplication uses a table of processed keys that is committed atomically with the counts. Each
    micro-batch reads only the key ranges that overlap its ids, and the query itself is stateless.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        name: str,
        count: Callable[[DataFrame], DataFrame],
        share: Column,
    ):
        merge_rules = {
            "days": SumMergeRule(["day"]),
            "undated": appended,
            "seen": _SUBMISSIONS_MERGE_RULE,
        }
        self._ledger = MergeOnReadStore(Store(spark, location), name, **merge_rules)
        self._count = count
        self._share = share

    def follow(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query that aggregates incoming reviews."""
        day = to_date("posted_at").alias("day")
        submissions_df = to_documents(stream_df).select(ID, REVISION, day, TEXT)
        return start_stream(submissions_df, self._ledger, self._add, interval)

    def table(self) -> DataFrame:
        """Return the aggregates, with one row per day that has submissions."""
        return self._ledger.read("days").select("*", self._share)

    def undated(self) -> DataFrame:
        """Return the submissions quarantined for having no timestamp."""
        return self._ledger.read("undated")

    def _add(self, batch_df: DataFrame, **facts) -> None:
        new_df = get_latest_rows(
            batch_df, _SUBMISSIONS_MERGE_RULE.keys, _SUBMISSIONS_MERGE_RULE.version
        )
        if (seen_keys_df := self._ledger.history("seen")) is not None:
            new_keys_df = filter_newer_changes(
                batch_df.select(ID, REVISION).distinct(),
                seen_keys_df,
                _SUBMISSIONS_MERGE_RULE,
            )
            new_df = new_df.join(new_keys_df, _SUBMISSIONS_MERGE_RULE.keys, "left_semi")
        new_df = materialize(new_df)
        has_day = col("day").isNotNull()
        # Each revision is counted separately, so the document id is the composite (id, revision) key.
        docs = new_df.filter(has_day).select(
            struct(ID, REVISION).alias(ID), "day", TEXT
        )
        changes = {
            "days": self._count(docs),
            "undated": new_df.filter(~has_day).drop("day"),
            "seen": new_df.select(ID, REVISION),
        }
        self._ledger.append(changes, **facts)


def daily_sentiment(
    spark: SparkSession, location: str, model: SentimentModel
) -> DailyCounts:
    """Build daily counts of the submissions a frozen model classifies as positive or negative."""

    def count_predictions(docs: DataFrame) -> DataFrame:
        return (
            model.predict(docs)
            .groupBy("day")
            .agg(
                count_if(col("predicted") == POSITIVE).alias("n_positive"),
                count_if(col("predicted") == NEGATIVE).alias("n_negative"),
            )
        )

    share = col("n_negative") / (col("n_positive") + col("n_negative"))
    return DailyCounts(
        spark,
        location,
        "daily_sentiment",
        count_predictions,
        share.alias("negative_share"),
    )


def vocabulary_drift(
    spark: SparkSession, location: str, corpus: DataFrame
) -> DailyCounts:
    """Build daily counts of out-of-vocabulary words: lowercased words not found in `corpus`."""
    vocabulary_df = corpus.select(
        explode(words(lowercase(TEXT))).alias("word")
    ).distinct()
    vocabulary_lookup = LookupTable.measure(
        materialize(vocabulary_df.withColumn("is_known", lit(True))), "word"
    )

    def explode_words(docs: DataFrame) -> DataFrame:
        return docs.select(
            "day", posexplode_outer(words(lowercase(TEXT))).alias("pos", "word")
        )

    def count_oov_words(docs: DataFrame) -> DataFrame:
        return (
            vocabulary_lookup.join(docs, "left", explode_words)
            .groupBy("day")
            .agg(
                count_if(coalesce("pos", lit(0)) == 0).alias("n_submissions"),
                F.count("word").alias("n_words"),
                (F.count("word") - F.count("is_known")).alias("n_unseen"),
            )
        )

    share = try_divide("n_unseen", "n_words").alias("unseen_share")
    return DailyCounts(spark, location, "vocabulary_drift", count_oov_words, share)
