"""Incremental upserts into the stored corpus, its document frequencies and sweep statuses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from lexiloupe.columns import ID, REVISION, TEXT
from lexiloupe.errors import InvalidSettings
from lexiloupe.functions.weights import smooth_idf, total
from lexiloupe.operators.corpus import get_latest_revisions, signature, with_merged_text
from lexiloupe.operators.layout import get_latest_rows, ensure_parallelism
from lexiloupe.operators.run_status import ENTRY_KEYS, status_entries
from lexiloupe.operators.terms import distinct_terms, is_within_df_bounds, with_terms
from lexiloupe.settings import Settings
from lexiloupe.sources.inputs import MERGED_CORPUS, TableSource, read_table
from lexiloupe.sources.ledger import (
    BY_REVISION,
    MergeOnReadStore,
    UpsertMergeRule,
    SumMergeRule,
    filter_newer_changes,
)
from lexiloupe.sources.scratch import materialize, scratch_scope
from lexiloupe.sources.store import Store
from lexiloupe.sources.word_lists import WordLists


def _change_type(column: str) -> Column:
    """Label a changed row `updated` if its key was in the initial load, otherwise `inserted`."""
    return when(col("previous")[column] != "inserted", "updated").otherwise("inserted")


class StoredCorpus:
    """A corpus table maintained from a change feed of new, edited and deleted reviews.

    A review without text is not a document, but its row remains as a tombstone: a late-arriving
    revision cannot restore deleted text, and a review that gains text keeps its label.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.ledger = MergeOnReadStore(
            Store(spark, location),
            MERGED_CORPUS,
            reviews=BY_REVISION,
            frequencies=SumMergeRule(["term"]),
            totals=SumMergeRule(),
        )

    def documents(self) -> DataFrame:
        """Return the current documents. `origin` marks each as kept, updated or inserted."""
        return self.ledger.read("reviews").filter(col(TEXT) != "").drop(REVISION)

    def create(self, reviews: TableSource) -> None:
        """Initialise the corpus from `reviews`. Any revision supersedes a row without one."""
        source_df = read_table(self._spark, reviews, ID)
        if REVISION in source_df.columns:
            source_df = get_latest_revisions(source_df)
        else:
            source_df = ensure_parallelism(source_df, ID).withColumn(
                REVISION, lit(None).cast("int")
            )
        reviews_df = with_merged_text(source_df).withColumn("origin", lit("kept"))
        with scratch_scope(self._spark):
            tables = {
                "reviews": reviews_df,
                **self._derived(added=reviews_df, removed=reviews_df.limit(0)),
            }
            self.ledger.replace(tables, **self._facts())

    def merge(self, change_feed: TableSource, **metadata) -> int:
        """Insert, update and delete by review id, and return the number of changed reviews.

        Only a higher revision changes a review, so the merge is idempotent.
        Stored columns missing from the feed, such as the label, keep their values.
        """
        history_df = self.ledger.history("reviews")
        if history_df is not None and self.ledger.facts.get(
            "terms"
        ) != self._facts().get("terms"):
            raise InvalidSettings(
                "this corpus was stored with other settings for counting terms"
            )
        with scratch_scope(self._spark):
            updates_df = materialize(
                with_merged_text(
                    get_latest_revisions(read_table(self._spark, change_feed))
                )
            )
            if history_df is None:
                history_df = updates_df.withColumn("origin", lit("kept")).limit(0)
            newer_df = filter_newer_changes(updates_df, history_df, BY_REVISION)
            changes_df = materialize(
                newer_df.withColumn("origin", _change_type("origin"))
            )
            n_changed = changes_df.count()
            if n_changed or metadata:
                inherited_cols = set(history_df.columns) - set(changes_df.columns)
                upserts_df = changes_df.select(
                    *(
                        f"previous.{name}" if name in inherited_cols else name
                        for name in history_df.columns
                    )
                )
                derived_tables = self._derived(
                    added=upserts_df, removed=changes_df.select("previous.*")
                )
                self.ledger.append(
                    {"reviews": upserts_df, **derived_tables},
                    **self._facts(),
                    **metadata,
                )
            return n_changed

    def _derived(self, added: DataFrame, removed: DataFrame) -> dict[str, DataFrame]:
        """Return deltas for derived tables that must be committed together with the reviews."""
        return {}

    def _facts(self) -> dict:
        """Return metadata the derived tables depend on, which must not change between merges."""
        return {}


class CountedCorpus(StoredCorpus):
    """A stored corpus that also maintains its unpruned document frequencies and document count.

    Counts are updated incrementally: a merge adds the new terms of the changed reviews and
    subtracts their old terms.
    """

    def __init__(
        self, spark: SparkSession, location: str, lists: WordLists, settings: Settings
    ):
        super().__init__(spark, location)
        self._cleaner = lists.cleaner(settings)
        self._settings = settings

    def frequencies(self) -> DataFrame:
        """Return each term in the current corpus with its `df`, `idf` and whether it is `kept`."""
        n_docs = self.ledger.read("totals").agg(total("n_docs")).first()[0]
        doc_freq = col("df")
        return self.ledger.read("frequencies").withColumns(
            {
                "idf": smooth_idf(doc_freq, n_docs),
                "kept": is_within_df_bounds(doc_freq, n_docs, self._settings),
            }
        )

    def _derived(self, added: DataFrame, removed: DataFrame) -> dict[str, DataFrame]:
        new_df, old_df = (
            reviews_df.filter(col(TEXT) != "").select(ID, TEXT, lit(sign).alias("sign"))
            for reviews_df, sign in ((added, 1), (removed, -1))
        )
        cleaned_df = self._cleaner.clean(new_df).unionByName(
            self._cleaner.clean(old_df)
        )
        terms_df = distinct_terms(with_terms(cleaned_df, self._settings))
        return {
            "frequencies": terms_df.groupBy("term")
            .agg(F.sum("sign").alias("df"))
            .filter("df != 0"),
            "totals": new_df.unionByName(old_df).agg(total("sign").alias("n_docs")),
        }

    def _facts(self) -> dict:
        ngram_range = self._settings.min_ngram, self._settings.ngram
        return {"terms": signature(self._cleaner.signature, ngram_range)}


def diff_vocabularies(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two frequency tables, marking vocabulary terms as `entered`, `left` or `stayed`."""
    previous_df = before_df.select(
        "term", col("df").alias("old_df"), col("kept").alias("was_kept")
    )
    joined_df = previous_df.join(
        after_df.withColumnRenamed("df", "new_df"), "term", "full"
    ).fillna({"old_df": 0, "new_df": 0, "was_kept": False, "kept": False})
    was_kept = col("was_kept")
    is_kept = col("kept")
    return joined_df.filter(was_kept | is_kept).select(
        "term",
        "old_df",
        "new_df",
        when(~was_kept, "entered")
        .when(~is_kept, "left")
        .otherwise("stayed")
        .alias("change"),
        when(is_kept, col("idf")).alias("idf"),
    )


class StatusTable:
    """The current status of each sweep and configuration, upserted from completion notices."""

    # Notices take precedence over status file entries; among notices, the latest wins.
    _RULE = UpsertMergeRule(ENTRY_KEYS, ["from_notice", "finished_at", "output_file"])

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._ledger = MergeOnReadStore(
            Store(spark, location), "status", entries=self._RULE
        )

    def entries(self) -> DataFrame:
        """Return the current entries. `action` marks each as kept, updated or inserted."""
        return self._ledger.read("entries").drop("from_notice", "finished_at")

    def create(self, runs: TableSource) -> None:
        """Initialise the table from the entries in every run's status file."""
        entries_df = status_entries(
            read_table(self._spark, runs, "run_id", "status_json")
        )
        initial_values = {
            "action": lit("kept"),
            "from_notice": lit(False),
            "finished_at": lit(None).cast("timestamp_ntz"),
        }
        self._ledger.replace({"entries": entries_df.withColumns(initial_values)})

    def merge(self, notices: TableSource) -> int:
        """Upsert notices by run and configuration, and return the number of changed entries."""
        notices_df = read_table(
            self._spark, notices, *ENTRY_KEYS, "output_file", "finished_at"
        )
        updates_df = notices_df.select(
            *ENTRY_KEYS,
            lit(True).alias("completed"),
            "output_file",
            lit(True).alias("from_notice"),
            col("finished_at").cast("timestamp_ntz"),
        )
        history_df = self._ledger.store.get(self._ledger.name).read("entries")
        with scratch_scope(self._spark):
            latest_df = materialize(
                get_latest_rows(updates_df, self._RULE.keys, self._RULE.version)
            )
            newer_df = filter_newer_changes(latest_df, history_df, self._RULE)
            changes_df = newer_df.withColumn("action", _change_type("action"))
            entries_df = materialize(changes_df.select(*history_df.columns))
            if n_changed := entries_df.count():
                self._ledger.append({"entries": entries_df})
            return n_changed
