"""Tests that upserts into stored tables are order-independent and idempotent."""

from dataclasses import replace

import pytest

from lexiloupe.errors import InvalidSettings
from lexiloupe.plans.upserts import (
    CountedCorpus,
    StatusTable,
    StoredCorpus,
    diff_vocabularies,
)
from lexiloupe.queries.run_status_sql import MANIFEST_UPSERT
from lexiloupe.queries.text_sql import CORPUS_UPSERT
from lexiloupe.queries.vectors_sql import VOCABULARY_MERGE
from lexiloupe.settings import LOWERCASE_ONLY
from lexiloupe.sources.dataset import Dataset
from lexiloupe.sources.inputs import read_documents
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    collect_rows,
    snapshot_mtimes,
)
from tests.made_up import write_dataset

WITH_BIGRAMS = replace(LOWERCASE_ONLY, ngram=2)


def test_corpus_upsert_is_order_independent_and_idempotent(
    spark, data, odd_folder, output
):
    corpus = CountedCorpus(spark, output, data.lists, WITH_BIGRAMS)
    updates_df = data.table("new_reviews")
    corpus.create(data.reviews)
    initial_frequencies_df = corpus.frequencies()
    for revision in (2, 3, 1):
        assert corpus.merge(updates_df.filter(updates_df.revision == revision)) > 0
    mtimes_before = snapshot_mtimes(output)
    assert corpus.merge(updates_df) == 0
    assert snapshot_mtimes(output) == mtimes_before

    docs_df = corpus.documents().select(
        "review_id", "product_id", "text", "avis", "origin"
    )
    assert_matches_sql(docs_df, CORPUS_UPSERT, odd_folder)
    assert_rows_equal(
        read_documents(spark, output), collect_rows(docs_df.select("review_id", "text"))
    )
    assert_matches_sql(
        diff_vocabularies(initial_frequencies_df, corpus.frequencies()),
        VOCABULARY_MERGE,
        odd_folder,
    )
    unigram_corpus = CountedCorpus(spark, output, data.lists, LOWERCASE_ONLY)
    for incompatible_corpus in (unigram_corpus, StoredCorpus(spark, output)):
        with pytest.raises(InvalidSettings, match="other settings"):
            incompatible_corpus.merge(updates_df)


def test_supports_paths_with_spaces_accents_and_percent_signs(spark, tmp_path):
    folder = tmp_path / "avis d'été 100%"
    folder.mkdir()
    data = Dataset(spark, write_dataset(folder))
    corpus = StoredCorpus(spark, f"{folder}/mon corpus")
    corpus.create(data.reviews)
    corpus.merge(data.new_reviews)
    docs_df = read_documents(
        spark, f"{folder}/mon corpus", "product_id", "avis", "origin"
    )
    actual_df = docs_df.select("review_id", "product_id", "text", "avis", "origin")
    assert_matches_sql(actual_df, CORPUS_UPSERT, str(folder))


def test_status_upsert_is_order_independent_and_idempotent(
    spark, data, odd_folder, output
):
    table = StatusTable(spark, output)
    completions_df = data.table("config_completions")
    table.create(data.table("sweep_runs"))
    assert table.merge(completions_df.filter("finished_at is not null")) == 2
    assert table.merge(completions_df) == 1
    assert table.merge(completions_df) == 0
    assert_matches_sql(table.entries(), MANIFEST_UPSERT, odd_folder)
