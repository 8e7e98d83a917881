"""Test language identification accuracy on unseen text and rejection of uncertain predictions."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, least, lit, when

from lexiloupe.llm import language
from lexiloupe.llm.language import LanguageTrainingConfig, train_language_model
from lexiloupe.llm.queries import document_languages
from lexiloupe.llm.sampling import Sample, text_sampling_hash
from lexiloupe.session import create_small_df
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.made_up import (
    SYLLABLES,
    generate_text,
    make_texts_df,
    add_conflicting_columns,
)

SCHEMA = "text string, lang string"


def examples(seed, n_per_language):
    rng = random.Random(seed)
    return [
        (generate_text(rng, rng.randint(2, 60), lang), lang)
        for lang in [*SYLLABLES] * n_per_language
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "xx"), ("123", "xx"), ("ka ki ku", None)]
    return train_language_model(
        create_small_df(spark, examples(0, 100) + invalid_rows, SCHEMA)
    )


def test_unseen_texts_are_identified_and_accepted(spark, model):
    scored_df = model.identify(create_small_df(spark, examples(1, 100), SCHEMA))
    assert (
        scored_df.filter((col("lang") == col("lang_pred")) & ~col("rejected")).count()
        >= 297
    )


def test_unknown_script_is_rejected(spark, model):
    row = model.identify(
        make_texts_df(spark, [(1, "αυτό είναι κείμενο σε άλλη γλώσσα")])
    ).first()
    assert row.lang_pred in SYLLABLES and row.rejected


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rng = random.Random(2)
    mixed_text = (
        f"{generate_text(rng, 15_000, 'ka')} {generate_text(rng, 60_000, 'lo')}"
    )
    rows = [(None, None), (1, ""), (1, ""), (2, "42 €… ́"), (3, "ум"), (4, mixed_text)]
    scored_df = model.identify(add_conflicting_columns(make_texts_df(spark, rows)))
    undetermined = [(doc_id, "und", False) for doc_id in (None, 1, 1, 2)]
    actual_df = scored_df.select("doc_id", "lang_pred", col("score") > 0)
    assert_rows_equal(actual_df, [*undetermined, (3, "ум", True), (4, "lo", True)])
    assert model.identify(make_texts_df(spark, [])).count() == 0


def test_subword_hashes_are_independent_of_chunk_size(monkeypatch):
    text = generate_text(random.Random(3), 50, "lo")
    expected = Counter(
        np.concatenate(list(language._iter_subword_hashes(text, 16))).tolist()
    )
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 7)
    assert (
        Counter(np.concatenate(list(language._iter_subword_hashes(text, 16))).tolist())
        == expected
    )
    # Two unigrams, three bigrams, two trigrams and the whole word with both boundary markers.
    assert sum(map(len, language._iter_subword_hashes("ab", 16))) == 8


def test_training_with_fewer_than_two_languages(spark):
    assert train_language_model(create_small_df(spark, [], SCHEMA)).predict("ka") == (
        "und",
        0,
    )
    assert train_language_model(create_small_df(spark, [("a", "x")], SCHEMA)).predict(
        "b"
    ) == ("x", 1)


def test_training_is_independent_of_partitioning(spark):
    df = create_small_df(spark, examples(4, 60), SCHEMA)
    config = LanguageTrainingConfig(max_examples=90)
    model_a, model_b = (
        train_language_model(df.repartition(n), "lang", config) for n in (1, 5)
    )
    assert np.array_equal(model_a.embeddings, model_b.embeddings)


def test_sample_selects_lowest_distinct_hashes_per_label(spark):
    text = when(col("id") < 2000, col("id").cast("string")).otherwise("copy")
    df = spark.range(20_000).select(
        least("id", lit(3)).alias("label"), text.alias("text")
    )
    hashed_df = df.select("label", text_sampling_hash(0))
    sample = Sample.of(hashed_df, 400)
    assert sample.n_distinct == {0: 1, 1: 1, 2: 1, 3: 1998}
    sampled_df = sample.texts(df, 0).select("label", "draw")
    assert_rows_equal(sampled_df, sorted(set(collect_rows(hashed_df)))[:103])


@pytest.mark.parametrize("flood", [None, "Lo que elos."])
def test_many_duplicate_or_null_training_rows_do_not_change_predictions(
    spark, model, flood
):
    duplicates_df = spark.range(300_000).select(lit(flood).cast("string"), lit("lo"))
    retrained_model = train_language_model(
        create_small_df(spark, examples(0, 100), SCHEMA).union(duplicates_df)
    )
    for text, _ in examples(1, 100):
        assert retrained_model.predict(text)[0] == model.predict(text)[0]


def test_scores_match_reference_softmax(spark, model):
    def hash_subword(subword: str) -> int:
        rolling_hash = sum(
            ord(char) * 16777619**n for n, char in enumerate(reversed(subword))
        )
        return rolling_hash * 2654435769 % 2**32 >> 16

    def reference_predict(text: str) -> tuple:
        words = (f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower()))
        ngrams = [
            w[i : i + n]
            for w in words
            for n in range(1, 5)
            for i in range(len(w) - n + 1)
        ]
        vectors = model.embeddings[
            :, [hash_subword(ngram) for ngram in ngrams if ngram != " "]
        ]
        mean = vectors.sum(axis=1) / (vectors.shape[1] + model.damping)
        exp_logits = np.exp(model.weights @ mean / model.temperature)
        return model.languages[exp_logits.argmax()], pytest.approx(
            exp_logits.max() / exp_logits.sum(), 1e-4
        )

    for row in model.identify(
        create_small_df(spark, examples(5, 20), SCHEMA)
    ).collect():
        assert (row.lang_pred, row.score) == reference_predict(row.text)


def test_report_accuracy_on_held_out_documents(spark, sample_folder):
    docs_df = spark.read.parquet(f"{sample_folder}/documents.parquet")
    held_out_df = (
        document_languages(spark, sample_folder)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    assert (
        held_out_df.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.93
    )
