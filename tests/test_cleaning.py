"""Tests for text tokenization and cleaning."""

import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import split

from lexiloupe.errors import InvalidSettings, MissingColumns
from lexiloupe.functions import text
from lexiloupe.operators.cleaning import clean_variants
from lexiloupe.operators.corpus import to_documents, fingerprint, with_split
from lexiloupe.session import MAX_BROADCAST_BYTES, create_small_df
from lexiloupe.settings import RECOMMENDED, STANDARD_GRID, Settings
from lexiloupe.sources.scratch import materialize
from lexiloupe.sources.word_lists import MAX_STOP_WORDS, WordLists
from tests import plain
from tests.comparing import assert_rows_equal, collect_rows
from tests.made_up import documents

EDGE_CASE_TEXTS = st.lists(
    st.lists(
        st.sampled_from(
            [*"aÉl_'’.€5² \t\n\u00a0\u200b\u0301👍", "les", "la", "sav", "bijoux"]
        ),
        max_size=12,
    ).map("".join),
    min_size=30,
    max_size=60,
)


def evaluate(spark, expression, *texts):
    return [
        value for (value,) in collect_rows(documents(spark, *texts).select(expression))
    ]


@pytest.mark.parametrize(
    ("given_text", "expected"),
    [
        ("l'été", ["l", "été"]),
        ("très_bien cœur", ["très_bien", "cœur"]),
        ("5€ m² ½", ["5", "m²", "½"]),
        ("3,5", ["3", "5"]),
        ("e\u0301t", ["e", "t"]),
        ("❤\ufe0f", []),
    ],
)
def test_word_tokenization(spark, given_text, expected):
    assert evaluate(spark, text.words("text"), given_text) == [expected]


def test_whitespace_handling_matches_python(spark):
    all_chars = "x".join(
        chr(c) for c in range(sys.maxunicode) if not 0xD800 <= c <= 0xDFFF
    )
    assert evaluate(spark, text.split_on_whitespace("text"), all_chars) == [
        all_chars.split()
    ]
    padded = f"{text.WHITE_SPACE}\u200ba b{text.WHITE_SPACE}"
    assert evaluate(spark, text.concat_texts("text"), padded) == ["\u200ba b"]
    assert evaluate(spark, text.has_text("text"), text.WHITE_SPACE, "\u200b", None) == [
        0,
        1,
        0,
    ]


def test_lowercasing_is_locale_independent(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    given_text = "É I İ Œ ΟΔΟΣ"
    locale_class.setDefault(locale_class.forLanguageTag("tr"))
    try:
        assert evaluate(spark, text.lowercase("text"), given_text) == [
            given_text.lower()
        ]
    finally:
        locale_class.setDefault(original_locale)


def test_ngrams_of_short_texts_are_empty(spark):
    trigrams = text.ngrams(split("text", " "), 3)
    assert evaluate(spark, trigrams, "a", "a b", "a b c d") == [
        [],
        [],
        ["a b c", "b c d"],
    ]


@pytest.mark.parametrize(
    ("name", "given_text", "expected"),
    [
        (
            "L0_S1_LEM0",
            "La bague L'or est beau mais la, pas. 5 €",
            "La bague L'or beau la, pas.",
        ),
        (
            "L1_S1_LEM0",
            "La bague L'or est beau mais la, pas. 5 €",
            "bague l'or beau la, pas.",
        ),
        ("L0_S0_LEM1", "les bijoux sont beaux !", "le bijou être beau"),
        ("L0_S0_LEM1", "Les Bijoux: 5 € __ sav", "Les Bijoux 5 € service après-vente"),
        ("L0_S1_LEM1", "les bijoux sont beaux !", "bijou beau"),
        ("L0_S1_LEM1", "l'or est terne", "le or terne"),
        ("L0_S0_LEM1", "!!!", ""),
        ("L0_S0_LEM0", "Tel  quel !", "Tel  quel !"),
    ],
)
def test_cleaning_stages(spark, data, name, given_text, expected):
    cleaner = data.lists.cleaner(Settings.named(f"config_{name}_NG1"))
    assert_rows_equal(cleaner.clean(documents(spark, given_text)), [(0, expected)])


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(texts=EDGE_CASE_TEXTS, options=st.sampled_from(STANDARD_GRID))
def test_cleaning_matches_python_reference(spark, data, odd_folder, texts, options):
    cleaned_df = data.lists.cleaner(options).clean(documents(spark, *texts))
    assert_rows_equal(
        cleaned_df,
        enumerate(plain.clean(raw_text, odd_folder, options) for raw_text in texts),
    )


def test_lexicon_over_broadcast_limit_produces_same_lemmas(data, odd_folder, configure):
    configure(MAX_BROADCAST_BYTES, 100)
    expected = [
        (d["review_id"], plain.clean(d["text"], odd_folder))
        for d in plain.documents(odd_folder)
    ]
    assert_rows_equal(data.cleaned(RECOMMENDED), expected)


def test_long_text_is_cleaned_without_truncation(spark, data):
    stages_df = data.lists.cleaner(RECOMMENDED).with_stages(
        documents(spark, "Beaux bijoux ! " * 200_000)
    )
    assert stages_df.first().texte_lemmatized == " ".join(["beau bijou"] * 200_000)


def test_duplicate_lexicon_forms_do_not_duplicate_tokens(spark):
    lexicon_df = create_small_df(
        spark, [("a", "y"), ("a", "x")], "form string, lemma string"
    )
    cleaner = WordLists(spark, lexicon=lexicon_df).cleaner(Settings(stopwords=False))
    assert_rows_equal(cleaner.clean(documents(spark, "a b a")), [(0, "x b x")])


def test_duplicate_stop_words_do_not_count_towards_size_limit(spark):
    duplicates_df = spark.range(MAX_STOP_WORDS + 1).selectExpr(
        "'le' AS word", "'french' AS lang"
    )
    assert WordLists(spark, duplicates_df).stop_list("french") == ("le",)


def test_clean_variants_computes_shared_stages_once(data):
    cleaners = {data.lists.cleaner(config) for config in STANDARD_GRID}
    docs_df = data.documents()
    variants_df, columns = clean_variants(docs_df, cleaners)
    assert len(variants_df.drop("review_id").columns) == 8
    variants_df = materialize(variants_df)
    for cleaner in cleaners:
        stages_df = variants_df.select(
            *docs_df.columns, *columns[cleaner].values()
        ).toDF(*"abcde")
        assert_rows_equal(stages_df, collect_rows(cleaner.with_stages(docs_df)))


def test_built_in_word_lists(spark):
    word_lists = WordLists(spark)
    docs_df = documents(spark, "Ils ont reçu les bijoux, the end")
    assert_rows_equal(
        word_lists.cleaner(RECOMMENDED).clean(docs_df), [(0, "recevoir bijou the end")]
    )
    assert "the" in word_lists.stop_list("english")
    with pytest.raises(InvalidSettings, match="occitan"):
        word_lists.cleaner(Settings(lang="occitan"))


def test_rejects_reviews_with_missing_text_columns(spark):
    with pytest.raises(MissingColumns, match="corps"):
        to_documents(create_small_df(spark, [], "review_id bigint, titre string"))


def test_duplicate_texts_are_assigned_to_same_split(spark):
    rows = [(i, f"text {i // 2}", ["positif", "négatif"][i % 2]) for i in range(80)]
    split_df = with_split(
        create_small_df(spark, rows, "review_id bigint, text string, avis string")
    )
    assert split_df.select("text", "split", "fold").distinct().count() == 40
    assert set(collect_rows(split_df.select("fold"))) == {(None,), (1,), (2,), (3,)}


def test_fingerprint_depends_on_content_but_not_row_order(spark):
    def hash_rows(*rows):
        return fingerprint(create_small_df(spark, rows, "a string, b string"))

    assert hash_rows(("x", None), ("y", "z")) == hash_rows(("y", "z"), ("x", None))
    assert (
        len(
            {
                hash_rows(),
                hash_rows(("x", None)),
                hash_rows((None, "x")),
                hash_rows(("x", None), ("x", None)),
            }
        )
        == 4
    )


def test_standard_grid_order_and_names():
    names = [config.name for config in STANDARD_GRID]
    assert (names[0], names[3], names[-1]) == (
        "config_L1_S1_LEM1_NG1",
        "config_L1_S1_LEM0_NG1",
        "config_L0_S0_LEM0_NG3",
    )
    assert tuple(map(Settings.named, names)) == STANDARD_GRID
    with pytest.raises(InvalidSettings):
        Settings.named("config_L2")
