"""Test French lemmatization without a lexicon. The sentences and some words are synthetic."""

import re
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from lexiloupe.functions.french import guess_lemma
from lexiloupe.operators.corpus import with_split
from lexiloupe.operators.morphology import learn_lexicon
from lexiloupe.operators.sentiment import Experiment
from lexiloupe.queries.text import lemmas_without_lexicon
from lexiloupe.settings import Settings
from lexiloupe.sources.word_lists import WordLists
from tests import plain
from tests.comparing import assert_rows_equal, collect_rows
from tests.made_up import documents, write_dataset

LEMMAS_ONLY = Settings(lowercase=False, stopwords=False)


def collect_learned_lexicon(spark, *texts: str) -> dict[str, str]:
    return dict(
        collect_rows(learn_lexicon(documents(spark, *texts)).select("form", "lemma"))
    )


def test_guess_lemma_applies_suffix_rules(spark):
    cases = {
        "colliers": "collier",
        "anneaux": "anneau",
        "métaux": "métal",
        "tuyaux": "tuyau",
        "précieuses": "précieux",
        "actives": "actif",
        "naturelle": "naturel",
        "élégantes": "élégant",
        "anciennes": "ancien",
        "emballées": "emballer",
        "brillaient": "briller",
        "conseillerais": "conseiller",
        "changeait": "changer",
        "remplaçait": "remplacer",
        "noircissent": "noircir",
        "attendue": "attendre",
        "déçues": "décevoir",
        "obtenus": "obtenir",
        "offerte": "offrir",
        "préfèrent": "préférer",
        "qualités": "qualité",
        "rapidement": "rapidement",
        "client": "client",
        "prix": "prix",
        "mauvais": "mauvais",
        "pas": "pas",
        "s": "s",
        "€": "€",
        "2024": "2024",
        "𝒜𝒷": "𝒜𝒷",
    }
    lemmas_df = documents(spark, *cases).select("text", guess_lemma(col("text")))
    assert dict(collect_rows(lemmas_df)) == cases


def test_related_forms_and_determiners_override_suffix_rules(spark):
    lemmas = collect_learned_lexicon(
        spark,
        "Elle se casse. Il est cassé, ils cassent, nous cassons. Je la casse.",
        "Ma montre, une montre. Il a montré, ils montrent, pour montrer.",
        "Une jolie bague, un joli cheveu, des cheveux. Le délai, les délais, le relais.",
        "Il ternit, il a terni, il va ternir. J'ai l’écrin et je le regrette.",
    )
    expected = {
        "casse": "casser",
        "cassons": "casser",
        "montre": "montre",
        "montrent": "montrer",
        "jolie": "joli",
        "bague": "bague",
        "cheveux": "cheveu",
        "délais": "délai",
        "relais": "relais",
        "ternit": "ternir",
        "j'": "je",
        "ai": "avoir",
        "l’": "le",
        "regrette": "regretter",
    }
    assert {form: lemmas[form] for form in expected} == expected


def test_rare_typos_are_not_treated_as_related_forms(spark):
    assert (
        collect_learned_lexicon(spark, "très solide " * 300, "solidé", "solid")[
            "solide"
        ]
        == "solide"
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_lemma_accuracy_against_held_out_lexicon(spark, sample_folder, scale):
    rows = collect_rows(
        lemmas_without_lexicon(spark, sample_folder.replace("sf0.001", scale))
    )
    outcomes = [
        (form == expected, lemma == expected)
        for form, _, lemma, expected in rows
        if expected
    ]
    assert fmean(is_correct for is_lemma, is_correct in outcomes if not is_lemma) > 0.88
    assert fmean(is_correct for is_lemma, is_correct in outcomes if is_lemma) > 0.97


def test_counts_all_forms_and_infers_lemmas_independently_of_lexicon(
    spark, odd_folder, tmp_path
):
    texts = (doc["text"].lower() for doc in plain.documents(odd_folder))
    counts = Counter(form for text in texts for form in re.findall(r"\w+['’]?", text))
    rows = collect_rows(lemmas_without_lexicon(spark, odd_folder))
    assert {form: n for form, n, *_ in rows} == {
        form: n for form, n in counts.items() if any(map(str.isalpha, form))
    }
    assert all(lemma and lemma == lemma.lower() for _, _, lemma, _ in rows)
    no_lexicon_df = lemmas_without_lexicon(
        spark, write_dataset(tmp_path, lemma_lexicon=[])
    )
    assert_rows_equal(no_lexicon_df, [(*row[:3], None) for row in rows])


def test_held_out_texts_do_not_leak_into_learned_lexicon(spark, data):
    docs_df = with_split(data.documents("avis"))
    lexicon = Experiment.of(
        docs_df, WordLists(spark)
    ).training.vectorizer.cleaner.lexicon
    train_lexicon_df = learn_lexicon(docs_df.filter("split = 'train'")).select(
        "form", "lemma"
    )
    assert_rows_equal(lexicon.table, collect_rows(train_lexicon_df))
    assert lexicon.n_rows < learn_lexicon(docs_df).count()
