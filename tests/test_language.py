"""Test contextual lemmatization. The sentences are synthetic."""

import re
import shutil
import unicodedata
from collections import defaultdict
from dataclasses import replace
from functools import cache

import pytest
from lexiloupe.queries import text
from lexiloupe.session import MAX_BROADCAST_BYTES
from lexiloupe.settings import Settings
from tests import plain
from tests.comparing import assert_rows_equal
from tests.made_up import documents

SOURCES = ("reviews", "delivery_reviews")
CONTEXT_LEMMA_SETTINGS = Settings(stopwords=False, ngram=2, lemmas="context")


@cache
def word_tables(folder: str) -> tuple[dict, dict, dict]:
    readings = defaultdict(list)
    for row in sorted(
        plain.table(folder, "word_readings"), key=lambda row: row["reading_id"]
    ):
        readings[row["form"]].append((row["pos"], row["lemma"], row["score"]))
    pos_pairs = sorted(plain.table(folder, "pos_pairs"), key=lambda row: row["score"])
    lexicon = {
        row["form"]: row["lemma"] for row in plain.table(folder, "lemma_lexicon")
    }
    return (
        dict(readings),
        {(p["left_pos"], p["right_pos"]): p["score"] for p in pos_pairs},
        lexicon,
    )


def reference_lemmatize(sentence: str, folder: str) -> tuple[str, int, int, int]:
    """Lemmatize a sentence with Viterbi decoding, keeping full paths to break ties."""
    readings, transition_scores, lexicon = word_tables(folder)
    tokens = re.findall(r"\w+['’]?|\S", sentence)
    lattice = [
        readings.get(token.lower(), [("X", lexicon.get(token, token), 0)])
        for token in tokens
    ]
    paths = [(0, [], None)]
    for candidates in lattice:
        paths = [
            min(
                (
                    cost - score - transition_scores.get((prev_pos, pos), 0),
                    [*path, n],
                    pos,
                )
                for cost, path, prev_pos in paths
            )
            for n, (pos, _, score) in enumerate(candidates)
        ]
    words = [
        (token, candidates, choice)
        for token, candidates, choice in zip(tokens, lattice, min(paths)[1])
        if any(unicodedata.category(character)[0] != "P" for character in token)
    ]
    return (
        " ".join(candidates[choice][1] for _, candidates, choice in words),
        len(words),
        sum(token.lower() in readings or token in lexicon for token, _, _ in words),
        sum(
            len({lemma for _, lemma, _ in candidates}) > 1 for _, candidates, _ in words
        ),
    )


def test_context_disambiguates_nouns_and_verbs(spark, data):
    cases = {
        "Je montre ma montre.": "je montrer mon montre",
        "Elle la porte à la porte": "elle le porter à le porte",
        "Très jolie montre pas chère": "très joli montre pas cher",
        "excellent produit pas cher": "excellent produit pas cher",
        "L’été, il a bien été livré": "le été il avoir bien être livrer",
        "tu montres les bijoux": "tu montrer le bijou",
        "montre": "montrer",
        "! montre": "montre",
        "?! __": "",
        "": "",
        "la " * 20_000 + "porte": "le " * 20_000 + "porte",
    }
    result_df = data.lists.tagger.lemmatize(
        documents(spark, *cases), "text", data.lists.lexicon
    )
    assert_rows_equal(result_df.select("review_id", "text"), enumerate(cases.values()))


@pytest.mark.parametrize("broadcast_bytes", [100, 1 << 27])
def test_contextual_lemmatization_matches_reference(
    spark, folder, configure, broadcast_bytes
):
    configure(MAX_BROADCAST_BYTES, broadcast_bytes)
    expected = [
        (source, doc["review_id"], *reference_lemmatize(doc["text"], folder))
        for source in SOURCES
        for doc in plain.build_documents(plain.table(folder, source))
    ]
    assert_rows_equal(text.contextual_lemmatization(spark, folder), expected)
