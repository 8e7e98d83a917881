"""Test named entity extraction. The sentences, names and order numbers are synthetic."""

import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from lexiloupe.operators.entities import find_entities
from lexiloupe.queries.text import named_entities
from lexiloupe.session import MAX_BROADCAST_BYTES, create_small_df
from tests import plain
from tests.comparing import assert_rows_equal, collect_rows
from tests.made_up import documents

NUMBER_PATTERN = r"([0-9]{1,3}(?:[\s.][0-9]{3})+|[0-9]+)(?:[.,]([0-9]{1,2}))?"


def assert_entities(spark, cases: dict[str, list[str]], names_df=None) -> None:
    mentions_by_id = defaultdict(list)
    for review_id, kind, entity, n in collect_rows(
        find_entities(documents(spark, *cases), names_df)
    ):
        mentions_by_id[review_id] += [f"{kind} {entity}"] * n
    actual = {
        sentence: sorted(mentions_by_id[review_id])
        for review_id, sentence in enumerate(cases)
    }
    assert actual == {
        sentence: sorted(expected) for sentence, expected in cases.items()
    }


def test_extracts_models_patterns_and_builtin_names(spark):
    assert_entities(
        spark,
        {
            "Le modèle Lunéa, livré par La Poste à Lyon pour la Saint-Valentin.": [
                "model Lunéa",
                "carrier La Poste",
                "place Lyon",
                "occasion Saint-Valentin",
            ],
            "LUNÉA ou lunéa ? " + "ma Lunéa, " * 7: ["model Lunéa"] * 9,
            "89,90 € ou 45 euros, commande cmd_1234567, dossier#7654321, W-000111.": [
                "amount 89.90",
                "amount 45.00",
                "order 1234567",
                "order 7654321",
                "order 000111",
            ],
            "1 299,00 €, 1.299 €, 12 345\xa0678,5  Euros, en 2024 150€; 01299.99 €; €49": [
                "amount 1299.00",
                "amount 1299.00",
                "amount 12345678.50",
                "amount 150.00",
                "amount 1299.99",
                "amount 49.00",
            ],
            "#1234567 €, 5€6, €7.5x": ["order 1234567", "amount 5.00", "amount 7.00"],
            "CMD12345, XCMD123456, CMD123456a, W - 123456, a5 €, 12 eurostars": [],
            "je la poste demain, les paris sont ouverts. LES PARIS AUSSI": [],
            "remis à La  Poste de Paris par colissimo": [
                "carrier La Poste",
                "place Paris",
                "carrier Colissimo",
            ],
            "Un modèle Très beau, " + "très fin, " * 10: [],
            "...": [],
        },
    )


@pytest.mark.parametrize("broadcast_bytes", [100, 1 << 27])
def test_extracts_names_from_lookup_table(spark, data, configure, broadcast_bytes):
    configure(MAX_BROADCAST_BYTES, broadcast_bytes)
    cases = {
        "vitafret livre à ST -\nVOREL": ["carrier Vitafret", "place Saint-Vorel"],
        "de Le Grand Brélieu par Brélieu Express": [
            "place Le Grand Brélieu",
            "carrier Brélieu Express",
        ],
        "à Brèlieu, Brelieu, puis Brélieu. Express !": [
            "place Brèlieu",
            "place Brélieu",
        ],
        "par Sorny les Bains": ["carrier Sorny-les-Bains", "place Sorny-les-Bains"],
        "La navette passe comme un éclair, vitafret_2": [],
        "envoi La-Navette puis Éclair": ["carrier La Navette", "carrier Éclair"],
    }
    assert_entities(spark, cases, data.table("entity_names"))


def test_discarded_overlap_does_not_suppress_later_match(spark):
    rows = [
        (name, "place", name, False) for name in ("a b", "b c", "c d", "L'Isle", " - ")
    ]
    names_df = create_small_df(
        spark, rows, "name string, kind string, entity string, ambiguous boolean"
    )
    cases = {
        "a b c d": ["place a b", "place c d"],
        "b c d, l'isle": ["place b c", "place L'Isle"],
    }
    assert_entities(spark, cases, names_df)


def extract_model_names(texts: list[str]) -> list[dict]:
    word_counts = Counter()
    candidate_counts = Counter()
    for words in (re.findall(r"\w+", text) for text in texts):
        word_counts.update(map(str.lower, words))
        words_after_cue = (
            word for cue, word in zip(words, words[1:]) if cue.lower() == "modèle"
        )
        candidate_counts.update(
            w for w in words_after_cue if w[0].isupper() and w[1:] == w[1:].lower()
        )
    return [
        {"name": name, "kind": "model", "entity": name, "ambiguous": False}
        for name, n in candidate_counts.items()
        if n >= word_counts[name.lower()] / 10
    ]


def match_entities(phrase: str, names: dict[str, list[dict]]) -> set[tuple[str, str]]:
    normalized = re.sub(r"[\s-]+", " ", phrase)
    candidates = names.get(normalized.lower(), [])
    matches = {
        (row["kind"], row["entity"])
        for row in candidates
        if not row["ambiguous"] or row["name"] == normalized
    }
    if order := re.fullmatch("(?i)(?:cmd|cmd_|#|w-)([0-9]{6,})", phrase):
        matches.add(("order", order[1]))
    for pattern in (f"€{NUMBER_PATTERN}", rf"(?i){NUMBER_PATTERN}\s*(?:€|euro|euros)"):
        if amount := re.fullmatch(pattern, phrase):
            value = Decimal(re.sub(r"\D", "", amount[1]) + "." + (amount[2] or "0"))
            matches.add(("amount", f"{value:.2f}"))
    return matches


def mentions(text: str, names: dict[str, list[dict]]) -> Counter:
    """Count entity mentions by leftmost-longest matching of spans between word boundaries."""
    boundaries = [match.start() for match in re.finditer(r"(?<!\w)|(?!\w)", text)]
    counts, last_match_end = Counter(), 0
    for n, start in enumerate(boundaries):
        for end in reversed(boundaries[n + 1 : n + 14]):
            if start >= last_match_end and (
                matches := match_entities(text[start:end], names)
            ):
                counts.update(matches)
                last_match_end = end
    return counts


def test_named_entities_match_exhaustive_search(spark, folder):
    texts = {
        (source, doc["review_id"]): doc["text"]
        for source in ("reviews", "delivery_reviews")
        for doc in plain.build_documents(plain.table(folder, source))
    }
    names = defaultdict(list)
    for row in plain.table(folder, "entity_names") + extract_model_names(
        list(texts.values())
    ):
        normalized = re.sub(r"[\s-]+", " ", row["name"])
        names[normalized.lower()].append(row | {"name": normalized})
    expected = [
        (*key, *entity, n)
        for key in texts
        for entity, n in mentions(texts[key], names).items()
    ]
    assert_rows_equal(named_entities(spark, folder), expected)
