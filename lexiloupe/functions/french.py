"""Suffix-based lemmatisation rules for French.

Each suffix maps to a candidate lemma: `-aux` comes from `-al`, `-issent` from `-ir`. Many suffixes
are ambiguous, so each candidate has a prior score, which corpus evidence can override.
"""

import itertools
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    left,
    length,
    lit,
    right,
    struct,
    transform,
    try_element_at,
)

from lexiloupe.session import nested_literal

NOUN = "noun"
ADJECTIVE = "adjective"
VERB = "verb"

# Prior scores. Leaving a word unchanged has a prior of 0.
_SURE = 3.0
_LIKELY = 2.0
_USUAL = 1.0
_POSSIBLE = -0.5
_DOUBTFUL = -0.75
_RARE = -1.5
_MIN_LEMMA_LENGTH = {NOUN: 3, ADJECTIVE: 4, VERB: 4}

_IMPERFECT = "ais ait ions iez aient"
_FUTURE = f"ai as a ons ez ont {_IMPERFECT}"


def _combine_stems_and_endings(stems: str, endings: str) -> str:
    return " ".join(map("".join, itertools.product(stems.split(), endings.split())))


# Endings that indicate a noun, an adverb or an adjective with no feminine form, keyed by prior.
_NOUN_ENDINGS = {
    _LIKELY: "able age aire ance auté ence esse ette fait ible ient ique isme iste ité ment tié",
    _USUAL: "ais cours ès ion ois oire ps ss vers",
}

# Each entry is (word class, lemma ending, inflected endings keyed by prior). A hyphen denotes an
# empty ending.
_PARADIGMS = [
    (NOUN, "", {_USUAL: "s"}),
    (NOUN, "al", {_LIKELY: "aux"}),
    (NOUN, "ail", {_USUAL: "aux"}),
    (NOUN, "eau", {_SURE: "eaux"}),
    (NOUN, "eu", {_POSSIBLE: "eux"}),
    (NOUN, "ou", {_POSSIBLE: "oux"}),
    (NOUN, "yau", {_SURE: "yaux"}),
    *(
        (
            NOUN,
            ending,
            {prior: ending if ending.endswith("s") else f"{ending} {ending}s"},
        )
        for prior, endings in _NOUN_ENDINGS.items()
        for ending in endings.split()
    ),
    (ADJECTIVE, "", {_POSSIBLE: "- e es s"}),
    (ADJECTIVE, "al", {_USUAL: "ale ales"}),
    (ADJECTIVE, "ant", {_LIKELY: "ante antes"}),
    (ADJECTIVE, "eil", {_POSSIBLE: "eille eilles"}),
    (ADJECTIVE, "el", {_LIKELY: "elle elles"}),
    (ADJECTIVE, "en", {_USUAL: "enne ennes"}),
    (ADJECTIVE, "er", {_POSSIBLE: "ère ères"}),
    (ADJECTIVE, "et", {_POSSIBLE: "ète ètes"}),
    (ADJECTIVE, "eur", {_USUAL: "euse euses"}),
    (ADJECTIVE, "eux", {_LIKELY: "euse euses"}),
    (ADJECTIVE, "if", {_LIKELY: "ive ives"}),
    (ADJECTIVE, "on", {_POSSIBLE: "onne onnes"}),
    (ADJECTIVE, "teur", {_USUAL: "trice trices"}),
    (
        VERB,
        "er",
        {
            _LIKELY: f"é ée és ées ait aient ez iez {_combine_stems_and_endings('er', _FUTURE)}",
            _USUAL: "ent",
            _POSSIBLE: "er e es ais ons ions èrent",
            _RARE: "ant",
        },
    ),
    (VERB, "cer", {_SURE: "çais çait çaient", _POSSIBLE: "çons"}),
    (VERB, "ger", {_SURE: "geais geait geaient", _POSSIBLE: "geons"}),
    (VERB, "eler", {_DOUBTFUL: "elle elles ellent"}),
    (VERB, "eter", {_DOUBTFUL: "ette ettes ettent"}),
    (VERB, "yer", {_POSSIBLE: "ie ies ient"}),
    *(
        (
            VERB,
            f"{stem}er",
            {
                _POSSIBLE: _combine_stems_and_endings(stressed, "e es"),
                _USUAL: f"{stressed}ent",
            },
        )
        for stem, stressed in [
            ("en", "èn"),
            ("es", "ès"),
            ("ev", "èv"),
            ("éd", "èd"),
            ("ég", "èg"),
            ("égl", "ègl"),
            ("ér", "èr"),
            ("ét", "èt"),
        ]
    ),
    (
        VERB,
        "ir",
        {
            _SURE: _combine_stems_and_endings("iss", f"ent ons ez {_IMPERFECT}"),
            _USUAL: _combine_stems_and_endings("ir", _FUTURE),
            _POSSIBLE: "ir it",
            _DOUBTFUL: "i ie is ies",
        },
    ),
    (
        VERB,
        "dre",
        {
            _LIKELY: "du due dus dues",
            _POSSIBLE: _combine_stems_and_endings("d", "re s ent ez ais ait") + " d",
        },
    ),
    (VERB, "cevoir", {_SURE: "çois çoit çoivent cevez cevais cevait çu çue çus çues"}),
    (
        VERB,
        "enir",
        {_SURE: "enu enue enus enues", _POSSIBLE: "enir iens ient iennent enait"},
    ),
    (
        VERB,
        "indre",
        {_USUAL: "int inte ints intes", _POSSIBLE: "indre ins ignent ignait"},
    ),
    (VERB, "mettre", {_SURE: "mets met mettent mettez mettais mettait", _USUAL: "mis"}),
    (VERB, "prendre", {_SURE: "prends prend prennent prenez prenais prenait pris"}),
    (
        VERB,
        "uire",
        {_SURE: "uisent uisez uisait", _POSSIBLE: "uire uis uit uite uits uites"},
    ),
    (VERB, "aître", {_SURE: "aît"}),
    (VERB, "crire", {_SURE: "cris crit crite crits crites crivent crivez crivait"}),
    (VERB, "ffrir", {_SURE: "ffert fferte fferts ffertes ffrent ffrez ffrait"}),
    (
        VERB,
        "uvrir",
        {_SURE: "uvert uverte uverts uvertes uvrent uvrez uvrait", _POSSIBLE: "uvre"},
    ),
]

# Irregular forms that the suffix rules do not cover, keyed by lemma.
_IRREGULAR = {
    "acheter": "achète achètes achètent",
    "aller": "vais vas va vont ira irait",
    "an": "ans",
    "au": "aux",
    "avoir": "ai as a avons avez ont avais avait avaient aura aurais aurait ait eu",
    "beau": "bel belle belles",
    "bijou": "bijoux",
    "blanc": "blanche blanches",
    "bon": "bonne bonnes",
    "ce": "cet cette ces",
    "croire": "crois croit croyais cru",
    "de": "du",
    "devoir": "dois doit doivent devais devait devrait dû",
    "dire": "dis dit disent disait dirait",
    "doux": "douce douces",
    "être": "suis es est sommes êtes sont étais était étaient été sera serait soit",
    "faire": "fais fait faite faites font faisait fera ferait",
    "falloir": "faut fallait fallu faudra faudrait",
    "faux": "fausse fausses",
    "gentil": "gentille gentilles",
    "gros": "grosse grosses",
    "le": "la les",
    "long": "longue longues",
    "mon": "ma mes",
    "notre": "nos",
    "nouveau": "nouvel nouvelle nouvelles",
    "nul": "nulle nulles",
    "œil": "yeux",
    "plaire": "plaît plaisent plu",
    "pouvoir": "peux peut peuvent pouvez pouvais pouvait pourra pourrait pu",
    "savoir": "sais sait savent savais savait su",
    "son": "sa ses",
    "tenir": "tiens tient tiennent tenait",
    "ton": "ta tes",
    "tout": "toute toutes tous",
    "un": "une des",
    "valoir": "vaut valent valait",
    "venir": "viens vient viennent venait",
    "vieux": "vieil vieille vieilles",
    "voir": "vois voit voient voyait vu",
    "votre": "vos",
    "vouloir": "veux veut veulent voulais voulait voudrais voulu",
}
_ELIDED = "c d j l m n s t qu jusqu lorsqu presqu puisqu quelqu quoiqu"
# Common words that look inflected but are already lemmas.
_INVARIABLE = """
    ailleurs alors argent assez avis bras café chez colis content côté dans dehors depuis dessous
    dessus différent évident excellent gris hors idée journée malgré moins néanmoins nous plus
    plusieurs poids point puis récent repas sans sens sous souvent tandis toujours transparent
    urgent vous
"""


def get_lemma_exceptions() -> dict[str, str]:
    """Return a form-to-lemma mapping for words that the suffix rules would get wrong."""
    return {
        **{word: word for word in (*_INVARIABLE.split(), *_IRREGULAR)},
        **{
            stem + apostrophe: f"{stem}e"
            for stem in _ELIDED.split()
            for apostrophe in "'’"
        },
        **{
            form: lemma for lemma, forms in _IRREGULAR.items() for form in forms.split()
        },
    }


class SuffixRule(NamedTuple):
    """A rule that derives a candidate lemma by replacing `ending` with `replacement`.

    It only applies to forms of at least `least_length` characters.
    """

    ending: str
    replacement: str
    least_length: int
    word_class: str
    prior: float


def build_suffix_rules() -> list[SuffixRule]:
    """Build all suffix rules, sorted by descending prior and then descending ending length.

    Rules with an empty ending match regardless of the suffix.
    """

    def make_rule(
        ending: str, replacement: str, word_class: str, prior: float
    ) -> SuffixRule:
        min_stem_length = max(0, _MIN_LEMMA_LENGTH[word_class] - len(replacement))
        return SuffixRule(
            ending, replacement, min_stem_length + len(ending), word_class, prior
        )

    inflection_rules = (
        make_rule(ending.strip("-"), replacement, word_class, prior)
        for word_class, replacement, endings_by_prior in _PARADIGMS
        for prior, endings in endings_by_prior.items()
        for ending in endings.split()
    )
    identity_rule = SuffixRule("", "", 0, NOUN, 0.0)
    return sorted(
        [identity_rule, *inflection_rules],
        key=lambda rule: (-rule.prior, -len(rule.ending)),
    )


def readings(form: Column) -> Column:
    """Return the `lemma`, `word_class` and `prior` of each rule matching a lowercase form.

    Candidates are in rule order, highest prior first.
    """
    all_rules = build_suffix_rules()
    rules_by_last_letter = {
        letter: [
            rule._asdict() for rule in all_rules if rule.ending[-1:] in ("", letter)
        ]
        for letter in sorted({rule.ending[-1:] for rule in all_rules})
    }
    fields = "ending string, replacement string, least_length int, word_class string, prior double"
    rule_map = nested_literal(
        rules_by_last_letter, f"map<string, array<struct<{fields}>>>"
    )

    def matches_form(rule: Column) -> Column:
        return form.endswith(rule.ending) & (length(form) >= rule.least_length)

    def apply_rule(rule: Column) -> Column:
        lemma = concat(left(form, length(form) - length(rule.ending)), rule.replacement)
        return struct(
            lemma.alias("lemma"),
            *(rule[name].alias(name) for name in ("word_class", "prior")),
        )

    candidate_rules = coalesce(
        try_element_at(rule_map, right(form, lit(1))), rule_map[""]
    )
    return transform(F.filter(candidate_rules, matches_form), apply_rule)


def guess_lemma(form: Column) -> Column:
    """Return the most likely lemma of a lowercase form, based only on its suffix."""
    return get(readings(form), 0)["lemma"]
