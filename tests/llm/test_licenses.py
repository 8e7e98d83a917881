"""Test license detection and that keyword prefiltering matches a brute-force scan of all rules."""

import random
import re

import pytest
from hypothesis import Phase, find, settings
from hypothesis import strategies as st

from lexiloupe.errors import InvalidSettings
from lexiloupe.llm.license_rules import RULES, parse_rules
from lexiloupe.llm.licenses import scan_licenses
from lexiloupe.llm.queries import document_licenses
from tests.comparing import assert_rows_equal
from tests.llm.made_up import (
    reference_tokenize,
    has_python_operator,
    make_texts_df,
    add_conflicting_columns,
)

FOUNDATION = "as published by the Free Software Foundation; either version"
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software": ["mit"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "The Apache Software License, Version 1.1": ["apache-1.1"],
    "licensed under the GNU General Public License, version 3.": ["gpl-3"],
    f"the GNU General Public License {FOUNDATION} 2 of the License": ["gpl-2"],
    f"the GNU Lesser General Public License {FOUNDATION} 2.1": ["lgpl-2.1"],
    "GNU Library General Public License": ["lgpl"],
    "GNU Affero General Public License v3.0": ["agpl-3"],
    "dual: GPLv2 or BSD 3-Clause": ["bsd-3-clause", "gpl-2"],
    "SPDX-License-Identifier: BSD-2-Clause-Patent": ["bsd-2-clause-patent"],
    "the Mozilla Public License, v. 2.0.": ["mpl-2"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "Creative Commons Attribution-ShareAlike License": ["cc-by-sa"],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "Creative Commons Attribution 4.0 International": ["cc-by"],
    "Creative Commons Attribution - Pas d’Utilisation Commerciale 4.0": ["cc-by-nc"],
    "Attribution - Pas d'Utilisation Commerciale - Pas de Modification": [
        "cc-by-nc-nd"
    ],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "© Moi. Tous droits réservés.": ["all-rights-reserved"],
    "Er kam mit dem Zug, took artistic license and reserved a seat near the Apache.": [],
    "thunder the mit licenses, acc by nc": [],
}


def brute_force_license_scan(text):
    """Try every rule at every word, then compare all detections pairwise to resolve overlaps."""
    words, detections = reference_tokenize(text), []
    for i, word in enumerate(words):
        before = " ".join([*words[:i], ""])
        after = " ".join(["", *words[i + 1 :], ""])
        for rank, rule in enumerate(RULES):
            left = word in rule.keywords and re.search(
                rf"(?<![^ ])(?:{rule.before})\Z", before
            )
            if right := left and re.match(f"(?:{rule.after})(?= )", after):
                span = set(range(i - left[0].count(" "), i + 1 + right[0].count(" ")))
                detections.append((rank, rule, span))

    def is_superseded(rank, rule, span):
        return any(
            other_rule.priority > rule.priority
            or other_rule.priority == rule.priority
            and (span < other_span or span == other_span and other_rank < rank)
            for other_rank, other_rule, other_span in detections
            if span & other_span
        )

    return [
        (
            rule.label,
            rule.priority,
            rule.signature,
            min(span),
            max(span) + 1,
            is_superseded(rank, rule, span),
        )
        for rank, rule, span in detections
    ]


def test_each_notice_matches_only_expected_licenses(spark):
    scanned_df = scan_licenses(make_texts_df(spark, enumerate(NOTICES)))
    assert dict(scanned_df.select("text", "licenses").collect()) == NOTICES
    assert not has_python_operator(scanned_df)


def test_random_notice_fragments_match_brute_force(spark):
    rng = random.Random(10)

    def generate_fragment():
        words = reference_tokenize(rng.choice(list(NOTICES)))
        return " ".join(words[rng.randrange(2) : rng.randint(3, 20)])

    texts = [" ".join(generate_fragment() for _ in range(12)) for _ in range(40)]
    for row in scan_licenses(make_texts_df(spark, enumerate(texts))).collect():
        assert [
            tuple(detection) for detection in row.detections
        ] == brute_force_license_scan(row.text)


def test_rules_are_valid_patterns_over_normalized_tokens():
    assert len({rule.signature for rule in RULES}) == len(RULES) > 200
    for rule in RULES:
        assert re.compile(rule.before) and re.compile(rule.after)
        assert not re.search("[A-Z]", rule.before + rule.after)
        assert all(
            reference_tokenize(keyword) == [keyword] for keyword in rule.keywords
        )
    with pytest.raises(InvalidSettings):
        parse_rules("own name no keyword here")


def test_every_rule_matches_text_generated_from_its_pattern(spark):
    def generate_example(rule) -> str:
        pattern = f"(?:{rule.before}){rule.keywords[0]}(?:{rule.after})".replace(
            "[^ ]", "x"
        )
        strategy = st.from_regex(pattern, fullmatch=True)
        return find(
            strategy, bool, settings=settings(database=None, phases=[Phase.generate])
        )

    for row in scan_licenses(
        make_texts_df(spark, enumerate(map(generate_example, RULES)))
    ).collect():
        assert RULES[row.doc_id].signature in {
            detection.signature for detection in row.detections
        }, row.text


def test_long_rule_matches_and_unbounded_rule_is_rejected(spark):
    rules = parse_rules(f"house text {'word ' * 20}<house>(?: [^ ]+){{0,30}} end")
    docs_df = make_texts_df(spark, [(1, f"{'word ' * 20}house {'x ' * 30}end")])
    assert rules[0].reach == 31 and scan_licenses(docs_df, rules).first().licenses == [
        "house"
    ]
    for unbounded_pattern in (
        "<house>(?: word)+",
        "<house> .*end",
        "<house>(?: a|b){2,}",
    ):
        with pytest.raises(InvalidSettings, match="bound"):
            scan_licenses(docs_df, parse_rules(f"house text {unbounded_pattern}"))


def test_custom_rules_handle_edge_case_rows_and_conflicting_columns(spark):
    rules = parse_rules("house name the <house> LICENSE")
    rows = [(None, None), (1, "…"), (2, "The house licence"), (2, "The house licence")]
    scanned_df = scan_licenses(
        add_conflicting_columns(make_texts_df(spark, rows)), rules
    )
    expected = [(None, 0, []), (1, 1, []), (2, 3, ["house"]), (2, 3, ["house"])]
    assert_rows_equal(scanned_df.select("doc_id", "n_words", "licenses"), expected)
    assert scan_licenses(make_texts_df(spark, [])).count() == 0


def test_report_includes_base_phrases_in_short_and_long_texts(spark, tmp_path):
    rows = [(1, "x CC BY-NC-SA"), (2, ("cc by nc " + "word " * 27) * 5000), (3, None)]
    make_texts_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(
        document_licenses(spark, str(tmp_path)),
        [
            (1, 5, 1, 1, 1, "cc-by-nc", "cc-by-nc,cc-by-nc-sa", 0.9),
            (2, 150_000, 5000, 0, 149_970, "cc-by-nc", "cc-by-nc", 0.9),
            (3, 0, 0, None, None, "", "", 0.0),
        ],
    )
