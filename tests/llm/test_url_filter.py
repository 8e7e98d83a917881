"""Tests that the hash-prefix join selects the same URL rules as brute-force matching."""

import hashlib
import itertools
import random
import re

import pytest

from lexiloupe.errors import InvalidSettings
from lexiloupe.llm.recipe import URL_RULES
from lexiloupe.llm.url_filter import drop_blocked, classify_urls
from lexiloupe.session import MAX_BROADCAST_BYTES, create_small_df
from tests.comparing import assert_rows_equal
from tests.llm.made_up import has_python_operator, add_conflicting_columns

CASES = [
    (
        "HTTP://WWW.Example.NET/en/a?b#c",
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?to=http://a.org/fr/", "example.net", "", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("x://É.example.com/de/\n", "É.example.com", "/de/\n", "example.com/de/", "block"),
    ("http://example.com/de", "example.com", "/de", None, "allow"),
    ("http:///en/", "", "/en/", None, "allow"),
    ("example.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_pages_df(spark, rows):
    return create_small_df(spark, rows, "page_id bigint, url string")


def make_rules_df(spark, rows=URL_RULES):
    return create_small_df(spark, rows, "host string, path string, verdict string")


def test_known_urls_with_null_or_duplicate_ids_and_conflicting_columns(spark):
    rows = [(page_id, *case) for case in CASES for page_id in (None, 1, 1)]
    pages_df = add_conflicting_columns(make_pages_df(spark, [row[:2] for row in rows]))
    classified_df = classify_urls(
        pages_df, add_conflicting_columns(make_rules_df(spark))
    )
    assert_rows_equal(classified_df, rows)
    assert not has_python_operator(classified_df)

    allowed_df = drop_blocked(pages_df, make_rules_df(spark))
    assert allowed_df.columns == pages_df.columns
    assert_rows_equal(
        allowed_df.select("page_id", "url"),
        [row[:2] for row in rows if row[-1] == "allow"],
    )


@pytest.mark.parametrize("broadcast_bytes", [1, 1 << 20])
def test_random_rules_match_brute_force(spark, configure, broadcast_bytes):
    configure(MAX_BROADCAST_BYTES, broadcast_bytes)
    rng = random.Random(2)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, ("/" + "".join(rng.choices("x/", k=4)))[: rng.randint(0, 5)]

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(40)
    ]
    pages = [
        (page_id, "s://" + "".join(generate_host_and_path())) for page_id in range(400)
    ]

    def build_expected_row(page_id, url):
        host, path = re.fullmatch("s://([^/]*)(.*)", url).groups()
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        return page_id, url, host, path, rule, verdict

    classified_df = classify_urls(
        make_pages_df(spark, pages), make_rules_df(spark, rules), default="block"
    )
    assert_rows_equal(classified_df, itertools.starmap(build_expected_row, pages))


def test_hash_prefix_collision_is_not_a_match(spark):
    host_by_prefix = {}
    for host in (f"h{n}" for n in itertools.count()):
        colliding_host = host_by_prefix.setdefault(
            hashlib.sha256(f"{host}?/".encode()).digest()[:4], host
        )
        if colliding_host != host:
            break
    pages_df = make_pages_df(
        spark, [(1, f"s://{host}/"), (2, f"s://{colliding_host}/")]
    )
    classified_df = classify_urls(
        pages_df, make_rules_df(spark, [(host, "/", "block")])
    )
    assert_rows_equal(
        classified_df.select("page_id", "verdict"), [(1, "block"), (2, "allow")]
    )


def test_canonicalization_prevents_blocklist_bypass(spark):
    urls = [
        "http://me@Example.net.:80/x",
        "http://example.net",
        "s://" + "a." * 50_000 + "net/",
    ]
    classified_df = classify_urls(
        make_pages_df(spark, enumerate(urls)), make_rules_df(spark), canonical=True
    )
    assert_rows_equal(classified_df.select("rule", "verdict"), [("net/", "block")] * 3)


def test_handles_empty_inputs_and_edge_case_rules(spark):
    page_df = make_pages_df(spark, [(1, "s://a.b")])
    assert classify_urls(make_pages_df(spark, []), make_rules_df(spark)).count() == 0
    assert classify_urls(page_df, make_rules_df(spark, [])).first().verdict == "allow"
    edge_case_rules = [(None, "/", "block"), ("B", None, "allow"), ("b", "", "block")]
    assert classify_urls(page_df, make_rules_df(spark, edge_case_rules)).first()[
        -2:
    ] == ("b", "block")
    with pytest.raises(InvalidSettings):
        classify_urls(page_df, make_rules_df(spark, [("b", "/", None)]))
