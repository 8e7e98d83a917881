"""Test secret detection by pattern and by token efficiency. All credentials here are fake."""

import hashlib
import random
import re
import string

import pytest

from lexiloupe.errors import InvalidSettings
from lexiloupe.llm.queries import document_secrets
from lexiloupe.llm.secret_scan import SecretScanner
from lexiloupe.llm.vocabulary import load_encoding
from tests import plain
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.made_up import make_texts_df, add_conflicting_columns

# Fake credentials, for testing only.
RANDOM_KEY = "q7Zk2VxP9mWb4RtY8nLc3JhD"
ACCESS_KEY = "AKIA" + "MADEUP0123456789"
ALPHANUMERIC_CHARS = string.ascii_letters + string.digits

NON_SECRETS = [
    "AbstractSingletonProxyFactoryBean",
    "get_user_account_settings_v2",
    "MAX_RETRY_COUNT_FOR_HTTP2",
    "usr/lib/x86_64-linux-gnu/libssl",
    "Donaudampfschifffahrtsgesellschaft",
    "123e4567-e89b-12d3-a456-426614174000",
    "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
    "D41D8CD98F00B204E9800998ECF8427E",
    "20240131120000123456789",
    "-" * 40,
]


def reference_secret_spans(text: str) -> list[tuple[str, int, int]]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        *(
            ("assign", *m.span())
            for m in re.finditer(assign_pattern, text, re.I | re.A)
            if len(m[2]) >= 8
        ),
        *(
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 16
        ),
        *(
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 32
        ),
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts) -> list[list[tuple]]:
    scanned_df = (
        SecretScanner().find(make_texts_df(spark, enumerate(texts))).orderBy("doc_id")
    )
    return [[tuple(span) for span in row.secrets] for row in scanned_df.collect()]


def test_report_matches_reference_regexes_on_random_fragments(
    spark, sample_folder, tmp_path
):
    rng = random.Random(8)
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "toKen",
        "ſecret",
        "=",
        " : ",
        "'",
        '"',
        " ",
        "😀é",
    ]
    fragments += ["AKIA", "ABCDEF", "0123456789abcdef", "x", "\n", "token=abc"]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)] + [None, ""]
    texts += [row["text"] for row in plain.table(sample_folder, "documents")]
    make_texts_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def build_expected_row(doc_id, text):
        spans = reference_secret_spans(text or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            [span[0] for span in spans].count(kind)
            for kind in ("assign", "access", "hex")
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    for *row, spans in collect_rows(document_secrets(spark, str(tmp_path))):
        pattern_spans = ",".join(
            span for span in spans.split(",") if not span.startswith("random")
        )
        assert (*row, pattern_spans) == build_expected_row(row[0], texts[row[0]])


def test_report_assignment_span_starts_at_key_name(spark, tmp_path):
    make_texts_df(spark, [(1, f"é Token = '{'0f' * 16}'")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spans = "assign:2:43,hex:11:43"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    assert_rows_equal(
        document_secrets(spark, str(tmp_path)), [(1, 1, 0, 1, digest, spans)]
    )


def test_detects_random_strings_but_not_identifiers_or_digests(spark):
    rng = random.Random(9)
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=rng.randint(20, 60))) for _ in range(200)]
    spans_per_text = collect_secret_spans(
        spark, [f"😀 {candidate}." for candidate in [*NON_SECRETS, *keys]]
    )
    assert not any(spans_per_text[: len(NON_SECRETS)])
    detected = [
        [("random", 2, 2 + len(key))] == spans
        for key, spans in zip(keys, spans_per_text[-200:])
    ]
    assert sum(detected) >= 195


@pytest.mark.parametrize(
    ("before", "alphabet", "length"),
    [
        ("", ALPHANUMERIC_CHARS, 24),
        (
            "https://hooks.example.com/services/incoming/notifications/",
            ALPHANUMERIC_CHARS,
            24,
        ),
        ("production_service_account_", ALPHANUMERIC_CHARS, 24),
        ("123e4567-e89b-12d3-a456-426614174000/", ALPHANUMERIC_CHARS, 32),
        ("sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU/", ALPHANUMERIC_CHARS, 32),
        ("", string.ascii_lowercase, 32),
        ("", string.ascii_uppercase, 32),
    ],
)
def test_key_is_redacted_despite_benign_prefix(spark, before, alphabet, length):
    rng = random.Random(10)
    texts = [
        f"{before}{''.join(rng.choices(alphabet, k=length))} end" for _ in range(200)
    ]
    redacted_df = SecretScanner().redact(
        make_texts_df(spark, enumerate(texts)), mask="*"
    )
    assert sum(text == f"{before}* end" for _, text in collect_rows(redacted_df)) >= 190


def test_secret_at_end_of_long_text_is_reported_once(spark):
    (spans,) = collect_secret_spans(
        spark, [f"{'word ' * 400_000}{'z' * 200_000} token: {RANDOM_KEY}"]
    )
    assert spans == [("assign", 2_200_008, 2_200_032)]


def test_redaction_handles_edge_case_rows_and_conflicting_columns(spark):
    secret_text = f"é secret='{'0f' * 20}' or {ACCESS_KEY}, {RANDOM_KEY}"
    docs_df = add_conflicting_columns(
        make_texts_df(
            spark, [(None, None), (1, ""), (2, secret_text), (2, secret_text)]
        )
    )
    redacted_df = SecretScanner().redact(docs_df, mask="*")
    assert redacted_df.columns == docs_df.columns
    masked_row = (2, "é secret='*' or *, *")
    assert_rows_equal(
        redacted_df.select("doc_id", "text"),
        [(None, None), (1, ""), masked_row, masked_row],
    )
    assert SecretScanner().find(docs_df).filter("size(secrets) = 4").count() == 2
    assert SecretScanner().find(make_texts_df(spark, [])).count() == 0


def test_missing_vocabulary_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(InvalidSettings, match="TOKENIZER_DIR"):
        load_encoding()
