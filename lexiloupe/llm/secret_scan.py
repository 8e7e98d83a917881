"""Detect credentials using regex patterns and token efficiency.

A BPE vocabulary encodes natural language and code at three or more characters per token, but a
random string at barely more than one. In each run of key-like characters, known digests,
identifiers and words are masked, and any long remaining substring with a low ratio is reported as
a secret. An allowlisted substring therefore never hides an adjacent key. Three fixed regexes
detect additional secrets by format alone.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col

from lexiloupe.columns import require_columns
from lexiloupe.llm.characters import iter_texts
from lexiloupe.llm.vocabulary import count_tokens, load_encoding
from lexiloupe.sources.shipping import ship_package

RANDOM = "random"

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class _SecretPattern(NamedTuple):
    """Detection rule whose last capture group is the secret, at least `min_length` characters."""

    kind: str
    pattern: str
    min_length: int = 0


_SECRET_PATTERNS = (
    _SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
    ),
    _SecretPattern("access", r"(AKIA[A-Z0-9]{12,})"),
    _SecretPattern("hex", r"([0-9a-f]{32,})"),
)
PATTERN_KINDS = tuple(rule.kind for rule in _SECRET_PATTERNS)

_ALLOWLIST_PATTERN = re.compile(
    r"""
    (?<![A-Za-z0-9]) (?:
        (?i: (0x)? ([0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56} | [0-9a-f]{64}
                  | [0-9a-f]{96} | [0-9a-f]{128}) )               # MD5, SHA-1 and SHA-2 digests
      | (?i: md5 [-_] [\w+/-]{22} | sha1 [-_] [\w+/-]{27} | sha256 [-_] [\w+/-]{43}
           | sha384 [-_] [\w+/-]{64} | sha512 [-_] [\w+/-]{86} )  # the same, named, in base 64
      | (?i: [0-9a-f]{8} (-[0-9a-f]{4}){3} -[0-9a-f]{12} )        # UUIDs
      | [0-7] [0-9A-HJKMNP-TV-Z]{25}                              # ULIDs
    ) (?![A-Za-z0-9])
    """,
    re.VERBOSE,
)
# Candidate words, confirmed by their token ratio. Short ones only match between separators.
_WORD_PATTERN = re.compile(
    r"[A-Za-z][a-z]{5,}|[A-Z]{6,}|(?<![^/_-])[A-Za-z]{4,5}(?![^/_-])"
)
_WORD_RATIO = 3
_MASK_CHAR = " "
_CANDIDATE_PATTERN = re.compile(r"[^ /_-](?:[^ ]*[^ /_-])?")
# Components of other identifiers, paths and dates: short single-case words, numbers and separators.
_IDENTIFIER_PART_PATTERN = re.compile(
    r"(?:[A-Z]|(?<![a-z]))[a-z]{3,15}(?![a-z])"
    r"|(?<![^/_-])(?:[A-Z]{1,15}|[a-z]{1,2}|[0-9TZ+]+)(?![^/_-])|[/_-]"
)
_IDENTIFIER_COVERAGE_THRESHOLD = 0.85
_MIN_DISTINCT_CHARS = 8


@dataclass(frozen=True)
class SecretScanner:
    """Finds and redacts secrets in document text.

    A run of at least `min_length` key-like characters is `random` if its characters-per-token
    ratio is below `max_ratio`. Single-case letter runs merge into longer tokens, so they use
    `max_letter_ratio` instead. Tokens are counted with the tiktoken rank file `vocabulary`, which
    defaults to a file in the directory set by the TOKENIZER_DIR environment variable and is only
    read on the driver. An `assign` span covers just the value, or starts at the preceding key name
    if `whole_assignments` is set.
    """

    vocabulary: str | None = None
    min_length: int = 20
    max_ratio: float = 1.9
    max_letter_ratio: float = 2.05
    whole_assignments: bool = False

    def find(self, documents: DataFrame) -> DataFrame:
        """Add `secrets`: (kind, start, end) spans in zero-based code points, end exclusive.

        Spans are sorted by start, then by kind: `assign` (a value assigned to a password, secret,
        token or API key), `access` (an access key id), `hex` (32 or more hex digits) and `random`.
        Spans of the same kind never overlap, and a `random` span is omitted if another covers it.
        Null and empty texts have no spans. An existing `secrets` column is replaced; all rows and
        other columns are preserved, including for empty input.
        """
        encoding = self._share_encoding(documents)

        @arrow_udf("array<struct<kind: string, start: int, end: int>>")
        def find_secrets(texts: pa.Array) -> pa.Array:
            return pa.array(
                [spans for _, spans in self._scan(texts, encoding.value)], _SPANS_TYPE
            )

        return documents.withColumn("secrets", find_secrets(_text_column()))

    def redact(self, documents: DataFrame, mask: str = "[SECRET]") -> DataFrame:
        """Replace each contiguous range of secrets in `text` with `mask`. Nulls are preserved."""
        encoding = self._share_encoding(documents)

        @arrow_udf("string")
        def redact_secrets(texts: pa.Array) -> pa.Array:
            scanned = self._scan(texts, encoding.value)
            masked = (
                mask.join(_iter_text_outside_spans(text, spans)) if spans else None
                for text, spans in scanned
            )
            return pa.array(masked, pa.string())

        return documents.withColumn(
            "text", coalesce(redact_secrets(_text_column()), "text")
        )

    def _share_encoding(self, documents: DataFrame):
        require_columns(documents, "text")
        ship_package(documents.sparkSession)
        return documents.sparkSession.sparkContext.broadcast(
            load_encoding(self.vocabulary)
        )

    def _scan(
        self, texts: pa.Array, encoding: tiktoken.Encoding
    ) -> Iterator[tuple[str, list]]:
        """Yield (text, spans) pairs, using an Arrow prefilter per pattern to skip non-matches."""
        rules = [
            *_SECRET_PATTERNS,
            _SecretPattern(RANDOM, rf"([A-Za-z0-9+/_-]{{{self.min_length},}}={{0,2}})"),
        ]
        encoded = texts.cast(pa.large_binary())
        prefilter_masks = [
            pc.match_substring_regex(encoded, rule.pattern).to_pylist()
            for rule in rules
        ]
        group = 0 if self.whole_assignments else 1
        for text, *match_flags in zip(iter_texts(texts), *prefilter_masks):
            detections = [
                (rule.kind, match.start(group) + start, match.start(group) + end)
                for rule, may_match in zip(rules, match_flags)
                if may_match
                for match in re.finditer(rule.pattern, text, re.ASCII)
                if len(match[1]) >= rule.min_length
                for start, end in self._secret_parts(rule.kind, match[group], encoding)
            ]
            spans, max_end = [], 0
            for kind, start, end in sorted(detections, key=lambda span: span[1]):
                if kind != RANDOM or end > max_end:
                    spans.append((kind, start, end))
                    max_end = max(max_end, end)
            yield text, spans

    def _secret_parts(
        self, kind: str, matched_text: str, encoding: tiktoken.Encoding
    ) -> list[tuple]:
        """Return the full span for a fixed pattern, or the random spans left after masking."""
        if kind != RANDOM:
            return [(0, len(matched_text))]

        def mask_match(match: re.Match) -> str:
            return _MASK_CHAR * len(match[0])

        def mask_if_word(match: re.Match) -> str:
            is_word = len(match[0]) >= _WORD_RATIO * count_tokens(match[0], encoding)
            return mask_match(match) if is_word else match[0]

        masked_text = _WORD_PATTERN.sub(
            mask_if_word, _ALLOWLIST_PATTERN.sub(mask_match, matched_text)
        )
        candidates = _CANDIDATE_PATTERN.finditer(masked_text)
        return [
            candidate.span()
            for candidate in candidates
            if self._is_random(candidate[0], encoding)
        ]

    def _is_random(self, candidate: str, encoding: tiktoken.Encoding) -> bool:
        if (
            len(candidate) < self.min_length
            or len(set(candidate)) < _MIN_DISTINCT_CHARS
        ):
            return False
        if sum(
            map(len, _IDENTIFIER_PART_PATTERN.findall(candidate))
        ) >= _IDENTIFIER_COVERAGE_THRESHOLD * len(candidate):
            return False
        is_single_case = candidate.isalpha() and (
            candidate.islower() or candidate.isupper()
        )
        threshold = self.max_letter_ratio if is_single_case else self.max_ratio
        return len(candidate) < threshold * count_tokens(candidate, encoding)


def _text_column() -> Column:
    return col("text").cast("string")


def _iter_text_outside_spans(
    text: str, spans: list[tuple[str, int, int]]
) -> Iterator[str]:
    """Yield the substrings of `text` before, between and after the sorted `spans`."""
    max_end = spans[0][1]
    yield text[:max_end]
    for _, start, end in spans:
        if start > max_end:
            yield text[max_end:start]
        max_end = max(max_end, end)
    yield text[max_end:]
