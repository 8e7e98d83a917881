"""Column expressions for tokenising text."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    get,
    lit,
    regexp_count,
    regexp_extract_all,
    transform,
    translate,
)

# Matches runs of digits, a-z and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Matches runs of anything except ASCII whitespace.
_TOKEN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A-Z, so that results do not depend on the Unicode version or locale."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def words(text: Column | str) -> Column:
    """Split text into lowercased words, dropping ASCII punctuation."""
    return regexp_extract_all(ascii_lower(null_to_empty(text)), lit(_WORD), 0)


def token_count(text: Column | str) -> Column:
    """Count the tokens delimited by ASCII whitespace."""
    return regexp_count(null_to_empty(text), lit(_TOKEN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a loop."""
    return get(transform(array(value), lambda x: body(x)), 0)
