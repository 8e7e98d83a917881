"""Column expressions that trim, lowercase and tokenise text. Unicode is never normalised."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    collate,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    size,
    transform,
)

# The 29 whitespace code points, including no-break spaces but excluding zero-width spaces.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
SPACE = r"\x09-\x0D\x1C-\x1F\x85\p{Z}"

# Java's \w does not match accented letters, and in Unicode mode it also matches combining marks.
WORD = r"[\p{L}\p{N}_]+"
_WORD_FORM = r"(?<!_)_*+[\p{L}\p{N}][\p{L}\p{N}_]*['’]?"


def _extract_matches(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def concat_texts(*texts: Column | str) -> Column:
    """Join texts with a space and trim the result. Nulls are treated as empty."""
    return btrim(concat_ws(" ", *texts), lit(WHITE_SPACE))


def has_text(*texts: Column | str) -> Column:
    """Return whether any of `texts` contains a non-whitespace character. Never null."""
    return concat_ws("", *texts).rlike(f"[^{SPACE}]")


def lowercase(text: Column | str) -> Column:
    """Apply Unicode's default lowercase mapping. Plain `lower` depends on the system locale."""
    return lower(collate(text, "UNICODE")).cast("string")


def split_on_whitespace(text: Column | str) -> Column:
    """Split text into non-empty, whitespace-delimited tokens."""
    return _extract_matches(text, f"[^{SPACE}]+")


def content_tokens(text: Column | str, stop_words: Sequence[str]) -> Column:
    """Split on whitespace, dropping single-code-point tokens and exact stop word matches."""
    return F.filter(
        _extract_matches(text, f"[^{SPACE}]{{2,}}"),
        lambda token: ~token.isin(*stop_words),
    )


def words(text: Column | str) -> Column:
    """Extract runs of letters, numbers and underscores, the tokens that the vectorisers count."""
    return _extract_matches(text, WORD)


def normalize_word_separators(text: Column | str) -> Column:
    """Replace the separators around `words` with spaces. Null is treated as empty."""
    return regexp_replace(concat_ws("", text), r"[^\p{L} \p{N}_]+", " ")


def extract_word_forms(text: Column | str) -> Column:
    """Extract word forms for lexicon lookup. Elided words keep their apostrophe, as in `l'`."""
    return _extract_matches(text, _WORD_FORM)


def lemma_tokens(text: Column | str) -> Column:
    """Extract word forms and single symbols, such as `€`, in order, dropping punctuation."""
    return _extract_matches(text, rf"{_WORD_FORM}|[^\p{{P}}{SPACE}]")


def tokens_with_punctuation(text: Column | str) -> Column:
    """Tokenise like `lemma_tokens`, but keep punctuation tokens."""
    return _extract_matches(text, f"{WORD}['’]?|[^{SPACE}]")


def is_punctuation(token: Column | str) -> Column:
    """Return whether a token consists only of punctuation."""
    return rlike(token, lit(r"\A\p{P}+\z"))


def ngrams(tokens: Column, n: int) -> Column:
    """Return all n-grams of `tokens` as space-separated strings.

    `tokens` is re-evaluated for each n-gram, so pass a plain column rather than an expression.
    """
    if n == 1:
        return tokens

    def build_ngram(last_token: Column, start: Column) -> Column:
        prefix_parts = (
            (get(tokens, start + offset), lit(" ")) for offset in range(n - 1)
        )
        return concat(*itertools.chain(*prefix_parts), last_token)

    return transform(F.slice(tokens, n, size(tokens)), build_ngram)


def word_count(term: Column | str) -> Column:
    """Count the space-separated words in a term."""
    return octet_length(term) - octet_length(replace(term, lit(" "))) + 1
