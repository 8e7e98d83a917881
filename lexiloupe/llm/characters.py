"""Convert texts to NumPy arrays of code points, for operators that run inside Python tasks."""

import enum
import functools
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa


class CharKind(enum.IntEnum):
    """Character classes. Values up to and including `MARK` are word characters."""

    LETTER = 0
    CAPITAL = 1
    MARK = 2
    DIGIT = 3
    SPACE = 4
    PUNCTUATION = 5
    SYMBOL = 6


# Punctuation used in ordinary prose. All other punctuation is classified as a symbol.
_PROSE_PUNCTUATION = ".,;:'\"()-’‘“”„«»–—¿¡、。，"
_KIND_OF_CATEGORY = {
    "L": CharKind.LETTER,
    "M": CharKind.MARK,
    "N": CharKind.DIGIT,
    "Z": CharKind.SPACE,
}


@functools.cache
def _build_kind_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    categories = np.fromiter(map(unicodedata.category, characters), "U2")
    table = np.full(len(categories), CharKind.SYMBOL, np.uint8)
    for major_category, kind in _KIND_OF_CATEGORY.items():
        table[categories.astype("U1") == major_category] = kind
    table[categories == "Lu"] = CharKind.CAPITAL
    table[code_points("\t\n\v\f\r")] = CharKind.SPACE
    table[code_points(_PROSE_PUNCTUATION)] = CharKind.PUNCTUATION
    return table


def code_points(text: str) -> np.ndarray:
    """Return the code points of `text` as a uint32 array."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def classify_code_points(codes: np.ndarray) -> np.ndarray:
    """Return the `CharKind` of each code point."""
    return _build_kind_table().take(codes)


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield the UTF-8 bytes of each text in a batch. Nulls are treated as empty."""
    return (value.as_py() or b"" for value in texts.cast(pa.large_binary()))


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each text in a batch. Nulls are treated as empty, and invalid bytes become U+FFFD."""
    return (encoded.decode(errors="replace") for encoded in iter_utf8_bytes(texts))
