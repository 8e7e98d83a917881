"""Token counting and encoding with a public byte-pair encoding (BPE) vocabulary."""

import base64
import os
import re

import tiktoken

from lexiloupe.errors import InvalidSettings

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# The pre-tokenisation pattern that this family of byte-level vocabularies applies before merging.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in piece length, so texts are tokenised in chunks. A chunk ends before a
# word's leading space, a boundary no token crosses, or at the size limit if there is no such space.
_CHUNK_PATTERN = re.compile(r".{1,1024}(?=\Z| \S)|.{1024}", re.DOTALL)


def load_encoding(vocabulary_path: str | None = None) -> tiktoken.Encoding:
    """Load a tiktoken rank file, defaulting to `DEFAULT_VOCABULARY` in the TOKENIZER_DIR directory."""
    if vocabulary_path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise InvalidSettings(
                "name a tiktoken rank file, or its folder in TOKENIZER_DIR"
            )
        vocabulary_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    with open(vocabulary_path, "rb") as rank_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }
    return tiktoken.Encoding(
        "ranks", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def count_tokens(text: str, encoding: tiktoken.Encoding) -> int:
    """Count the tokens in `text`, in time linear in its length."""
    return sum(
        len(encoding.encode_ordinary(match[0]))
        for match in _CHUNK_PATTERN.finditer(text)
    )


def encode_text(text: str, encoding: tiktoken.Encoding) -> list[int]:
    """Encode `text` as token ids, using the same chunking as `count_tokens`."""
    return [
        token_id
        for chunk in _CHUNK_PATTERN.findall(text)
        for token_id in encoding.encode_ordinary(chunk)
    ]
