"""Serialize and parse chat turns using the ChatML template.

    <|im_start|>role
    text<|im_end|>

Serialized roles and texts never contain `<|`, so they cannot inject these markers or any other
special token.
"""

import re
from typing import NamedTuple
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_ESCAPE_PATTERN = re.compile(r"<(?=\\*+\|)")
_UNESCAPE_PATTERN = re.compile(r"<\\(?=\\*+\|)")


class Turn(NamedTuple):
    """A single chat message: the speaker's role and the message text."""

    role: str
    text: str

    def written(self) -> tuple[str, str, str]:
        """Serialize the turn as (start marker with role, escaped text, end marker)."""
        return f"{TURN_START}{quote(self.role)}\n", escape(self.text), f"{TURN_END}\n"


def escape(text: str) -> str:
    """Insert a backslash after each `<` that is followed by zero or more backslashes and a `|`."""
    return _ESCAPE_PATTERN.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Remove the backslashes inserted by `escape`."""
    return _UNESCAPE_PATTERN.sub("<", text)


def parse_turns(formatted_text: str) -> list[Turn]:
    """Parse ChatML text into a list of turns."""
    parts = (turn.partition("\n") for turn in formatted_text.split(TURN_START)[1:])
    return [
        Turn(unquote(role), unescape(text.removesuffix(f"{TURN_END}\n")))
        for role, _, text in parts
    ]
