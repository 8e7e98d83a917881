"""Tokenize formatted chat windows into input ids and labels for training."""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import tiktoken
from pyspark.sql import DataFrame

from lexiloupe.columns import require_columns
from lexiloupe.errors import InvalidSettings
from lexiloupe.llm.chat_template import TURN_END, TURN_START
from lexiloupe.llm.records import map_records
from lexiloupe.llm.vocabulary import encode_text, load_encoding

# Conventional label value for tokens excluded from the cross-entropy loss.
IGNORE_INDEX = -100

_INPUT_COLUMNS = ("conv_id", "first_turn", "text", "loss_spans")


@dataclass(frozen=True)
class ChatTokens:
    """Configuration for tokenizing chat windows.

    `vocabulary` is a tiktoken rank file and should match the one used for the token budget.
    `marker_ids` are the turn start and end token ids, and default to the first two ids after the
    vocabulary. If `learn_to_stop` is set, the end marker of a target turn is included in the loss.
    """

    vocabulary: str | None = None
    marker_ids: tuple[int, int] | None = None
    learn_to_stop: bool = True


def tokenize_windows(
    windows: DataFrame, config: ChatTokens = ChatTokens()
) -> DataFrame:
    """Return `conv_id`, `first_turn`, `input_ids` and `labels` for each window, without a shuffle.

    The length of `input_ids` equals the window's `n_tokens`, and marker ids are only assigned to
    the template's own markers. A label equals the input id at the same position if that token
    overlaps a loss span, and `IGNORE_INDEX` otherwise.

    Null text produces no tokens, and null spans produce no targets. Duplicate rows each produce an
    example. Other columns are dropped, and empty input returns an empty DataFrame.
    """
    require_columns(windows, *_INPUT_COLUMNS)
    encoding = load_encoding(config.vocabulary)
    start_id, end_id = config.marker_ids or (encoding.n_vocab, encoding.n_vocab + 1)
    if start_id == end_id or min(start_id, end_id) < encoding.n_vocab:
        raise InvalidSettings(
            f"the markers need two different ids from {encoding.n_vocab} up"
        )
    newline_id = encoding.encode_single_token("\n")
    broadcast_encoding = windows.sparkSession.sparkContext.broadcast(encoding)

    def build_example(window: dict) -> dict:
        target_starts = {span["start"] for span in window["loss_spans"] or ()}
        input_ids = []
        labels = []
        for text_start, header_ids, body_ids in _encode_turns(
            window["text"] or "", broadcast_encoding.value
        ):
            turn_ids = [start_id, *header_ids, *body_ids, end_id, newline_id]
            target_ids = []
            if text_start in target_starts:
                target_ids = [*body_ids, end_id] if config.learn_to_stop else body_ids
            input_ids += turn_ids
            labels += [IGNORE_INDEX] * (1 + len(header_ids)) + target_ids
            labels += [IGNORE_INDEX] * (len(input_ids) - len(labels))
        return window | {"input_ids": input_ids, "labels": labels}

    id_type = windows.schema["conv_id"].dataType.simpleString()
    schema = (
        f"conv_id {id_type}, first_turn bigint, input_ids array<int>, labels array<int>"
    )
    return map_records(
        windows.select(*_INPUT_COLUMNS),
        lambda records: map(build_example, records),
        schema,
    )


def _encode_turns(
    formatted_text: str, encoding: tiktoken.Encoding
) -> Iterator[tuple[int, list[int], list[int]]]:
    """Yield (text start offset, header token ids, body token ids) for each turn.

    The role and text are tokenized together, as they are at inference time, so a token may span
    both the newline after the role and the start of the text. Such a token belongs to the body.
    """
    end = 0
    for turn in formatted_text.split(TURN_START)[1:]:
        start = end + len(TURN_START)
        end = start + len(turn)
        # Serialized roles are ASCII, so this length is the same in bytes and code points.
        header_length = turn.index("\n") + 1
        token_ids = encode_text(turn.removesuffix(f"{TURN_END}\n"), encoding)
        token_lengths = map(
            len, encoding.decode_tokens_bytes(token_ids[:header_length])
        )
        n_header_tokens = sum(
            offset <= header_length for offset in itertools.accumulate(token_lengths)
        )
        yield start + header_length, token_ids[:n_header_tokens], token_ids[
            n_header_tokens:
        ]
