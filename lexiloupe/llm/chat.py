"""Format conversations as training examples that fit a token budget.

A binary search over prefix sums of token counts finds the longest span of whole turns that fits.
Each subsequent window repeats the system turn and some recent history. Repeated turns are context
only, so each assistant message is covered by the loss mask exactly once.

Texts are shuffled once. A task holds one conversation segment (`stretch`) in memory at a time, and
the segments of a very long conversation are distributed across tasks.
"""

import bisect
import functools
import itertools
import operator
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    floor,
    least,
    lit,
    sequence,
    struct,
    when,
)

from lexiloupe.columns import require_columns
from lexiloupe.errors import InvalidSettings
from lexiloupe.llm.chat_template import TURN_START, Turn
from lexiloupe.llm.records import map_records
from lexiloupe.llm.text import null_to_empty
from lexiloupe.llm.vocabulary import count_tokens, load_encoding
from lexiloupe.operators.layout import with_row_number, repartition_by_size
from lexiloupe.operators.lookup import LookupTable
from lexiloupe.sources.scratch import materialize

SYSTEM = "system"
ASSISTANT = "assistant"

# A turn's start and end markers plus its trailing newline.
_TURN_OVERHEAD_TOKENS = 3
_WINDOW_FIELDS = (
    "first_turn bigint, n_turns int, n_repeated int, is_last boolean, text string, "
    "loss_spans array<struct<start: bigint, end: bigint>>, n_tokens bigint, over_budget boolean"
)


@dataclass(frozen=True)
class ChatBudget:
    """Limits for splitting conversations into windows.

    A window has at most `max_tokens` tokens, counted with the tiktoken rank file `vocabulary`. It
    repeats up to `history_turns` earlier turns totalling at most `history_tokens`, provided they
    leave room for its first new turn. A new window also starts every `stretch_turns` turns.
    """

    max_tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    stretch_turns: int = 1024
    vocabulary: str | None = None

    def __post_init__(self):
        if min(self.max_tokens, self.stretch_turns) < 1 or self.history_tokens < 0:
            raise InvalidSettings(
                f"the budget and the stretch must be positive: {self}"
            )
        if not 0 <= self.history_turns <= self.stretch_turns:
            raise InvalidSettings(
                f"the history must be 0 turns up to a stretch: {self}"
            )


def format_conversations(
    conversations: DataFrame, budget: ChatBudget = ChatBudget()
) -> DataFrame:
    """Split `conversations` (conv_id, turn, role, text) into windows, one row per window.

    `text` contains `n_repeated` context turns followed by `n_turns` new turns, starting at the
    zero-based index `first_turn`. `loss_spans` gives the code point offsets (end exclusive) of the
    new assistant messages. `is_last` marks a conversation's final window. Turns are never
    truncated: if one does not fit alongside the system turn, its window's `n_tokens` exceeds the
    budget and `over_budget` is true.

    The system turn is the first turn, if its role is `system`. Rows are ordered by `turn` (nulls
    last), then by role and text; duplicate rows count as separate turns. A null role or text is
    treated as empty, and all rows with a null id form one conversation. Other columns are dropped,
    and empty input produces no windows.
    """
    require_columns(conversations, "conv_id", "turn", "role", "text")
    message_cols = (
        null_to_empty(col(name).cast("string")).alias(name) for name in Turn._fields
    )
    turns_df = conversations.select(
        struct("conv_id").alias("chat"), "turn", *message_cols
    )
    segmented_df = _assign_segments(turns_df, budget).withColumn(
        "conv_id", col("chat.conv_id")
    )
    segment_keys = ["conv_id", "stretch"]
    sorted_df = repartition_by_size(
        segmented_df.drop("chat"), *segment_keys
    ).sortWithinPartitions(*segment_keys, *_turn_order())
    encoding = conversations.sparkSession.sparkContext.broadcast(
        load_encoding(budget.vocabulary)
    )

    def format_segments(records: Iterator[dict]) -> Iterator[dict]:
        token_counter = functools.partial(count_tokens, encoding=encoding.value)
        for _, rows in itertools.groupby(records, operator.itemgetter(*segment_keys)):
            yield from _format_segment(list(rows), budget, token_counter)

    id_type = conversations.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, {_WINDOW_FIELDS}"
    return map_records(sorted_df.drop("turn"), format_segments, schema)


def _turn_order() -> list[Column | str]:
    return [asc_nulls_last("turn"), *Turn._fields]


def _assign_segments(turns_df: DataFrame, budget: ChatBudget) -> DataFrame:
    """Assign each turn a segment (`stretch`) and copy it to later segments that need it as context.

    Row numbers are only computed for conversations longer than one segment.
    """
    turn_counts_df = (
        turns_df.groupBy("chat").count().filter(col("count") > budget.stretch_turns)
    )
    last_segment = floor((col("count") - 1) / budget.stretch_turns).alias(
        "last_stretch"
    )
    long_chats = LookupTable.measure(
        materialize(turn_counts_df.select("chat", last_segment)), "chat"
    )
    single_segment_cols = {
        "last_stretch": lit(0),
        "stretch": lit(0),
        "is_context": lit(False),
    }
    if not long_chats.n_rows:
        return turns_df.withColumns(single_segment_cols)
    joined_df = long_chats.join(turns_df, "left")
    is_long = col("last_stretch").isNotNull()
    numbered_df = with_row_number(
        joined_df.filter(is_long), ["chat", *_turn_order()], "position"
    )
    first_positions = LookupTable.measure(
        numbered_df.groupBy("chat").agg(F.min("position").alias("first")), "chat"
    )
    position = col("position") - col("first")
    segment = floor(position / budget.stretch_turns)
    last_history_segment = floor(
        (position + budget.history_turns) / budget.stretch_turns
    )
    is_system = (position == 0) & (col("role") == SYSTEM)
    last_context_segment = least(when(~is_system, last_history_segment), "last_stretch")
    exploded_df = first_positions.join(numbered_df).withColumn(
        "stretch", explode(sequence(segment, last_context_segment))
    )
    segmented_df = exploded_df.withColumn("is_context", col("stretch") > segment).drop(
        "position", "first"
    )
    return (
        joined_df.filter(~is_long)
        .withColumns(single_segment_cols)
        .unionByName(segmented_df)
    )


def _format_segment(
    rows: list[dict], budget: ChatBudget, token_counter: Callable[[str], int]
) -> Iterator[dict]:
    """Yield the windows of one segment. Context-only rows must come first in `rows`."""
    rendered_turns = [Turn(row["role"], row["text"]).written() for row in rows]
    token_counts = [
        token_counter(header.removeprefix(TURN_START) + text) + _TURN_OVERHEAD_TOKENS
        for header, text, _ in rendered_turns
    ]
    n_system = int(rows[0]["role"] == SYSTEM)
    n_context = sum(row["is_context"] for row in rows)
    conv_id, segment, last_segment = (
        rows[0][name] for name in ("conv_id", "stretch", "last_stretch")
    )
    n_skipped = segment * budget.stretch_turns - n_context
    if n_skipped and n_context == budget.history_turns:
        # All context rows are history, so the first row is not the conversation's system turn.
        n_system = 0
    for repeated_turns, new_turns in plan_windows(
        token_counts, n_system, n_context, budget
    ):
        parts = [
            part
            for index in (*repeated_turns, *new_turns)
            for part in rendered_turns[index]
        ]
        end_offsets = list(itertools.accumulate(map(len, parts)))
        body_spans = list(zip(end_offsets[0::3], end_offsets[1::3]))[
            len(repeated_turns) :
        ]
        n_tokens = sum(token_counts[index] for index in (*repeated_turns, *new_turns))
        yield {
            "conv_id": conv_id,
            "first_turn": n_skipped + new_turns.start,
            "n_turns": len(new_turns),
            "n_repeated": len(repeated_turns),
            "is_last": segment == last_segment and new_turns.stop == len(rows),
            "text": "".join(parts),
            "loss_spans": [
                span
                for span, index in zip(body_spans, new_turns)
                if rows[index]["role"] == ASSISTANT
            ],
            "n_tokens": n_tokens,
            "over_budget": n_tokens > budget.max_tokens,
        }


def plan_windows(
    token_counts: Sequence[int], n_system: int, start: int, budget: ChatBudget
) -> Iterator[tuple[list[int], range]]:
    """Yield each window's repeated and new turn indices, covering all turns from `start` onwards.

    `token_counts` has one entry per turn. The first `n_system` turns are included in every window.
    """
    prefix_sums = list(itertools.accumulate(token_counts, initial=0))
    available_tokens = budget.max_tokens - prefix_sums[n_system]
    while start < len(token_counts):
        first_new = max(start, n_system)
        min_end = min(first_new + 1, len(token_counts))
        min_token_offset = max(
            prefix_sums[first_new] - budget.history_tokens,
            prefix_sums[min_end] - available_tokens,
        )
        history_start = max(n_system, first_new - budget.history_turns)
        history_start = bisect.bisect_left(
            prefix_sums, min_token_offset, history_start, first_new
        )
        end = max(
            min_end,
            bisect.bisect_right(
                prefix_sums, prefix_sums[history_start] + available_tokens
            )
            - 1,
        )
        yield [*range(min(n_system, start)), *range(history_start, first_new)], range(
            start, end
        )
        start = end
