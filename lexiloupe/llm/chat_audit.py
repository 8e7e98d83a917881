"""Audit formatted chat windows to verify that each turn and loss target appears exactly once."""

import hashlib
import itertools
import operator
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from lexiloupe.columns import require_columns
from lexiloupe.llm.chat_template import parse_turns, unescape
from lexiloupe.llm.records import iter_chunks, map_records
from lexiloupe.operators.layout import repartition_by_size

_INPUT_COLUMNS = (
    "conv_id",
    "first_turn",
    "n_turns",
    "n_repeated",
    "is_last",
    "text",
    "loss_spans",
)
_SUMMARY_SCHEMA = (
    "n_turns: bigint, turns_sha256: string, loss_chars: bigint, loss_sha256: string, "
    "formatted_chars: bigint, n_windows: bigint"
)
_MAX_BUFFERED_WINDOWS = 1024
_get_conv_id = operator.itemgetter("conv_id")


def summarize_windows(windows: DataFrame) -> DataFrame:
    """Compute checksums and counts per `conv_id`, regardless of row order and partitioning.

    `turns_sha256` hashes the role and text, each followed by a newline, of the `n_turns`
    non-repeated turns. `loss_sha256` hashes the `loss_chars` unescaped characters covered by the
    loss mask. `formatted_chars` is the total text length of the `n_windows` windows.

    Conversations whose windows are contiguous and ordered within a partition are summarized
    map-side. Only the remaining windows are shuffled. Because SHA-256 is sequential, each of those
    conversations is streamed through a single task, with one batch in memory at a time.
    """
    require_columns(windows, *_INPUT_COLUMNS)
    windows = windows.select(*_INPUT_COLUMNS)
    id_type = windows.schema["conv_id"].dataType.simpleString()
    output_schema = f"conv_id {id_type}, summary struct<{_SUMMARY_SCHEMA}>"
    partial_schema = f"{output_schema}, part {windows.schema.simpleString()}"
    partial_df = map_records(windows, _summarize_complete_conversations, partial_schema)
    sorted_df = repartition_by_size(partial_df, "conv_id").sortWithinPartitions(
        "conv_id", "part.first_turn"
    )
    return map_records(
        sorted_df, _summarize_remaining_conversations, output_schema
    ).select("conv_id", "summary.*")


def _summarize_complete_conversations(windows: Iterator[dict]) -> Iterator[dict]:
    for conv_id, group in itertools.groupby(windows, _get_conv_id):
        for chunk in iter_chunks(group, _MAX_BUFFERED_WINDOWS):
            expected_starts = itertools.accumulate(
                (window["n_turns"] for window in chunk), initial=0
            )
            if chunk[-1]["is_last"] and all(
                w["first_turn"] == n for w, n in zip(chunk, expected_starts)
            ):
                yield {"conv_id": conv_id, "summary": _compute_summary(chunk)}
            else:
                yield from ({"conv_id": conv_id, "part": window} for window in chunk)


def _summarize_remaining_conversations(records: Iterator[dict]) -> Iterator[dict]:
    groups = itertools.groupby(
        records, lambda record: (record["conv_id"], record["part"] is None)
    )
    for (conv_id, is_summarized), group in groups:
        if is_summarized:
            yield from group
        else:
            yield {
                "conv_id": conv_id,
                "summary": _compute_summary(record["part"] for record in group),
            }


def _compute_summary(windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for window in windows:
        formatted_text = window["text"]
        for role, text in parse_turns(formatted_text)[window["n_repeated"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in window["loss_spans"]:
            target = unescape(formatted_text[span["start"] : span["end"]])
            loss_hash.update(target.encode())
            loss_chars += len(target)
        formatted_chars += len(formatted_text)
        n_windows += 1
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
        "n_windows": n_windows,
    }
