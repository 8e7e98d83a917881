"""Tests for the collocation, chat and manifest CLI commands. Data is synthetic."""

import json

from lexiloupe.llm.cli import CHAT_EXAMPLES, COLLOCATIONS, VERIFICATION, main
from lexiloupe.session import create_small_df
from lexiloupe.sources.store import Store
from tests.comparing import assert_rows_equal


def write_table(spark, path, rows, schema: str) -> str:
    create_small_df(spark, rows, schema).write.parquet(str(path))
    return str(path)


def test_collocations_command_commits_phrases_and_options(spark, tmp_path, output):
    rows = [("en", f"Ice cream, order {n}") for n in range(3)]
    table_path = write_table(
        spark, tmp_path / "documents", rows, "lang string, text string"
    )
    assert main(["collocations", table_path, output, "--max-words", "1"]) == 1
    assert main(["collocations", table_path, output, "--min-count", "3"]) == 0
    record = Store(spark, output).get(COLLOCATIONS)
    assert record.facts["min_count"] == 3
    assert_rows_equal(
        record.read("phrases").select("rank", "phrase", "count"), [(1, "ice cream", 3)]
    )


def test_chat_command_commits_text_and_token_ids(spark, tmp_path, output):
    rows = [
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "Hello"),
        (2, 0, "user", "on and " * 50),
    ]
    schema = "conv_id bigint, turn int, role string, text string"
    table_path = write_table(spark, tmp_path / "chats", rows, schema)
    assert main(["chat", table_path, output, "--max-tokens", "40"]) == 0
    record = Store(spark, output).get(CHAT_EXAMPLES)
    joined_df = record.read("windows").join(
        record.read("examples"), ["conv_id", "first_turn"]
    )
    assert_rows_equal(
        joined_df.selectExpr("conv_id", "n_tokens = size(labels)"),
        [(1, True), (2, True)],
    )
    assert record.facts["n_over_budget"] == 1


def test_verify_command_passes_until_table_is_modified(spark, tmp_path, output, capsys):
    rows = [(n, "web", "text") for n in range(5)]
    schema = "page int, site string, html string"
    table_path = write_table(spark, tmp_path / "pages", rows, schema)
    manifest_path = f"{tmp_path}/manifest"
    column_args = ["--fields", "page", "html", "--id", "page", "--group", "site"]
    assert main(["seal", table_path, manifest_path, *column_args]) == 0
    root_hash = json.loads(capsys.readouterr().out)["root"]
    assert main(["verify", table_path, manifest_path, output, "--root", root_hash]) == 0
    assert main(["verify", table_path, manifest_path, output, "--root", "0" * 64]) == 1

    modified_path = write_table(
        spark, tmp_path / "moved", [(0, "news", "text"), *rows[1:]], schema
    )
    assert main(["verify", modified_path, manifest_path, output]) == 1
    record = Store(spark, output).get(VERIFICATION)
    assert record.facts == {"changed": 1}
    assert_rows_equal(record.read("differences"), [(0, 1, 1, "changed")])
