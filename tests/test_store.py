"""Test output commits, merge-on-read tables and scratch storage."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from lexiloupe.errors import InvalidSettings, NotPublished
from lexiloupe.session import MAX_BROADCAST_BYTES, run_concurrently, create_small_df
from lexiloupe.sources import ledger
from lexiloupe.sources.files import Folder
from lexiloupe.sources.scratch import (
    MAX_SUMMARY_ROWS,
    materialize,
    materialize_summary,
    scratch_scope,
    get_checkpoint_dir,
)
from lexiloupe.sources.store import Store
from tests.comparing import assert_rows_equal, list_data_files
from tests.made_up import documents


def test_written_tables_are_invisible_until_committed(spark, output):
    store = Store(spark, output)
    parts = store.write("numbers", "rows", spark.range(3))
    with pytest.raises(NotPublished, match="unknown or unfinished"):
        store.get("numbers")
    store.commit("numbers", {"rows": parts}, note="é")
    assert store.get("numbers").facts == {"note": "é"}
    assert_rows_equal(store.get("numbers").read("rows"), zip(range(3)))


def test_failed_overwrite_preserves_previous_output(spark, output):
    store = Store(spark, output)
    store.export("numbers", "rows", spark.range(3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        store.export("numbers", "rows", spark.range(3).selectExpr("1 / id AS id"))
    assert_rows_equal(store.get("numbers").read("rows"), zip(range(3)))


def test_replaced_and_uncommitted_folders_are_listed_as_unused(spark, output):
    store, df = Store(spark, output), spark.range(1)
    assert store.unused_folders() == []
    replaced_commit, _ = (store.export("a/stage", "rows", df) for _ in range(2))
    store.commit("b", {"rows": store.write("shared", "rows", df)})
    uncommitted_path = store.folder.locate(store.write("c", "rows", df)[0].path)
    assert store.unused_folders() == [
        *replaced_commit.locations("rows"),
        uncommitted_path,
    ]


def test_detects_missing_data_files(spark, output):
    store = Store(spark, output)
    commit = store.export("numbers", "rows", spark.range(30), signature="a")
    assert store.current("numbers", "a") and not store.current("numbers", "b")
    list_data_files(commit, "rows")[0].unlink()
    assert not store.current("numbers", "a")
    with pytest.raises(NotPublished, match="missing"):
        store.get("numbers")


def test_csv_export_round_trip_is_lossless(spark, output):
    rng = random.Random(1)
    special_tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "é",
        "NA",
        "#",
        "\0",
        "'",
        "👍",
    ]
    texts = [
        None,
        "",
        '""',
        *(
            "".join(rng.choices(special_tokens, k=rng.randrange(6)))
            for _ in range(2000)
        ),
    ]
    commit = Store(spark, output).export(
        "texts", "rows", documents(spark, *texts), "csv"
    )
    assert_rows_equal(commit.read("rows"), enumerate(texts))

    for path in list_data_files(commit, "rows"):
        with path.open(newline="", encoding="utf-8") as file:
            for row in csv.DictReader(file):
                assert row["text"] == (texts[int(row["review_id"])] or "")


def test_compaction_limits_part_count_and_preserves_rows(spark, output, monkeypatch):
    monkeypatch.setattr(ledger, "MAX_PARTS", 2)
    store = Store(spark, output)
    merge_rules = {
        "log": ledger.appended,
        "sums": ledger.SumMergeRule(["k"]),
        "last": ledger.UpsertMergeRule(["k"], ["v"]),
    }
    tables = ledger.MergeOnReadStore(store, "all", **merge_rules)
    batches = [[(1, 5), (2, 1)], [(1, -5)], [], [(2, 7), (3, 1)], [(2, 2)]]
    for batch in batches:
        tables.append(
            dict.fromkeys(merge_rules, create_small_df(spark, batch, "k long, v long"))
        )
    assert {len(parts) for parts in store.get("all").tables.values()} <= {1, 2}
    assert_rows_equal(tables.read("log"), sum(batches, []))
    assert_rows_equal(tables.read("sums"), [(2, 10), (3, 1)])
    assert_rows_equal(tables.read("last"), [(1, 5), (2, 7), (3, 1)])


def test_small_batch_scans_only_matching_key_ranges(spark, output, configure):
    configure("spark.sql.files.maxRecordsPerFile", 1000)
    tables = ledger.MergeOnReadStore(
        Store(spark, output), "all", rows=ledger.UpsertMergeRule(["id"], ["id"])
    )
    tables.replace({"rows": spark.range(-20_000, 20_000).repartition(5)})
    batch_df = create_small_df(spark, [(-19_990,), (7,), (9,), (2**62,)], "id bigint")
    filtered_df = tables.history("rows").filter(
        ledger.build_key_range_filter(batch_df, "id")
    )
    assert sorted(row.id for row in filtered_df.collect()) == [-19_990, 7, 8, 9]
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 3000

    sparse_keys_df = spark.range(-20_000, 20_000, 37)
    assert (
        sparse_keys_df.filter(
            ~ledger.build_key_range_filter(sparse_keys_df, "id")
        ).count()
        == 0
    )


def test_merge_on_read_does_not_shuffle_text_of_unchanged_rows(
    spark, output, configure
):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    schema = "id long, v long, text string"
    base = [(key, 1, "old") for key in (None, 7, *range(100))]
    changes = [
        (3, 2, "edited"),
        (4, 0, "late"),
        *((key, 1, "new") for key in range(100, 200)),
    ]
    expected = [row for row in base + changes if row[:2] not in ((3, 1), (4, 0))]
    tables = ledger.MergeOnReadStore(
        Store(spark, output), "all", rows=ledger.UpsertMergeRule(["id"], ["v"])
    )
    for rows in (base, changes):
        tables.append({"rows": create_small_df(spark, rows, schema)})

    def count_shuffled_text_rows(node) -> int:
        shuffles_text = (
            node.nodeName() == "Exchange" and "text" in node.schema().catalogString()
        )
        n_rows = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_text
            else 0
        )
        children = node.children()
        return n_rows + sum(
            count_shuffled_text_rows(children.apply(n)) for n in range(children.size())
        )

    # The broadcast limit is large enough for the updated keys, but not the inserted keys.
    configure(MAX_BROADCAST_BYTES, 1000)
    merged_df = tables.read("rows")
    assert len(merged_df.collect()) == len(expected)
    assert (
        count_shuffled_text_rows(merged_df._jdf.queryExecution().executedPlan())
        == len(changes) + 2
    )
    assert_rows_equal(merged_df, expected)

    configure(MAX_BROADCAST_BYTES, 10)
    assert_rows_equal(tables.read("rows"), expected)


def test_finds_latest_commit_without_directory_listing(spark, output, monkeypatch):
    writer = Store(spark, output)
    exists_calls = []
    original_exists = Folder.exists
    for number in range(100):
        writer.commit("log", {}, number=number)
    monkeypatch.delattr(Folder, "matches")
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    assert writer.latest("log").facts == {"number": 99} and len(exists_calls) == 1
    assert Store(spark, output).latest("log").version == 100 and len(exists_calls) < 25


@pytest.mark.parametrize("n_rows", [3, MAX_SUMMARY_ROWS + 5])
def test_summary_preserves_rows_and_writes_files_only_above_row_limit(spark, n_rows):
    summary_df = materialize_summary(spark.range(n_rows))
    assert_rows_equal(summary_df, zip(range(n_rows)))
    assert bool(summary_df.inputFiles()) == (n_rows > MAX_SUMMARY_ROWS)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def exists(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    unscoped_df = materialize(spark.range(2))
    with scratch_scope(spark):
        scoped_df = run_concurrently(spark, materialize, [spark.range(2)])[0]
        assert exists(scoped_df)
        assert (
            get_checkpoint_dir(spark).removeprefix("file:") in scoped_df.inputFiles()[0]
        )
    assert exists(unscoped_df) and not exists(scoped_df)


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidSettings, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=spark_context
    )
    assert get_checkpoint_dir(configured_spark) == "hdfs:///shared"
