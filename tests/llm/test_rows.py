"""Test that deduplication and mixing give the same rows under every plan and shuffle little text."""

import pytest
from pyspark.sql.functions import col, create_map, lit

from lexiloupe.llm import rows, sieve
from lexiloupe.llm.mixing import MixBudget, Mixer
from lexiloupe.llm.rows import document_key, deduplicate_by_key
from lexiloupe.session import MAX_BROADCAST_BYTES, create_small_df
from lexiloupe.sources.scratch import materialize
from tests.comparing import assert_rows_equal, collect_rows

SCHEMA = "doc_id bigint, text string, suspect string"
UNIQUE_ROWS = [
    (None, None, "a"),
    (1, "twice", "a"),
    *((n, f"text {n}", None) for n in range(2, 200)),
]
DUPLICATE_ROWS = [
    (None, None, "a"),
    (1, "twice", "b"),
    (2, "another text", "a"),
    (None, "no id", None),
]


@pytest.mark.parametrize(
    ("slot_bits", "capacity", "n_shuffled"),
    [(20, 4, range(6, 7)), (1, 4, range(6, 30)), (20, 3, range(204, 205))],
    ids=["roomy sieve", "tiny sieve", "no sieve"],
)
def test_only_candidate_duplicates_are_shuffled(
    spark, monkeypatch, slot_bits, capacity, n_shuffled
):
    shuffled_counts = []
    original_dedup = rows._one_of_each

    def spy_dedup(packed_df, keys_to_keep):
        shuffled_counts.append(packed_df.count())
        return original_dedup(packed_df, keys_to_keep)

    monkeypatch.setattr(sieve, "_SLOT_BITS", slot_bits)
    monkeypatch.setattr(rows, "SIEVE_CAPACITY", capacity)
    monkeypatch.setattr(rows, "_one_of_each", spy_dedup)
    unique_df, duplicates_df = (
        create_small_df(spark, records, SCHEMA)
        for records in (UNIQUE_ROWS, DUPLICATE_ROWS)
    )
    docs_df = duplicates_df.union(unique_df).repartition(3)
    key = document_key()
    assert_rows_equal(
        deduplicate_by_key(
            docs_df, key, unique_df.select(key), duplicates_df.select(key)
        ),
        UNIQUE_ROWS,
    )
    assert sum(shuffled_counts) in n_shuffled


def mix_and_verify(spark, records):
    """Mix a downsampled and an upsampled source, and check every output row against the plan."""
    docs_df = create_small_df(
        spark, records, "doc_id bigint, source string, text string"
    )
    docs_df = materialize(
        docs_df.withColumn("cut", create_map(lit("id"), "doc_id")).repartition(3)
    )
    weights_df = create_small_df(
        spark, [("web", 1), (None, 4)], "source string, weight int"
    )
    mixer = Mixer(docs_df, seed=3)
    budget = MixBudget(share=1.1)
    planned_rows = collect_rows(
        mixer.plan(weights_df, budget).select("doc_id", "source", "copies")
    )
    mixed_df = mixer.mix(weights_df, budget)
    assert mixed_df.columns == docs_df.columns
    assert_rows_equal(
        mixed_df.select("doc_id", "source", col("cut")["id"]),
        [(n, source, n) for n, source, copies in planned_rows for _ in range(copies)],
    )
    return mixed_df, planned_rows


def test_mixing_distinct_rows_rescans_text_once_without_shuffle(spark):
    records = [(n, "web" if n % 2 else None, "word " * (n % 37)) for n in range(300)]
    mixed_df, planned_rows = mix_and_verify(spark, records)
    assert {copies for *_, copies in planned_rows} == {0, 1, 2}
    plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and plan.count("FileScan") == 2


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 1])
def test_cutoff_within_duplicate_rows_yields_planned_copy_counts(
    spark, configure, broadcast_bytes
):
    configure(MAX_BROADCAST_BYTES, broadcast_bytes)
    records = [(7, "web", "a b c")] * 40 + [(None, None, "a b c")] * 40
    records += [(n, source, "d e f") for n in range(10, 14) for source in ("web", None)]
    _, planned_rows = mix_and_verify(spark, [*records, (20, "web", None)])
    assert {(7, "web", 0), (7, "web", 1), (None, None, 1), (None, None, 2)} <= set(
        planned_rows
    )
