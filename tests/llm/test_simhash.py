"""Tests for SimHash fingerprints and near-duplicate groups against brute-force references."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id

from lexiloupe.llm.bit_slices import find_hamming_pairs
from lexiloupe.llm.components import make_node
from lexiloupe.llm.queries import simhash_groups
from lexiloupe.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    group_near_duplicates,
    build_fingerprint_edges,
)
from lexiloupe.session import create_small_df
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.made_up import (
    reference_connected_components,
    generate_text,
    make_texts_df,
    add_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2)) if words
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    bit_counts = [
        int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_duplicate_groups(fingerprints: dict, radius: int = 3) -> dict:
    pairs = itertools.combinations(fingerprints.items(), 2)
    edges = [
        (a, b) for (a, x), (b, y) in pairs if ((x ^ y) % 2**64).bit_count() <= radius
    ]
    return reference_connected_components(fingerprints, edges)


def generate_clustered_fingerprints(
    rng: random.Random, size: int, max_flips: int
) -> np.ndarray:
    """Generate signed fingerprints by flipping random bits of three cluster centres."""
    centres = [rng.getrandbits(64) for _ in range(3)]
    flips = (rng.sample(range(64), rng.randint(0, max_flips)) for _ in range(size))
    fingerprints = [
        rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in flips
    ]
    return np.array(fingerprints, np.uint64).view(np.int64)


@settings(max_examples=40, deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 200), st.integers(0, 9))
def test_hamming_pairs_match_brute_force(seed, size, radius):
    rng = random.Random(seed)
    fingerprints = generate_clustered_fingerprints(rng, size, 6)
    starts, ends = np.sort(
        [[rng.randint(0, size) for _ in fingerprints] for _ in range(2)], axis=0
    )
    actual = [
        pair
        for batch in find_hamming_pairs(fingerprints, starts, ends, radius)
        for pair in zip(*batch)
    ]
    assert actual == [
        (i, j)
        for i in range(size)
        for j in range(starts[i], ends[i])
        if (int(fingerprints[i] ^ fingerprints[j]) % 2**64).bit_count() <= radius
    ]


@pytest.mark.parametrize(("radius", "tile_rows"), [(3, 8192), (3, 16), (5, 50)])
def test_large_buckets_preserve_connected_components(spark, radius, tile_rows):
    fingerprints = set(
        generate_clustered_fingerprints(random.Random(4), 900, 7).tolist()
    )
    nodes_df = create_small_df(spark, zip(fingerprints), "bits bigint").select(
        make_node(lit(0), col("bits"))
    )
    edges_df = build_fingerprint_edges(nodes_df, SimHashConfig(3, radius, tile_rows))
    edges = collect_rows(edges_df.select("node.serial", "other.serial"))
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_duplicate_groups(dict(zip(fingerprints, fingerprints)), radius)


def test_simhash_groups_match_brute_force(spark, corpus_folder):
    docs_df = spark.read.parquet(f"{corpus_folder}/documents.parquet").select(
        "doc_id", "text"
    )
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in collect_rows(docs_df)
    }
    groups = reference_duplicate_groups(fingerprints)
    expected = [
        (
            doc_id,
            f"{fingerprints[doc_id]:016x}",
            groups[doc_id],
            groups[doc_id] == doc_id,
        )
        for doc_id in fingerprints
    ]
    assert_rows_equal(simhash_groups(spark, corpus_folder), expected)
    assert len(set(groups.values())) < len(groups)


def test_handles_edge_cases_and_conflicting_columns(spark):
    long_text = generate_text(random.Random(5), 80_000)
    rows = [
        (5, None, 5),
        (6, " \t", 5),
        (7, "Two\x0bWORDS", 7),
        (7, "Two\x0bWORDS", 7),
        (None, "two words", 7),
        (8, "two\xa0words", 8),
        (None, "a text of its own", None),
        (2, long_text, 1),
        (1, f"{long_text} and one more line", 1),
    ]
    docs_df = add_conflicting_columns(make_texts_df(spark, [row[:2] for row in rows]))
    signed_fingerprints = [
        (reference_fingerprint(text) + 2**63) % 2**64 - 2**63 for _, text, _ in rows
    ]
    expected = [
        (doc_id, value, group_id, doc_id == group_id)
        for (doc_id, _, group_id), value in zip(rows, signed_fingerprints)
    ]
    assert_rows_equal(group_near_duplicates(docs_df), expected)

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), [rows[i][:2] for i in (0, 2, 5, 6, 8)]
    )


@pytest.mark.usefixtures("salted_joins")
def test_skewed_duplicate_group_is_salted_across_partitions(spark):
    rows = [
        (n, "one text again and again" if n % 2 else f"text {n}") for n in range(6000)
    ]
    groups_df = group_near_duplicates(make_texts_df(spark, rows))
    actual = collect_rows(
        groups_df.select("doc_id", "component_id", spark_partition_id())
    )
    assert sorted(row[:2] for row in actual) == [
        (n, 1 if n % 2 else n) for n, _ in rows
    ]
    assert (
        len({partition_id for _, group_id, partition_id in actual if group_id == 1}) > 1
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_texts_df(spark, [])).count() == 0
