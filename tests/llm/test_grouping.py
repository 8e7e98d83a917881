"""Test tiled pairwise comparison, connected components and the Bloom filter."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, count_if

from lexiloupe.llm.components import make_node, connected_components
from lexiloupe.llm.sieve import BloomFilter
from lexiloupe.llm.tiles import compare_within_buckets
from lexiloupe.session import create_small_df
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.made_up import reference_connected_components


def test_tiling_compares_each_pair_once_with_bounded_group_size(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)

    def list_pairs(groups):
        nodes = groups.rows["node"].to_pylist()
        max_group_size = int(np.diff(groups.starts, append=len(nodes)).max())
        pairs = [
            {
                "low": min(node, other),
                "high": max(node, other),
                "largest": max_group_size,
            }
            for node, start, end in zip(nodes, groups.first_partner, groups.end)
            for other in nodes[start:end]
        ]
        schema = pa.schema(dict.fromkeys(["low", "high", "largest"], pa.int64()))
        return pa.RecordBatch.from_pylist(pairs, schema)

    rows = [(n, 0 if n < 150 else n % 9 + 1, n % 3 == 0) for n in range(200)]
    df = create_small_df(spark, rows, "node bigint, bucket int, resting boolean")
    schema = "low bigint, high bigint, largest bigint"
    actual = collect_rows(
        compare_within_buckets(df, ["bucket"], list_pairs, schema, 10, col("resting"))
    )
    pairs = itertools.combinations(rows, 2)
    expected = [(a[0], b[0]) for a, b in pairs if a[1] == b[1] and not (a[2] and b[2])]
    assert Counter(row[:2] for row in actual) == Counter(expected)
    assert max(row[2] for row in actual) < 40


@pytest.mark.parametrize("links_per_group", [40, 10_000])
def test_connected_components_of_chain_star_and_random_edges(spark, links_per_group):
    rng = random.Random(3)
    edges = [
        *((n, n + 1) for n in range(-60, 60)),
        *((999, n) for n in range(900, 999)),
        *((rng.randrange(100, 200), rng.randrange(200, 300)) for _ in range(90)),
        (-60, -59),
        (5000, 5000),
    ]
    endpoints = (make_node(col(name), -col(name)) for name in "ab")
    edges_df = (
        create_small_df(spark, edges, "a bigint, b bigint")
        .select(*endpoints)
        .toDF("node", "other")
    )
    roots_df = connected_components(edges_df, len(edges), links_per_group)
    expected = reference_connected_components(set(itertools.chain(*edges)), edges)
    assert_rows_equal(roots_df.select(-col("serial"), "root.first"), expected.items())


@pytest.mark.usefixtures("salted_joins")
def test_skewed_component_resolves_root_with_salted_joins(spark):
    # Only one edge group contains the edge showing that the hub is not the smallest node.
    edges = [(1, n) for n in range(3000)]
    endpoints = (make_node(col(name), col(name)) for name in "ab")
    edges_df = (
        create_small_df(spark, edges, "a bigint, b bigint")
        .select(*endpoints)
        .toDF("node", "other")
    )
    roots_df = connected_components(edges_df, len(edges), links_per_group=500)
    assert_rows_equal(
        roots_df.select("serial", "root.first"), [(n, 0) for _, n in edges]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = BloomFilter(spark.range(0, 200_000, 4), "id").keep(
        spark.range(200_000)
    )
    n_members, n_passed = filtered_df.agg(
        count_if(col("id") % 4 == 0), count("*")
    ).first()
    assert n_members == 50_000 and n_passed < 50_100
