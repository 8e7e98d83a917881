"""Tests for Hilbert curve indexing, balanced shard assignment and file skipping."""

import bisect
import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    exp,
    lit,
    nullif,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from lexiloupe.errors import InvalidSettings
from lexiloupe.llm.hilbert import hilbert_index
from lexiloupe.llm.queries import document_shards
from lexiloupe.llm.sharding import assign_shards, write_shards
from lexiloupe.session import create_small_df
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.made_up import has_python_operator, add_conflicting_columns


def collect_and_check_shards(sharded_df) -> dict[int, list]:
    """Collect rows by shard, asserting that slots are consecutive and curve indexes are sorted."""
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert all(a.curve_index <= b.curve_index for a, b in itertools.pairwise(rows))
    shards = defaultdict(list)
    for row in rows:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@pytest.fixture
def skewed(spark, configure):
    """Build heavy-tailed size, date and category columns that are constant in a third of rows."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)

    def skewed_value(salt):
        return when(col("id") % 3 > 0, pmod(xxhash64("id", lit(salt)), 1000)).otherwise(
            0
        )

    return spark.range(3001).select(
        col("id").alias("doc_id"),
        exp(skewed_value(1) / 150).cast("long").alias("size"),
        date_from_unix_date(skewed_value(2)).alias("day"),
        concat(lit("s"), skewed_value(3) % 40).alias("source"),
    )


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, n_axes, bits):
    axes = [shiftright("id", bits * axis) % (1 << bits) for axis in range(n_axes)]
    cells_df = spark.range(1 << bits * n_axes).select(hilbert_index(axes, bits), *axes)
    path = np.array(sorted(collect_rows(cells_df)))
    assert path[:, 0].tolist() == list(range(len(path)))
    assert (np.abs(np.diff(path[:, 1:], axis=0)).sum(axis=1) == 1).all()
    # Unlike a serpentine scan, a Hilbert curve fills each subcube before moving to the next.
    assert np.ptp(path[:, 1:].reshape(-1, 1 << n_axes, n_axes), axis=1).max() == 1


def test_written_shards_are_balanced_and_prunable_on_every_dimension(
    spark, skewed, output
):
    dimensions = ["size", "day", "source"]
    sharded_df = assign_shards(skewed, dimensions, 96)
    assert not has_python_operator(sharded_df)
    assert {len(rows) for rows in collect_and_check_shards(sharded_df).values()} == {
        31,
        32,
    }

    ranges = write_shards(sharded_df, output, dimensions).collect()
    assert_rows_equal(
        spark.read.parquet(output).select(*skewed.columns), collect_rows(skewed)
    )
    for name in dimensions:
        probes = [
            row[0] for row in skewed.filter("doc_id % 30 = 1").select(name).collect()
        ]
        scanned = [
            r[f"min_{name}"] <= probe <= r[f"max_{name}"]
            for r in ranges
            for probe in probes
        ]
        assert np.mean(scanned) < 0.35


def reference_quantile_levels(values: list, bits: int) -> list[int]:
    """Map each value to a quantile bucket by its midrank, with nulls in the lowest bucket."""
    keys = [(value is not None, value or 0) for value in values]
    ranked = sorted(keys)
    rank_sums = (
        bisect.bisect_left(ranked, key) + bisect.bisect_right(ranked, key)
        for key in keys
    )
    return [
        key[0] * (rank_sum << bits) // (2 * len(keys))
        for key, rank_sum in zip(keys, rank_sums)
    ]


def reference_hilbert_curve(bits: int) -> list[tuple[int, int]]:
    """Return 2D cells in Hilbert order by joining four subcurves, reflecting the first and last."""
    if not bits:
        return [(0, 0)]
    half = 1 << bits - 1
    quadrant = reference_hilbert_curve(bits - 1)
    return [
        *((y, x) for x, y in quadrant),
        *((x, y + half) for x, y in quadrant),
        *((x + half, y + half) for x, y in quadrant),
        *((2 * half - 1 - y, half - 1 - x) for x, y in quadrant),
    ]


def test_shard_assignment_matches_brute_force(skewed):
    docs_df = skewed.select("doc_id", nullif("size", lit(2)).alias("size"), "source")
    ids, *dimensions = zip(*collect_rows(docs_df))
    cells = zip(*(reference_quantile_levels(values, bits=4) for values in dimensions))
    ordered = sorted(zip(map(reference_hilbert_curve(4).index, cells), ids))
    shard_sizes = Counter()
    expected = []
    for position, (curve_index, doc_id) in enumerate(ordered):
        shard = position * 7 // len(ids)
        expected.append((doc_id, curve_index, shard, shard_sizes[shard]))
        shard_sizes[shard] += 1
    sharded_df = assign_shards(docs_df, ["size", "source"], 7, bits=4)
    assert_rows_equal(
        sharded_df.select("doc_id", "curve_index", "shard", "slot"), expected
    )


def test_shard_imbalance_is_bounded_by_max_row_weight(skewed):
    shards = collect_and_check_shards(
        assign_shards(skewed, ["source", "size"], 7, weight="size")
    )
    sizes = [[row.size for row in rows] for rows in shards.values()]
    shard_weights = np.array(list(map(sum, sizes)))
    assert list(shards) == list(range(7))
    assert np.abs(shard_weights - shard_weights.mean()).max() <= max(map(max, sizes))


@pytest.mark.parametrize("weight", [None, "size"])
def test_handles_edge_cases_and_conflicting_columns(spark, weight):
    schema = "doc_id bigint, lang string, size bigint"
    rows = [
        (None, None, None),
        (1, None, 5),
        (1, None, 5),
        (2, None, 10**15),
        (3, None, -1),
    ]
    docs_df = add_conflicting_columns(create_small_df(spark, rows, schema))
    sharded_df = assign_shards(docs_df, ["lang", "size"], 16, weight=weight)
    assert set(collect_and_check_shards(sharded_df)) <= set(range(16))
    assert_rows_equal(sharded_df.select("doc_id", "lang", "size"), rows)
    assert (
        assign_shards(
            create_small_df(spark, [], schema), ["lang"], 4, weight=weight
        ).count()
        == 0
    )
    with pytest.raises(InvalidSettings):
        assign_shards(docs_df, [], 4)


def test_document_shards_are_balanced_and_deterministic(
    spark, configure, corpus_folder
):
    report_df = document_shards(spark, corpus_folder)
    sizes = [len(rows) for rows in collect_and_check_shards(report_df).values()]
    assert len(sizes) == 16 and max(sizes) - min(sizes) <= 1
    docs = spark.read.parquet(f"{corpus_folder}/documents.parquet").collect()
    texts = {doc.doc_id: (doc.text or "").encode() for doc in docs}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        report_df.select("doc_id", "size", "text_crc32", "law", "grown_shard"), expected
    )
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_rows_equal(document_shards(spark, corpus_folder), collect_rows(report_df))
