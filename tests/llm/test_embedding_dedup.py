"""Test that cell-based similarity search has high recall and no false positives vs. brute force."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from lexiloupe.llm.cells import Cells, normalize_rows
from lexiloupe.llm.embedding_dedup import (
    CosineSearchConfig,
    tune_cells_and_probes,
    group_similar_vectors,
)
from lexiloupe.llm.queries import embedding_groups
from lexiloupe.session import create_small_df
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.made_up import reference_connected_components, add_conflicting_columns


def make_vectors_df(spark, rows):
    return create_small_df(
        spark, rows, "vec_id bigint, embedding array<double>, label int"
    )


def brute_force_dedup(vectors, labels):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit @ unit.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit), dtype=bool)
    )
    components = reference_connected_components(
        range(len(unit)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), root, n == root) for n, root in components.items()
    ]


def search(spark, vectors, labels, **options):
    df = make_vectors_df(
        spark, zip(range(len(labels)), vectors.tolist(), labels.tolist())
    )
    return group_similar_vectors(df, "label", CosineSearchConfig(**options))


def around(rng, centers, n_per_center, noise):
    repeated = np.repeat(centers, n_per_center, axis=0)
    return repeated + noise * rng.normal(size=repeated.shape)


@pytest.mark.parametrize("tile_rows", [4096, 12])
def test_dense_clusters_duplicates_and_outliers_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(60, 32))
    vectors = np.vstack(
        [
            around(rng, centers[:1], 300, 0.03),
            around(rng, centers[:1], 40, 0.3),
            around(rng, centers[1:2], 50, 0.0),
            around(rng, centers[2:], 3, 0.05),
            rng.normal(size=(200, 32)),
        ]
    )
    labels = rng.integers(2, size=len(vectors))
    assert_rows_equal(
        search(spark, vectors, labels, tile_rows=tile_rows),
        brute_force_dedup(vectors, labels),
    )


def test_recall_near_similarity_threshold(spark):
    rng = np.random.default_rng(1)
    vectors = around(rng, rng.normal(size=(1500, 64)), 2, 0.26)
    labels = np.zeros(len(vectors), int)
    actual = np.array(
        [row[1] for row in sorted(collect_rows(search(spark, vectors, labels)))]
    )
    expected = np.array([row[1] for row in brute_force_dedup(vectors, labels)])
    assert (actual <= expected).all()
    assert expected.sum() > 1000 and actual.sum() >= 0.97 * expected.sum()


def test_probe_tuning_preserves_recall_with_ten_thousand_cells():
    rng = np.random.default_rng(3)
    sample, tuning_vectors, anchors, offsets = (
        normalize_rows(rng.normal(size=(n, 64))) for n in (20_000, 1000, 5000, 5000)
    )
    cells, probes = tune_cells_and_probes(
        sample.astype(np.float32), tuning_vectors, 10_000, CosineSearchConfig()
    )
    offsets = normalize_rows(
        offsets - anchors * (offsets * anchors).sum(axis=1, keepdims=True)
    )
    cosines = rng.uniform(0.931, 0.94, (len(anchors), 1))
    neighbors = cosines * anchors + np.sqrt(1 - cosines**2) * offsets
    (anchor_cells, _), (neighbor_cells, _) = (
        cells.assign(side, probes) for side in (anchors, neighbors)
    )
    assert len(cells) >= 10_000 and probes > CosineSearchConfig().probes
    assert (
        np.mean([bool(set(a) & set(b)) for a, b in zip(anchor_cells, neighbor_cells)])
        >= 0.95
    )


@pytest.mark.parametrize(("n_cells", "recall"), [(1, 1.0), (10_000, 0.95)])
def test_recall_with_exact_search_and_many_cells(spark, n_cells, recall):
    rng = np.random.default_rng(4)
    vectors = around(rng, rng.normal(size=(1000, 64)), 2, 0.26)
    labels = np.zeros(len(vectors), int)
    rows = sorted(collect_rows(search(spark, vectors, labels, n_cells=n_cells)))
    actual, expected = (
        np.array(result)[:, 1] for result in (rows, brute_force_dedup(vectors, labels))
    )
    assert (actual <= expected).all() and actual.sum() >= recall * expected.sum() > 500


def test_dense_cluster_is_assigned_to_single_cell_core():
    rng = np.random.default_rng(2)
    cluster = normalize_rows(around(rng, rng.normal(size=(1, 64)), 500, 0.05))
    sample = rng.permutation(
        np.vstack([cluster, normalize_rows(rng.normal(size=(1000, 64)))])
    )
    cells, in_core = Cells.fit(sample, 40, 0.93).assign(cluster, probes=3)
    assert in_core.all() and len(np.unique(cells)) == 1


def test_invalid_and_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    unmatched = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, 100)]
    unmatched += [(50, [1.0, 0.0], None), (51, [1.0, 0.0], None), (52, [1.0, 0.0], 2)]
    matched = [(3, [1e200, 0.0], 1), (3, [1e200, 0.0], 1), (None, [1e-200, 1e-202], 1)]
    higher_dim = [
        (8, [1.0, 0.0, 0.0], 1),
        (9, [1.0, 0.0, 0.1], 1),
        (10, [1.0, 0.0, 0.0, 0.0], 1),
    ]
    df = add_conflicting_columns(
        make_vectors_df(spark, unmatched + matched + higher_dim)
    )
    expected = [(3, 2, 3, True), (3, 2, 3, True), (None, 2, 3, False)]
    expected += [(8, 1, 8, True), (9, 1, 8, False), (10, 0, 10, True)]
    expected += [(n, 0, n, True) for n, *_ in unmatched]
    assert_rows_equal(group_similar_vectors(df, "label"), expected)


@pytest.mark.usefixtures("salted_joins")
def test_skewed_duplicates_and_null_vectors_span_multiple_partitions(spark):
    rows = [(n, [1.0, 2.0] if n % 2 else None, 0) for n in range(6000)]
    groups_df = group_similar_vectors(make_vectors_df(spark, rows), "label")
    actual = collect_rows(
        groups_df.select("vec_id", "n_links", "component_id", spark_partition_id())
    )
    expected = [(n, 2999, 1) if n % 2 else (n, 0, n) for n, *_ in rows]
    assert sorted(row[:3] for row in actual) == expected
    for parity in (0, 1):
        assert (
            len({partition_id for n, *_, partition_id in actual if n % 2 == parity}) > 1
        )


def test_empty_and_single_row_tables(spark):
    assert group_similar_vectors(make_vectors_df(spark, [])).count() == 0
    assert_rows_equal(
        group_similar_vectors(make_vectors_df(spark, [(1, [2.0], None)])),
        [(1, 0, 1, True)],
    )


def test_report_matches_brute_force(spark, sample_folder, tmp_path):
    rows = sorted(
        collect_rows(spark.read.parquet(f"{sample_folder}/embeddings.parquet"))
    )
    _, vectors, labels = map(np.array, zip(*rows))
    # The sample has no similar pairs, so add two synthetic near-duplicates of every fifth vector.
    duplicates = around(np.random.default_rng(5), vectors[::5], 2, 0.1 * vectors.std())
    vectors = np.vstack([vectors, duplicates])
    labels = np.append(labels, labels[::5].repeat(2))
    df = make_vectors_df(
        spark, zip(range(len(labels)), vectors.tolist(), labels.tolist())
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = brute_force_dedup(vectors, labels)
    assert sum(row[1] for row in expected) == 3 * len(duplicates)
    assert sorted(collect_rows(embedding_groups(spark, str(tmp_path)))) == expected
