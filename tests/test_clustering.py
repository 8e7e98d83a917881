"""Test that cluster assignments are stable under exactly recomputed centroids."""

import numpy as np
import pytest
from lexiloupe.queries.themes import cluster_reviews, cluster_top_terms
from lexiloupe.session import MAX_MODEL_VALUES
from tests import plain
from tests.comparing import assert_rows_equal, collect_rows
from tests.made_up import documents


def assert_clusters_converged(assignments_df, folder: str) -> None:
    docs = plain.documents(folder)
    rows = sorted(collect_rows(assignments_df))
    x = plain.Tfidf.fit(docs, folder).matrix(docs)
    assert [row[0] for row in rows] == [doc["review_id"] for doc in docs]
    assert [row[1:] != (None, None) for row in rows] == x.any(axis=1).tolist()

    x = x[x.any(axis=1)]
    _, clusters, actual_distances = map(
        np.array, zip(*(row for row in rows if row[1] is not None))
    )
    assert set(clusters) == set(range(6))
    distances = np.array(
        [np.linalg.norm(x - x[clusters == k].mean(axis=0), axis=1) for k in range(6)]
    )
    expected_distances = distances[clusters, np.arange(len(x))]
    assert actual_distances == pytest.approx(expected_distances, abs=1e-6)
    assert np.mean(expected_distances <= distances.min(axis=0) + 1e-9) >= 0.99
    assert len(np.unique(x, axis=0)) == len(
        np.unique(np.column_stack([x, clusters]), axis=0)
    )


def test_clusters_converge(spark, folder):
    assert_clusters_converged(cluster_reviews(spark, folder), folder)


def test_top_terms_match_centroid_weights(spark, odd_folder):
    docs = plain.documents(odd_folder)
    tfidf = plain.Tfidf.fit(docs, odd_folder)
    clusters = np.array(
        [row[1] for row in sorted(collect_rows(cluster_reviews(spark, odd_folder)))]
    )
    rows = collect_rows(cluster_top_terms(spark, odd_folder))
    centroids = [tfidf.matrix(docs)[clusters == k].mean(axis=0) for k in range(6)]
    assert len(rows) == 60
    for cluster, rank, term, weight in rows:
        assert weight == pytest.approx(dict(zip(tfidf.idf, centroids[cluster]))[term])
        assert weight == pytest.approx(sorted(centroids[cluster])[-rank])


def test_distributed_clustering_matches_in_memory(spark, odd_folder, configure):
    in_memory_rows = collect_rows(cluster_reviews(spark, odd_folder))
    configure(MAX_MODEL_VALUES, 6 * 20)
    distributed_df = cluster_reviews(spark, odd_folder)
    assert_clusters_converged(distributed_df, odd_folder)
    assert_rows_equal(distributed_df, in_memory_rows)
