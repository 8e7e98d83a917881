"""Test that row numbering, ranking and lookup joins are exact and use distributed plans."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    floor,
    get,
    lit,
    lpad,
    spark_partition_id,
    trim,
)

from lexiloupe.columns import ID
from lexiloupe.operators import matrix
from lexiloupe.operators.layout import (
    get_latest_rows,
    with_row_number,
    with_prefix_sum,
    get_top_k,
)
from lexiloupe.operators.lookup import LookupTable
from lexiloupe.operators.term_values import DistributedTermValues, zero_values
from lexiloupe.queries import sentiment, text, themes, vectors
from lexiloupe.session import (
    MAX_BROADCAST_BYTES,
    MAX_MODEL_VALUES,
    run_concurrently,
    create_small_df,
)
from lexiloupe.settings import RECOMMENDED
from lexiloupe.sources.scratch import materialize, get_checkpoint_dir
from tests.comparing import assert_rows_equal, collect_rows


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_row_numbers_follow_code_point_order_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    terms = [
        f"{prefix}{n}"
        for prefix in ("a", "Z", "é", "ｚ", "𝒜", "a a")
        for n in range(50)
    ]
    numbered_df = with_row_number(
        create_small_df(spark, zip(terms), "term string"), ["term"], "id"
    )
    assert len(numbered_df.inputFiles()) > 1
    assert_rows_equal(
        numbered_df, [(term, index) for index, term in enumerate(sorted(terms))]
    )


def test_latest_rows_treat_null_as_oldest(spark):
    rows = [
        (1, None, "a"),
        (1, -3, "b"),
        (2, None, "c"),
        (3, 2, "d"),
        (3, 2, "d"),
        (3, 1, "e"),
    ]
    latest_df = get_latest_rows(
        create_small_df(spark, rows, "k int, v int, x string"), ["k"], ["v"]
    )
    assert_rows_equal(latest_df, [(1, -3, "b"), (2, None, "c"), (3, 2, "d")])


def test_top_k_limits_groups_before_shuffle(spark, capsys):
    df = spark.range(100).withColumn("group", col("id") % 2)
    ranked_df = get_top_k(df, [desc("id")], 2, by=["group"])
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", get_query_plan(ranked_df, capsys)
    )
    assert_rows_equal(ranked_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with skewed join keys and its lookup table.

    One matched key, one unmatched key and null each account for a quarter of the rows.
    """
    key = get(array(lit(7), lit(-1), lit(None), "id"), (col("id") % 4).cast("int"))
    df = spark.range(30_000).withColumn("key", key)
    return df, spark.range(20_000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_above_broadcast_limit_matches_regular_join(
    skewed, configure, capsys, how
):
    df, lookup_df = skewed
    lookup = LookupTable.measure(lookup_df, "key")
    assert "SortMergeJoin" not in get_query_plan(lookup.join(df, how), capsys)
    configure(MAX_BROADCAST_BYTES, lookup.n_bytes - 1)
    assert "SortMergeJoin" in get_query_plan(lookup.join(df, how), capsys)
    assert_rows_equal(
        lookup.join(df, how), collect_rows(df.join(lookup_df, "key", how))
    )


@pytest.mark.parametrize("key_bytes", [6, 300])
def test_hot_keys_are_spread_across_partitions(skewed, configure, key_bytes):
    padded_key = lpad(col("key").cast("string"), key_bytes, " ")
    skewed_df, lookup_df = (df.withColumn("key", padded_key) for df in skewed)
    configure(MAX_BROADCAST_BYTES, 5000)
    configure("spark.sql.shuffle.partitions", 12)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    joined_df = LookupTable.measure(lookup_df, "key").join(skewed_df, "left")
    key_partitions_df = joined_df.select(trim("key").alias("key"), spark_partition_id())
    partition_counts = dict(
        collect_rows(
            key_partitions_df.distinct().groupBy("key").count().filter("count > 1")
        )
    )
    assert (
        set(partition_counts) == {"7", "-1", None}
        and min(partition_counts.values()) >= 3
    )


def test_aggregation_reuses_lookup_join_partitioning(skewed, configure, capsys):
    df, lookup_df = skewed
    configure(MAX_BROADCAST_BYTES, 5000)
    pairs_df = df.withColumn("pair", floor(col("id") / 2))
    sums_df = (
        LookupTable.measure(lookup_df, "key")
        .join(pairs_df, by="pair")
        .groupBy("pair")
        .sum("value")
    )
    assert get_query_plan(sums_df, capsys).count("Exchange hashpartitioning(pair") == 1
    assert_rows_equal(
        sums_df,
        collect_rows(pairs_df.join(lookup_df, "key").groupBy("pair").sum("value")),
    )


def test_tfidf_tokenizes_once_above_broadcast_limit(
    spark, odd_folder, configure, capsys
):
    expected = collect_rows(vectors.tfidf_weights(spark, odd_folder))
    configure(MAX_BROADCAST_BYTES, 100)
    weights_df = vectors.tfidf_weights(spark, odd_folder)
    plan = get_query_plan(weights_df, capsys)
    assert plan.count("SortMergeJoin") == plan.count("regexp_extract_all") == 1
    assert_rows_equal(weights_df, expected)


def test_matrix_pass_above_model_limit_does_not_reshuffle_cells(
    spark, data, configure, monkeypatch
):
    configure(MAX_MODEL_VALUES, 1)
    corpus = data.fit(RECOMMENDED)
    written_dfs = []
    original_stored = DistributedTermValues.stored
    monkeypatch.setattr(
        DistributedTermValues,
        "stored",
        lambda v: written_dfs.append(v.table) or original_stored(v),
    )
    values = zero_values(spark, corpus.vectorizer.n_terms, 1)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())

    def count_cells(batch, cells, cell_values):
        return np.array([[len(batch)]]), cell_values + 1

    with matrix.Matrix(materialize(corpus.rows())) as doc_term_matrix:
        for _ in range(2):
            totals, sums = doc_term_matrix.sum_by_term(values, count_cells, 1)
        plan = written_dfs[-1]._jdf.queryExecution().executedPlan().toString()
    plan_parts = plan.partition("FlatMapCoGroupsInArrow")[2].partition(
        "InMemoryTableScan"
    )
    assert plan_parts[1] and "Exchange" not in plan_parts[0]
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids
    assert totals == corpus.vectorizer.n_docs
    frequencies_df = corpus.vectorizer.vocabulary.select("term_id", array("df"))
    assert_rows_equal(sums.table, collect_rows(frequencies_df))


def test_matrix_block_size_is_bounded(spark, configure, monkeypatch):
    configure(MAX_MODEL_VALUES, 1)
    monkeypatch.setattr(matrix, "_CELLS_PER_BLOCK", 100)
    vector_columns = {
        "term_ids": lit([0, 1]).cast("array<bigint>"),
        "weights": lit([0.6, 0.8]),
    }
    df = spark.range(600).toDF(ID).withColumns(vector_columns)

    def get_block_size(batch, cells, cell_values):
        return np.full((1, len(batch)), float(cell_values.size))

    block_sizes_df = matrix.Matrix(df).with_results(
        zero_values(spark, 2, 1), get_block_size, "cells"
    )
    n_rows, (max_cells,) = block_sizes_df.agg(count("*"), F.max("cells")).first()
    assert n_rows == 600 and max_cells < 150


def test_prefix_sum_spans_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    prefix_sums_df = with_prefix_sum(
        spark.range(300), [desc("id")], col("id"), "before"
    )
    assert_rows_equal(prefix_sums_df, [(n, sum(range(n + 1, 300))) for n in range(300)])


def test_tfidf_shuffles_and_tokenizes_documents_once(spark, odd_folder, capsys):
    plan = get_query_plan(vectors.tfidf_weights(spark, odd_folder), capsys)
    assert (
        plan.count("Exchange hashpartitioning") == plan.count("regexp_extract_all") == 1
    )
    assert plan.index("Generate") < plan.index("Exchange hashpartitioning")
    assert "struct<review_id:bigint,titre:string,corps:string>" in plan


@pytest.mark.parametrize(
    "query", [vectors.bag_of_words, sentiment.logistic_l2, themes.nmf_kl]
)
def test_results_use_shared_storage_instead_of_executor_cache(spark, odd_folder, query):
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    result_df = query(spark, odd_folder)
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        odd_folder in file or checkpoint_dir in file for file in result_df.inputFiles()
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_concurrent_jobs_preserve_order_and_propagate_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), range(9)) == list(
        range(9)
    )
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0, 2])
