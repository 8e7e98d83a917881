"""Test that reports expressible in SQL match their DuckDB reference queries."""

from lexiloupe.llm import queries, queries_sql
from tests.comparing import assert_matches_sql


def test_benchmark_contamination(spark, corpus_folder):
    report_df = queries.benchmark_contamination(spark, corpus_folder)
    assert_matches_sql(report_df, queries_sql.BENCHMARK_CONTAMINATION, corpus_folder)


def test_url_verdicts(spark, corpus_folder):
    report_df = queries.url_verdicts(spark, corpus_folder)
    assert_matches_sql(report_df, queries_sql.URL_VERDICTS, corpus_folder)


def test_common_license_notices(spark, corpus_folder):
    report_df = queries.document_licenses(spark, corpus_folder).drop("labels", "score")
    assert_matches_sql(report_df, queries_sql.COMMON_LICENSE_NOTICES, corpus_folder)
