"""Test that every query with a SQL equivalent returns the same rows as DuckDB."""

import importlib.util

import pytest

from lexiloupe.queries.catalog import all_queries
from tests.comparing import assert_matches_sql


def _query_sql_pairs():
    for name, query in all_queries().items():
        module_name = f"{query.__module__}_sql"
        sql_module = (
            importlib.import_module(module_name)
            if importlib.util.find_spec(module_name)
            else None
        )
        if sql := getattr(sql_module, name.upper(), None):
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(_query_sql_pairs()))
def test_query_matches_reference_sql(spark, folder, query, sql):
    assert_matches_sql(query(spark, folder), sql, folder)
