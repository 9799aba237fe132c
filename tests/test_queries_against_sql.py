"""Test that each query with a reference SQL statement matches DuckDB's result for that SQL."""

import importlib
import pkgutil

import pytest

from basketlab import queries
from basketlab.plans.concurrent import map_concurrently
from tests.compare import assert_same_table, run_sql


def discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, statement in vars(module).items():
            if name.endswith("_SQL"):
                query = getattr(module, name.removesuffix("_SQL").lower())
                yield pytest.param(query, statement, id=query.__name__)


@pytest.mark.parametrize("query, statement", list(discover_queries_with_sql()))
def test_query_matches_reference_sql(
    spark, small_folder, odd_folder, empty_folder, query, statement
):
    def assert_matches_sql(folder):
        try:
            assert_same_table(query(spark, folder), run_sql(statement, folder))
        except AssertionError as error:
            raise AssertionError(f"on {folder}: {error}") from None

    map_concurrently(
        spark, assert_matches_sql, [small_folder, odd_folder, empty_folder]
    )
