"""Check that every query with a SQL equivalent matches it on the standard and edge-case tables."""

from __future__ import annotations

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tests.odd_tables import make_edge_case_rows, write_tables

MODULES = ("files", "steps", "clustering", "graphs", "matrices", "upkeep", "streams")


def iter_query_sql_pairs():
    for module_name in MODULES:
        query_module = importlib.import_module(f"gridloom.queries.{module_name}")
        sql_module = importlib.import_module(f"gridloom.queries.{module_name}_sql")
        for name, query in inspect.getmembers(query_module, inspect.isfunction):
            is_query = (
                query.__module__ == query_module.__name__ and not name.startswith("_")
            )
            if is_query and hasattr(sql_module, name.upper()):
                yield name, (query, getattr(sql_module, name.upper()))


QUERY_SQL_PAIRS = dict(iter_query_sql_pairs())


@pytest.fixture(scope="module")
def comparisons(spark, data_dir, tmp_path_factory, request):
    """Yield a future per selected test. Queries run concurrently, as they mostly idle on tiny tables."""
    data_dirs = {
        "given": data_dir,
        "odd": write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_rows()),
    }

    def compare(name, tables):
        query, sql = QUERY_SQL_PAIRS[name]
        assert_matches_sql(query(spark, data_dirs[tables]), sql, data_dirs[tables])

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            item.name: pool.submit(compare, **item.callspec.params)
            for item in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["given", "odd"])
@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_query_matches_sql(comparisons, request, name, tables):
    comparisons[request.node.name].result()
