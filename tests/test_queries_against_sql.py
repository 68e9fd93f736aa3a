"""Tests that every query expressible in SQL matches its reference SQL statement."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from loanlens.plans import sql
from loanlens.plans.catalog import discover_queries
from tests.support import (
    NO_COALESCE_CONF,
    assert_same_rows,
    configured,
    run_sql,
    sample_dir,
)


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else sample_dir("sf0.01")


@pytest.fixture(scope="module")
def results(request, spark, data_dir, odd_dir) -> dict[str, Future]:
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    tests = [item for item in request.session.items if item.module is request.module]
    query_names = sorted({test.callspec.params["name"] for test in tests})

    def run_query(name):
        return discover_queries()[name](spark, data_dir).toArrow()

    with configured(spark, NO_COALESCE_CONF if data_dir == odd_dir else {}):
        with ThreadPoolExecutor(4) as pool:
            return {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(results, data_dir, name):
    expected = run_sql(sql.build_statement(name), data_dir)
    assert len(expected) > 0
    assert_same_rows(results[name].result(), expected)
