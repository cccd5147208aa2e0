"""Check that every query with a SQL definition returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerloom.catalog import QUERIES
from ledgerloom.definitions import has_definition, read_sql_definition
from ledgerloom.sources.workspace import get_shared_dir
from tests import awkward
from tests.building import as_if_huge
from tests.comparing import assert_same_table, connect, run_sql

QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if has_definition(name)]


def checker(request, spark, data_dir):
    """Run the selected queries and return a function that checks a named query against its SQL definition.

    The queries run concurrently because each one leaves most cores idle.
    """
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    get_shared_dir(spark)
    with ThreadPoolExecutor(5) as pool:
        futures = {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in reversed(
                [test.callspec.params["name"] for test in selected_tests]
            )
        }
    connection = connect(data_dir)
    return lambda name: assert_same_table(
        futures[name].result(), run_sql(connection, read_sql_definition(name))
    )


@pytest.fixture(scope="module")
def check_on_sample(request, spark, data_root):
    return checker(request, spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="module")
def check_on_awkward_rows(request, spark, tmp_path_factory):
    with as_if_huge(spark):
        return checker(
            request,
            spark,
            awkward.write_edge_case_tables(tmp_path_factory.mktemp("awkward")),
        )


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_on_sample_tables(check_on_sample, name):
    check_on_sample(name)


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_large_data_code_path_matches_sql_on_edge_cases(check_on_awkward_rows, name):
    check_on_awkward_rows(name)
