"""Check that every query with a SQL definition returns the same rows as that SQL."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from pathlib import Path

import pytest

from fieldledger import jobs, plans, streaming
from fieldledger.definitions import definition_path, get_sql_definition
from fieldledger.plans.reports.by_name import BUILT_IN_REPORTS_DIR
from tests.comparing import assert_matches_sql
from tests.sessions import planned_as_large

PACKAGES = (jobs, plans, streaming)


def discover_queries():
    for package in PACKAGES:
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for _, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if (
                    function.__module__ == module_info.name
                    and definition_path(function).exists()
                ):
                    yield function


QUERIES = list(discover_queries())


@pytest.fixture(
    scope="module", params=["small_tables", "awkward_tables", "empty_tables"]
)
def comparisons(request, spark) -> dict[Callable, Future]:
    """Run the selected comparisons concurrently, since one query leaves most cores idle on small inputs.

    The edge-case tables are planned as large tables to exercise hot-key splitting.
    """
    folder = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]

    def compare(query: Callable) -> None:
        assert_matches_sql(query(spark, folder), get_sql_definition(query), folder)

    planning_context = (
        planned_as_large(spark) if request.param == "awkward_tables" else nullcontext()
    )
    with planning_context, ThreadPoolExecutor(6) as pool:
        queries = [
            case["query"] for case in cases if case["comparisons"] == request.param
        ]
        return {query: pool.submit(compare, query) for query in queries}


def test_no_orphaned_sql_definitions():
    files = (
        path
        for package in PACKAGES
        for path in Path(package.__file__).parent.rglob("*.sql")
    )
    assert {path for path in files if path.parent != BUILT_IN_REPORTS_DIR} == set(
        map(definition_path, QUERIES)
    )


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_sql_definition(comparisons, query):
    comparisons[query].result()
