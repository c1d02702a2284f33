"""Test every catalog query on edge-case and empty data, and against any reference SQL it has."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.support import assert_same_rows, run_reference_sql, get_physical_plan
from wordtrail.plans.catalog import get_all_queries, load_sql_definitions

QUERIES = get_all_queries()
QUERIES_WITH_SQL = sorted(load_sql_definitions())
QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - QUERIES_WITH_SQL)
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected case, run concurrently because small Spark jobs mostly wait."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        df = QUERIES[name](spark, data_dir)
        assert not [
            operator
            for operator in UNSCALABLE_OPERATORS
            if operator in get_physical_plan(df)
        ]
        return df.toArrow()

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(4)
    data_dirs = {data: request.getfixturevalue(data) for _, data in cases}
    yield {
        (name, data): pool.submit(run_query, name, data_dirs[data])
        for name, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, data):
    expected = run_reference_sql(request.getfixturevalue(data), name)
    assert_same_rows(results[name, data].result(), expected)
    assert len(expected) > 0 or data == "empty_data"


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_returns_rows_only_for_nonempty_input(
    results, name, data
):
    always_has_rows = name == "approx_active_learners"
    assert (len(results[name, data].result()) > 0) == (
        data == "awkward_data" or always_has_rows
    )
