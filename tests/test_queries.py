"""Test every named query on sample, edge-case and empty tables, against reference SQL if any."""

from concurrent.futures import ThreadPoolExecutor, wait
from types import SimpleNamespace

import pytest

from evenkeel.catalog import QUERIES, has_sql, load_sql
from tests.support.compare import assert_same_rows, run_sql
from tests.support.plans import recorded_steps

DATA_DIR_FIXTURES = ("sample_dir", "odd_dir", "empty_dir")
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_sql(name)]

UNSCALABLE_OPERATORS = {
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "Coalesce",
}


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    """The selected queries' rows, and the steps of all that they ran on the sample tables.

    Small jobs mostly wait, so several run at a time.
    """
    module_items = (item for item in request.session.items if item.path == request.path)
    selected = [
        item.callspec.params for item in module_items if hasattr(item, "callspec")
    ]
    pool = ThreadPoolExecutor(max_workers=7)
    futures = {}

    def submit_queries(folder):
        data_dir = request.getfixturevalue(folder)
        for name in (case["name"] for case in selected if case["folder"] == folder):
            futures[name, folder] = pool.submit(
                lambda q=QUERIES[name]: q(spark, data_dir).toArrow()
            )

    with recorded_steps(spark, tmp_path_factory.mktemp("events")) as operators:
        submit_queries(DATA_DIR_FIXTURES[0])
        wait(futures.values())
    for folder in DATA_DIR_FIXTURES[1:]:
        submit_queries(folder)
    yield SimpleNamespace(rows=futures, steps=operators)
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_query_matches_reference_sql(request, runs, name, folder):
    result = runs.rows[name, folder].result()
    assert_same_rows(result, run_sql(load_sql(name), request.getfixturevalue(folder)))
    assert result.num_rows > 0 or folder == "empty_dir"


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("folder", ["empty_dir"])
def test_empty_input_returns_no_rows(runs, name, folder):
    result = runs.rows[name, folder].result()
    assert result.num_rows == 0


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("folder", ["sample_dir"])
def test_query_without_sql_runs(runs, name, folder):
    assert runs.rows[name, folder].result().num_columns > 0


def test_plans_avoid_cross_joins_coalesce_and_row_at_a_time_udfs(runs):
    if not any(folder == DATA_DIR_FIXTURES[0] for _, folder in runs.rows):
        pytest.skip("no query was selected to run on the sample tables")
    assert "Scan" in runs.steps
    assert not runs.steps & UNSCALABLE_OPERATORS
