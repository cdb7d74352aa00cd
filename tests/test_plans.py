"""Tests that compare each plan with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from fieldtally.plans import catalog
from fieldtally.schemas import INPUT_TABLES
from tests.support import (
    Contest,
    assert_same_rows,
    large_input_plans,
    run_sql,
    get_reference_sql,
)

PLANS = catalog()
PLANS_WITH_SQL = [name for name, plan in PLANS.items() if get_reference_sql(plan)]


def run_selected_plans(request, folder: str) -> dict[str, Future]:
    """Run the plans for the calling fixture's tests concurrently, since each is latency-bound."""
    spark = request.getfixturevalue("spark")
    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(lambda plan: plan(spark, folder).toArrow(), PLANS[name])
            for name in (test.callspec.params["name"] for test in selected_tests)
        }


@pytest.fixture(scope="module")
def on_sample(request, data_root):
    folder = str(data_root / "sf0.01")
    return folder, run_selected_plans(request, folder)


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_contest):
    with large_input_plans(spark):
        return odd_contest.folder, run_selected_plans(request, odd_contest.folder)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    empty_contest = Contest(spark, tmp_path_factory.mktemp("empty"))
    for table in INPUT_TABLES:
        empty_contest.add(table, [])
    return empty_contest.folder, run_selected_plans(request, empty_contest.folder)


def assert_matches_reference(
    name: str, folder: str, results: dict[str, Future]
) -> None:
    assert_same_rows(
        results[name].result(), run_sql(folder, get_reference_sql(PLANS[name]))
    )


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_reference_sql_on_sample_data(on_sample, name):
    assert_matches_reference(name, *on_sample)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_reference_sql_on_edge_cases_in_many_partitions(on_odd_rows, name):
    assert_matches_reference(name, *on_odd_rows)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_matches_reference_sql_on_empty_tables(on_empty_tables, name):
    assert_matches_reference(name, *on_empty_tables)


@pytest.mark.parametrize("name", sorted(PLANS.keys() - PLANS_WITH_SQL))
def test_estimates_and_models_return_no_rows_on_empty_tables(on_empty_tables, name):
    _, results = on_empty_tables
    assert results[name].result().num_rows == 0
