"""Tests that compare every job with an exact result to its SQL or brute-force reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from crmweave.jobs import get_registered_jobs
from crmweave.statements import statement, list_statement_names
from tests.brute_force import edits, enrichment, files, matching, names, pages, sync
from tests.support.tables import StoredTables, assert_same_rows

JOBS = get_registered_jobs()
JOBS_WITH_SQL = [name for name in list_statement_names() if name in JOBS]
REFERENCE_IMPLEMENTATIONS = {
    name: implementation
    for module in (edits, enrichment, files, matching, names, pages, sync)
    for name, implementation in vars(module).items()
    if name in JOBS
}

# These columns have no single expected value. Other tests check the constraints they must satisfy.
NONDETERMINISTIC_COLUMNS = ("new_id", "old_values", "new_values")

# Jobs that return approximate results or are tested together with their options.
TESTED_ELSEWHERE = {
    "add_column",
    "approx_column_profile",
    "approx_company_matches",
    "approx_visit_reach",
    "compare_snapshots",
    "land_files",
    "land_pages",
    "lead_conversion_scores",
    "learned_match_confidence",
    "pull_module",
    "snapshot_tables",
}


@pytest.fixture(scope="module")
def results(request, spark, data):
    """Yield a future per selected job, keyed by name. Jobs mostly wait on small tables, so they run concurrently."""

    def run_job(name):
        return JOBS[name](spark, str(data)).toArrow()

    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    dependent_items = (item for item in module_items if "results" in item.fixturenames)
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_job, name)
        for name in dict.fromkeys(
            item.callspec.params["name"] for item in dependent_items
        )
    }
    pool.shutdown(cancel_futures=True)


def test_every_registered_job_is_covered():
    assert set(JOBS) == {*JOBS_WITH_SQL, *REFERENCE_IMPLEMENTATIONS, *TESTED_ELSEWHERE}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql(results, data, name):
    with duckdb.connect() as connection:
        for table_path in data.glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = connection.sql(statement(name)).to_arrow_table()
    result = results[name].result()
    assert result.column_names == expected.column_names
    assert_same_rows(result.to_pylist(), expected.to_pylist())
    assert len(expected), "the comparison is empty"


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_brute_force(results, data, name):
    result = results[name].result()
    columns = [
        column
        for column in result.column_names
        if column not in NONDETERMINISTIC_COLUMNS
    ]
    expected = [
        {column: row.get(column) for column in columns}
        for row in REFERENCE_IMPLEMENTATIONS[name](StoredTables(data))
    ]
    assert_same_rows(result.select(columns).to_pylist(), expected)
    assert expected, "the comparison is empty"
