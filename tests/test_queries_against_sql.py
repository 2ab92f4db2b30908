"""Tests that each query with reference SQL matches it in rows, column names and types."""

import importlib
import importlib.util
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.tables import assert_rows_equal, run_sql
from tripledger.plans import estimates_sql, reports_sql, runs_sql
from tripledger.plans.registry import QUERIES

SPARK_TYPES = {
    "bool": "boolean",
    "date32[day]": "date",
    "double": "double",
    "int32": "int",
    "int64": "bigint",
    "string": "string",
    "timestamp[us]": "timestamp_ntz",
}

# Reference SQL statements that are not named after their query, with any columns they omit.
OTHER_STATEMENTS = {
    "approx_heavy_corporates": (estimates_sql.HEAVY_CORPORATES, []),
    "daily_extract_run": (runs_sql.DAILY_EXTRACT_TASKS, ["file_path"]),
    "report_mail_messages": (reports_sql.REPORT_MAIL_HEADERS, ["html_body"]),
    "report_workbook_export": (reports_sql.REPORT_WORKBOOK_NAMES, ["file_path"]),
}


def get_reference_sql(query_name):
    module_name = f"{QUERIES[query_name].__module__}_sql"
    if importlib.util.find_spec(module_name):
        if sql := getattr(
            importlib.import_module(module_name), query_name.upper(), None
        ):
            return sql, []
    return OTHER_STATEMENTS.get(query_name)


@pytest.fixture(scope="module")
def folders(awkward, empty):
    small_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return {"awkward": awkward, "empty": empty, "small": small_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["kind"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (name, kind): pool.submit(QUERIES[name], spark, folders[kind])
        for name, kind in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("kind", ["awkward", "small"])
@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(results, folders, name, kind):
    sql, excluded_columns = get_reference_sql(name)
    expected = run_sql(folders[kind], sql)
    result_df = results[name, kind].result().drop(*excluded_columns)

    assert expected.num_rows > 0 or kind != "awkward"
    assert result_df.dtypes == [
        (f.name, SPARK_TYPES[str(f.type)]) for f in expected.schema
    ]
    assert_rows_equal(result_df, expected.to_pylist())


@pytest.mark.parametrize("kind", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables_returns_no_rows(results, name, kind):
    assert results[name, kind].result().collect() == []
