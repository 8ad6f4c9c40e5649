"""Test each built-in query against its reference SQL definition."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

from shelfmark.queries.index import QUERIES
from shelfmark.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows, rows_of

DEFINITIONS = {
    name: definition
    for name, query in QUERIES.items()
    if (definition := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def runs(spark, request):
    """Run the selected queries concurrently, since a single query on small tables leaves most cores idle."""

    def run_query(name, archive_dir):
        result = QUERIES[name](spark, archive_dir)
        return result, rows_of(result)

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if "runs" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["archive"], case["name"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["archive"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINITIONS)
@pytest.mark.parametrize("archive", ["odd_dir", "data_dir"])
def test_query_matches_reference_sql(runs, request, archive, name):
    result, rows = runs[archive, name].result()
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS FROM '{request.getfixturevalue(archive)}/{table}.parquet'"
            )
        expected = conn.execute(DEFINITIONS[name])
        assert result.columns == [column[0] for column in expected.description]
        assert_same_rows(rows, expected.fetchall())

    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]
    assert not re.search(
        r"Filter .*regexp_extract", plan
    ), "a pushed-down filter searches the text a second time"


def test_every_query_is_documented():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert not [
        name
        for name, query in QUERIES.items()
        if f"`{name}`" not in readme or not query.__doc__
    ]
