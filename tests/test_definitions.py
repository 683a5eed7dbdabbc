"""Check each job's output against its reference SQL and the schema that downstream consumers rely on."""

import json
import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from pathlib import Path

import pytest

from tests.support import to_multiset, query_duckdb, rows
from tradespan.definitions import get_reference_sql, has_reference_sql
from tradespan.jobs import JOBS

JOBS_WITH_SQL = [name for name, job in JOBS.items() if has_reference_sql(job)]
RESULT_TYPES = json.loads(Path(__file__).with_name("result_types.json").read_text())

# These jobs write to fixed names in the session catalog, so they must not run concurrently.
PUBLISH_JOBS = (
    "dimension_table_publish",
    "activity_fact_publish",
    "shop_status_sql_catalog",
)
CATALOG_LOCK = threading.Lock()


def run(spark, name, source):
    with CATALOG_LOCK if name in PUBLISH_JOBS else nullcontext():
        result_df = JOBS[name](spark, source)
    assert ", ".join(map(" ".join, result_df.dtypes)) == RESULT_TYPES[name]
    return result_df.columns, rows(result_df)


def run_reference_sql(name, source):
    columns, records = query_duckdb(source, get_reference_sql(JOBS[name]))
    return columns, to_multiset(records)


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected jobs concurrently, since each uses only one core on small tables."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    sources = {
        case["tables"]: request.getfixturevalue(f"{case['tables']}_source")
        for case in cases
    }
    with ThreadPoolExecutor(5) as pool:
        return {
            (case["name"], case["tables"]): pool.submit(
                run, spark, case["name"], sources[case["tables"]]
            )
            for case in cases
        }


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, request, name, tables):
    columns, actual_rows = results[name, tables].result()
    assert (columns, actual_rows) == run_reference_sql(
        name, request.getfixturevalue(f"{tables}_source")
    )
    assert actual_rows or tables == "empty"


@pytest.mark.parametrize(
    "name", ["activity_csv_load", "activity_csv_quarantine", "period_table_repair"]
)
def test_job_matches_reference_sql_without_ansi_mode(
    spark, setting, awkward_source, name
):
    setting("spark.sql.ansi.enabled", "false")
    assert run(spark, name, awkward_source) == run_reference_sql(name, awkward_source)
