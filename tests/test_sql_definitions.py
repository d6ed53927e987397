"""Test that every job with a SQL definition returns exactly the same rows as that query."""

import shutil
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.support import assert_same_rows, run_sql, settings
from toxledger.cli import find_jobs
from toxledger.sources.tables import (
    PRIORITY_TABLES,
    ORGAN_RULES_TABLE,
    PUBLICATIONS_TABLE,
)
from toxledger.sql_definitions import SQL_FOLDER, build_sql_query

JOBS = {
    name: job
    for name, job in find_jobs().items()
    if (SQL_FOLDER / f"{name}.sql").exists()
}

# Disable broadcast joins for the edge-case data to exercise the shuffle joins used on large tables.
CONF_BY_EXPORT = {
    "small_export": {},
    "odd_export": {"spark.sql.autoBroadcastJoinThreshold": "-1"},
}


@pytest.fixture(scope="module", params=CONF_BY_EXPORT)
def started(request, spark, tmp_path_factory):
    """Submit each selected job and yield the export path and the futures, keyed by job name.

    Query planning dominates the runtime on tables this small, so jobs run concurrently.
    """
    export = request.getfixturevalue(request.param)
    tests = (item for item in request.session.items if item.module is request.module)
    selected_jobs = dict.fromkeys(test.callspec.params["name"] for test in tests)

    # The run report covers every table in its directory; its SQL definition assumes exactly these.
    landing_dir = tmp_path_factory.mktemp("landed")
    for table in (*PRIORITY_TABLES, PUBLICATIONS_TABLE, ORGAN_RULES_TABLE):
        shutil.copyfile(f"{export}/{table}.parquet", landing_dir / f"{table}.parquet")

    def run_job(name: str) -> pa.Table:
        return JOBS[name](
            spark, str(landing_dir) if name == "build_run_report" else export
        ).toArrow()

    with settings(spark, CONF_BY_EXPORT[request.param]), ThreadPoolExecutor(4) as pool:
        yield export, {name: pool.submit(run_job, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_definition(started, name):
    export, futures = started
    expected = run_sql(build_sql_query(name), export)
    assert expected.num_rows > 0
    assert_same_rows(futures[name].result(), expected)
