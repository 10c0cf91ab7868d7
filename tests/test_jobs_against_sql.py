"""Test that every job with a reference SQL query matches its result on both ordinary and adversarial inputs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from gasalloc.plans.catalog import JOBS
from tests.compare import REFERENCE_QUERIES, assert_same_rows, run_sql


@pytest.fixture(scope="module")
def folders(shared_tables, hostile_dir):
    return {"ordinary": shared_tables("sf0.001"), "hostile": hostile_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Submit the selected cases to a thread pool up front, since query planning dominates small jobs' runtime."""

    def run_job(job_name, dataset):
        return JOBS[job_name](spark, folders[dataset]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], case["tables"]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["ordinary", "hostile"])
@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_reference_query(results, folders, name, tables):
    expected = run_sql(REFERENCE_QUERIES[name], folders[tables])
    assert expected.num_rows > 0 or tables == "ordinary"
    assert_same_rows(results[name, tables].result(), expected)
