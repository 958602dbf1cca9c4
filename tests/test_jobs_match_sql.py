"""Check each job against its reference SQL, if any, on supplied, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows, run_query
from vinculo.jobs.catalog import JOBS
from vinculo.jobs.sql import has_sql, load_sql

JOBS_WITH_SQL = [name for name in JOBS if has_sql(name)]


@pytest.fixture(scope="module")
def outcomes(request, spark, as_if_large, odd_dir, empty_dir):
    """Yield a future for each selected comparison, keyed by (job, tables).

    Comparisons run concurrently because the small test tables leave most cores idle.
    """
    dataset_configs = {"odd": (as_if_large, odd_dir), "empty": (spark, empty_dir)}
    with suppress(pytest.skip.Exception):
        dataset_configs["supplied"] = (
            spark,
            str(request.getfixturevalue("supplied") / "sf0.01"),
        )

    def compare_with_sql(job: str, tables: str) -> None:
        session, data_dir = dataset_configs[tables]
        assert_matches_sql(JOBS[job](session, data_dir), data_dir, load_sql(job))

    cases = [
        (item.callspec.params["job"], item.callspec.params["tables"])
        for item in request.session.items
        if item.function is test_job_gives_the_result_of_its_sql
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            case: pool.submit(compare_with_sql, *case)
            for case in cases
            if case[1] in dataset_configs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["supplied", "odd", "empty"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_gives_the_result_of_its_sql(request, outcomes, job, tables):
    if tables == "supplied":
        request.getfixturevalue("supplied")
    outcomes[job, tables].result()


def test_reference_queries_return_rows_on_edge_case_tables(odd_dir):
    assert [job for job in JOBS_WITH_SQL if not run_query(odd_dir, load_sql(job))] == []


@pytest.mark.parametrize(
    "other",
    [[], [(None, 1.0)], [("", 1.001)], [("", None)], [("", 1.0), ("", 1.0)]],
)
def test_assert_same_rows_raises_on_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows([("", 1.0)], other)
