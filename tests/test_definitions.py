"""Check that every job with a SQL definition matches that definition's rows, columns and types."""

import pytest

from tests.support import assert_results_equal, run_sql_definition, sample_dir
from tickertone import definitions, jobs

DEFINED_JOBS = [name for name in jobs.__all__ if name in definitions.FILES]


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_on_edge_cases(spark, awkward_dir, name):
    expected = run_sql_definition(awkward_dir, name)
    assert expected.num_rows > 0
    assert_results_equal(getattr(jobs, name)(spark, awkward_dir), expected)


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_on_sample_tables(spark, name):
    data_dir = sample_dir("sf0.01")
    assert_results_equal(
        getattr(jobs, name)(spark, data_dir), run_sql_definition(data_dir, name)
    )
