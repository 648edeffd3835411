"""Check that jobs return empty or zero-count results with their usual schema when all landing tables are empty."""

import pytest

from tests.support import assert_results_equal, run_sql_definition, write_landing_tables
from tickertone import definitions, jobs

JOBS_WITH_REQUIRED_ARGS = {"load_text_files", "run_ticker"}
EXPECTED_EMPTY_INPUT_ROWS = {
    "scorer_evaluation": [
        (scorer, label, 0, 0, 0, 0, None, None, None)
        for scorer in ("plain", "full")
        for label in ("negative", "neutral", "positive")
    ]
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_landing_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", sorted(set(jobs.__all__) - JOBS_WITH_REQUIRED_ARGS))
def test_job_handles_empty_tables(spark, empty_dir, name):
    expected = (
        run_sql_definition(empty_dir, name)
        if name in definitions.FILES
        else EXPECTED_EMPTY_INPUT_ROWS.get(name, [])
    )
    assert_results_equal(getattr(jobs, name)(spark, empty_dir), expected)
