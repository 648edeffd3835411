import duckdb
import pytest

from tests.support import assert_results_equal, sample_dir
from tickertone.llm import definitions, queries


def unigram_likelihoods(spark, data_dir):
    return queries.document_likelihoods(spark, data_dir).drop("score")


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            queries.benchmark_overlap,
            definitions.BENCHMARK_OVERLAP,
            id="benchmark_overlap",
        ),
        pytest.param(
            queries.common_line_removal,
            definitions.COMMON_LINE_REMOVAL,
            id="common_line_removal",
        ),
        pytest.param(queries.url_verdicts, definitions.URL_VERDICTS, id="url_verdicts"),
        pytest.param(
            unigram_likelihoods,
            definitions.UNIGRAM_LIKELIHOODS,
            id="unigram_likelihoods",
        ),
        pytest.param(
            queries.filter_interactions,
            definitions.FILTER_INTERACTIONS,
            id="filter_interactions",
        ),
    ],
)
def test_job_matches_reference_sql(spark, job, sql):
    data_dir = sample_dir("sf0.001")
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages", "labels"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        assert_results_equal(job(spark, data_dir), connection.sql(sql).to_arrow_table())
