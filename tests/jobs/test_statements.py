"""Check that each job with a SQL statement returns the same rows as running that SQL in DuckDB."""

from ogive.plans import get_all_jobs, statement
from tests.support.comparison import assert_same_rows, run_sql
from tests.support.results import parametrize_jobs


@parametrize_jobs(*filter(statement, get_all_jobs().values()))
def test_job_output_matches_reference_sql(result, data_dir):
    assert result.returned.num_rows
    assert_same_rows(result.returned, run_sql(statement(result.job), data_dir))
