"""Check that every job with a reference SQL query matches the DuckDB result."""

import pytest

from leadlight.catalog import jobs, load_job_sql
from leadlight.operators.encoding import NoValidValuesError
from tests.support import assert_matches_sql, get_physical_plan

JOBS_WITH_SQL = {name: job for name, job in jobs().items() if load_job_sql(job)}
JOBS_REQUIRING_MEANS = ("assemble_features", "impute_numeric_means")


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_sample_tables(spark, sample_dir, name):
    job = JOBS_WITH_SQL[name]
    assert_matches_sql(job(spark, sample_dir), job, sample_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_edge_case_tables_with_large_table_plans(spark, awkward_dir, as_if_large, name):
    job = JOBS_WITH_SQL[name]
    result = job(spark, awkward_dir)
    assert not result.isEmpty()
    assert_matches_sql(result, job, awkward_dir)
    for expensive_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert expensive_operator not in get_physical_plan(result)


@pytest.mark.parametrize(
    "name", [name for name in JOBS_WITH_SQL if name not in JOBS_REQUIRING_MEANS]
)
def test_empty_tables(spark, empty_dir, name):
    job = JOBS_WITH_SQL[name]
    assert_matches_sql(job(spark, empty_dir), job, empty_dir)


@pytest.mark.parametrize("name", JOBS_REQUIRING_MEANS)
def test_mean_imputation_raises_on_empty_history(spark, empty_dir, name):
    with pytest.raises(
        NoValidValuesError, match="total_visits, browse_time, listings_per_session"
    ):
        JOBS_WITH_SQL[name](spark, empty_dir)
