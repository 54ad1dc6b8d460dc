"""Check corpus queries that have a SQL equivalent against that SQL in DuckDB."""

import duckdb
import pytest

from leadlight.catalog import load_job_sql
from leadlight.llm import queries
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "query", [queries.archived_pages, queries.exact_copies, queries.near_copies]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    result_df = query(spark, sample_dir)
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.execute(f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'")
        expected = conn.sql(load_job_sql(query))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
