"""Check that every job with a reference SQL query matches that query's result in DuckDB."""

import pytest

from shelfgraph.plans import insights, loads, maintenance, operations, reads, structure
from tests.support.compare import assert_same_rows

JOBS = [
    pytest.param(job, getattr(module, f"{name.upper()}_SQL"), id=name)
    for module in (insights, loads, maintenance, operations, reads, structure)
    for name, job in vars(module).items()
    if hasattr(module, f"{name.upper()}_SQL")
]


@pytest.mark.parametrize("job, statement", JOBS)
def test_job_matches_reference_sql(spark, data, job, statement):
    result_df = job(spark, data.dir)
    expected = data.sql(statement)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)
