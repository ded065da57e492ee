"""Each query with a plain-SQL statement of its result must match it row for row."""

import pytest

from helpers import assert_same_rows, duckdb_rows
from tickframe.operators import reference_sql, reference_sql_names
from tickframe.plans import catalog


@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql(spark, sf_dir, name):
    job = catalog.JOBS[name]
    cols, rows = duckdb_rows(sf_dir, reference_sql(name))
    assert_same_rows(job(spark, sf_dir), cols, rows)


@pytest.mark.parametrize("name", reference_sql_names())
def test_odd_tables_match_reference_sql(spark, data_root, name):
    odd = f"{data_root}/odd"
    cols, rows = duckdb_rows(odd, reference_sql(name))
    assert_same_rows(catalog.JOBS[name](spark, odd), cols, rows)
