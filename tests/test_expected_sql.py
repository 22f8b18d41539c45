"""Each query with an expected-result SQL statement gives the same rows as DuckDB running it."""

import os

import pytest

from landledger import jobs
from landledger.plans import expected_sql, expected_sql_names
from tests.support import assert_same_rows, data_dir, duck_query

FOLDERS = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", expected_sql_names())
def test_query_matches_expected_sql(spark, name, folder):
    path = data_dir(folder)
    if not os.path.exists(os.path.join(path, "property_sales.parquet")):
        pytest.skip(f"no tables in {path}")
    got = getattr(jobs, name)(spark, path).toPandas()
    expected = duck_query(path, expected_sql(name))
    assert_same_rows(got, expected)
