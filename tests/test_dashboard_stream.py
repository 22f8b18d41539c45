"""The streamed dashboard equals the questions asked of the changed register."""

import pytest

from landledger.operators.joins import rows_with_ids
from landledger.plans import dashboard
from landledger.sources.tables import  read_sales
from landledger.streaming import dashboard_stream
from tests.support import assert_same_rows, data_dir


def test_answers_without_changes(spark, tmp_path):
    sales = read_sales(spark, data_dir("sf0.001"))
    dashboard_stream._counts(sales).write.parquet(f"{tmp_path}/counts")
    expected = dashboard.listed_answers(dashboard.questions(sales))
    assert_same_rows(dashboard_stream.current_answers(spark, str(tmp_path)).toPandas(), expected.toPandas())


def test_only_hashes_of_ids_are_broadcast(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "id string, n long")
    found = rows_with_ids(rows, spark.createDataFrame([("a",), ("a",), ("c",), (None,)], "id string"), "id")
    assert sorted(r["n"] for r in found.collect()) == [1, 2]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("strategy=broadcast") == 1 and "__hash" in plan.split("strategy=broadcast")[0]
