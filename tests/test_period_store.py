"""The register stored period by period: against SQL, one period at a time, and after a failure."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from landledger.plans import changes
from landledger.schema import SALE_COLUMNS, SALE_SCHEMA
from landledger.sinks import period_store
from landledger.sources.tables import read_change_files, read_change_lines, read_sales
from tests.support import assert_same_rows, data_dir


def records(spark, *rows):
    """Made-up sale records from (transaction_id, price, record_status)."""
    return spark.createDataFrame([(i, p, *[None] * 13, s) for i, p, s in rows], SALE_SCHEMA)


def files_in(folder):
    return {p: os.path.getmtime(p) for p in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def test_only_touched_buckets_are_written(spark, tmp_path):
    folder = str(tmp_path)
    base = records(spark, *[(f"id{i}", i, "A") for i in range(40)], ("id1", 7, "A"))
    period_store.create_store(spark, base, folder, buckets=8)
    before = files_in(folder)
    first = records(spark, ("id1", 100, "C"), ("id2", None, "D"), ("new", 5, "A"), ("unknown", None, "D"))
    assert period_store.apply_period(spark, folder, first, "2025-01")
    after = files_in(folder)
    assert before.items() <= after.items()
    copies = period_store.read_periods(spark, folder).where("period = '2025-01'").first()
    assert len(copies["copies"]) <= 4
    assert tuple(copies)[1:6] == (1, 1, 1, 1, 41 - 2 - 1 + 2)
    assert not period_store.apply_period(spark, folder, first, "2025-01") and files_in(folder) == after
    with pytest.raises(ValueError, match="earlier"):
        period_store.apply_period(spark, folder, first, "2024-12")
    with pytest.raises(Exception, match="made up"):
        failing = first.withColumn("price", F.raise_error(F.lit("made up failure")).cast("long"))
        period_store.apply_period(spark, folder, failing, "2025-02")
    register = {r["transaction_id"]: r["price"] for r in period_store.read_register(spark, folder).collect()}
    assert register == {f"id{i}": i for i in range(40) if i not in (1, 2)} | {"id1": 100, "new": 5}
    assert period_store.read_register(spark, folder, period_store.START).count() == 41
    history = {tuple(r)[:4] for r in period_store.read_history(spark, folder).where("transaction_id in ('id1', 'id2')").collect()}
    assert history == {(None, "2025-01", "id1", 1), (None, "2025-01", "id1", 7), (None, "2025-01", "id2", 2),
                       ("2025-01", None, "id1", 100)}


def test_a_period_writes_no_more_than_its_changes(spark, tmp_path):
    folder = str(tmp_path)
    period_store.create_store(spark, records(spark, *[(f"id{i}", i, "A") for i in range(400)]), folder, buckets=2)
    for period in ("2025-01", "2025-02"):
        period_store.apply_period(spark, folder, records(spark, *[(f"id{i}", 0, "C") for i in range(8)]), period)
        assert spark.read.parquet(f"{folder}/rows/period={period}").count() == 8
    assert period_store.read_register(spark, folder).count() == 400
    assert period_store.read_history(spark, folder).count() == 416


def test_a_register_is_taken_over_where_it_lies(spark, tmp_path):
    source, folder = str(tmp_path / "source"), str(tmp_path / "store")
    records(spark, *[(f"id{i}", i, "A") for i in range(4000)]).coalesce(2).write.parquet(source)
    period_store.create_store(spark, spark.read.schema(SALE_SCHEMA).parquet(source), folder)
    size = {f: sum(os.path.getsize(p) for p in files_in(f)) for f in (source, f"{folder}/rows")}
    assert len(files_in(f"{folder}/rows")) <= 2 and size[f"{folder}/rows"] < 1.5 * size[source]


def test_accounts_of_records_that_come_back(spark, tmp_path):
    folder = str(tmp_path)
    period_store.create_store(spark, records(spark, ("a", 1, "A"), ("a", 2, "A"), ("b", 3, "A")), folder, buckets=1)
    for period, status in (("2025-01", "D"), ("2025-02", "D"), ("2025-03", "A"), ("2025-04", "C")):
        period_store.apply_period(spark, folder, records(spark, ("a", 9, status)), period)
        # the bucket also holds record b, which no period changes
        assert spark.read.parquet(f"{folder}/rows").where(f"period = '{period}'").count() == (status != "D")
    accounts = [tuple(r)[1:6] for r in period_store.read_periods(spark, folder).orderBy("period").collect()]
    assert accounts == [(0, 0, 0, 0, 3), (0, 0, 1, 0, 1), (0, 0, 0, 1, 1), (1, 0, 0, 0, 2), (0, 1, 0, 0, 2)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_each_period_equals_the_register_as_of_it(spark, tmp_path, scale):
    folder = data_dir(scale)
    sales, lines, files = (read(spark, folder) for read in (read_sales, read_change_lines, read_change_files))
    store = period_store.store_periods(sales, lines, files, str(tmp_path))
    history = period_store.read_history(spark, store)
    periods = period_store.read_periods(spark, store).where("period <> '0000-00'").orderBy("period").collect()
    assert [r["period"] for r in periods] == sorted({r["period"] for r in files.select("period").collect()})
    for row in (periods[0], periods[-1]):
        expected = changes.register_as_of(sales, lines, files, row["period"]).toPandas()
        assert len(expected) == row["register_rows"]
        assert_same_rows(period_store.read_register(spark, store, row["period"]).toPandas(), expected)
        held = F.expr(f"(valid_from is null or valid_from <= '{row['period']}') and (valid_to is null or valid_to > '{row['period']}')")
        assert_same_rows(history.where(held).select(*SALE_COLUMNS).toPandas(), expected)
