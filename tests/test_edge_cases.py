"""Small made-up registers that probe minimum counts, ties, nulls and empty input."""

import datetime

import pytest

from landledger.plans import charts, dashboard, report
from landledger.schema import SALE_SCHEMA

DAY = datetime.datetime(2025, 3, 4)


def sale(tid, price, ptype="D", district="DIST", county="COUNTY", duration="F", new="N",
         postcode="AB1 2CD", date=DAY):
    return (tid, price, date, postcode, ptype, new, duration, "1", "", "HIGH ST", "", "TOWN",
            district, county, "A", "A")


def frame(spark, rows):
    return spark.createDataFrame(rows, SALE_SCHEMA)


def test_minimum_count_is_inclusive(spark):
    rows = [sale(f"a{i}", 100, district="FOURTEEN") for i in range(14)]
    rows += [sale(f"b{i}", 200, district="FIFTEEN") for i in range(15)]
    got = [r["district"] for r in report.district_top(frame(spark, rows)).collect()]
    assert got == ["FIFTEEN"]


def test_other_is_removed_before_the_dashboard_minimum(spark):
    rows = [sale(f"a{i}", 100) for i in range(14)] + [sale("o", 500, ptype="O")]
    df = frame(spark, rows)
    assert [r["district"] for r in report.district_top(df).collect()] == ["DIST"]
    assert dashboard.district_top(df).count() == 0


def test_price_on_a_fence_is_not_an_outlier(spark):
    # quartiles 10 and 20 give fences -5 and 35
    rows = [sale(f"s{i}", p) for i, p in enumerate([10, 10, 10, 15, 20, 20, 20, 35, 36])]
    flags = {r["price"]: r["is_outlier"] for r in report.iqr_flags(frame(spark, rows)).collect()}
    assert flags[35] is False and flags[36] is True


def test_tied_cut_is_the_same_under_any_partitioning(spark):
    rows = [sale(f"t{i:02d}", 5000) for i in range(25)]
    cuts = [report.top_sales(frame(spark, rows).repartition(n)).collect() for n in (1, 3, 7)]
    assert cuts[0] == cuts[1] == cuts[2]
    assert [r["rank"] for r in cuts[0]] == list(range(1, 21))


def test_zero_base_gives_null_premium(spark):
    rows = [sale("n", 100, new="Y"), sale("o", 0, new="N")]
    r = report.new_build_premium(frame(spark, rows)).first()
    assert r["new_build_premium_pct"] is None
    d = dashboard.new_build_premium(frame(spark, rows)).first()
    assert d["premium_pct"] is None


def test_null_price_and_null_type(spark):
    rows = [sale("a", 100), sale("b", None), sale("c", 300, ptype=None)]
    df = frame(spark, rows)
    types = {r["property_type"]: r for r in report.by_property_type(df).collect()}
    assert types["D"]["count"] == 2 and types["D"]["avg_price"] == 100.0
    assert types[None]["count"] == 1
    assert report.top_sales(df).first()["price"] is None
    assert [r["price"] for r in report.cheapest_sales(df).collect()] == []
    assert dashboard.by_property_type(df).where("property_type_label is null").count() == 1
    assert dashboard.price_distribution(df).collect()[0]["transactions"] == 1


def test_constant_prices_fill_one_bin(spark):
    rows = [sale(f"c{i}", 250000) for i in range(10)]
    bins = charts.price_histogram(spark, frame(spark, rows)).collect()
    assert len(bins) == 60
    assert [r["count"] for r in bins if r["count"]] == [10]
    assert bins[0]["lower"] == 249999.5 and bins[59]["upper"] == 250000.5


@pytest.mark.parametrize("rows", [[], [sale("one", 1234)]])
def test_tiny_input(spark, rows):
    df = frame(spark, rows)
    stats = report.core_stats(df).first()
    assert stats["total_transactions"] == len(rows)
    assert stats["price_std"] is None
    report.monthly_trend(df).collect()
    charts.histogram_summary(df).collect()
    report.iqr_outlier_rates(df).collect()
