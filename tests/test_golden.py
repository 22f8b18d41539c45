"""The golden extract through CSV ingest and the report, dashboard and chart plans."""

import datetime

import pytest

from landledger.plans import charts, dashboard, report
from landledger.sources.sales import read_extract_csv
from tests.golden import write_golden


@pytest.fixture
def golden(spark, tmp_path):
    return read_extract_csv(spark, write_golden(tmp_path))


def by(rows, key):
    return {r[key]: r for r in rows}


def test_ingest_keeps_text_exact(golden):
    rows = by(golden.collect(), "transaction_id")
    assert rows["{T03}"]["paon"] == "MILL, THE"
    assert rows["{T04}"]["paon"] == 'THE "OLD" BARN'
    assert rows["{T08}"]["postcode"] == ""
    assert rows["{T12}"]["postcode"] is None
    assert rows["{T13}"]["postcode"] == " EF4 7NP"
    assert rows["{T01}"]["saon"] == ""
    assert rows["{T01}"]["date_of_transfer"] == datetime.datetime(2026, 1, 5)
    assert golden.count() == 13


def test_core_stats(golden):
    r = report.core_stats(golden).first()
    assert r["total_transactions"] == 13
    assert r["date_min"] == datetime.datetime(2025, 1, 15)
    assert r["date_max"] == datetime.datetime(2026, 4, 30)
    assert (r["price_min"], r["price_max"]) == (1000, 9000000)
    assert r["price_mean"] == 988615.62
    assert r["price_median"] == 200000.0
    assert r["price_std"] == 2440877.81


def test_by_property_type_and_dashboard_means(golden):
    a2 = by(report.by_property_type(golden).collect(), "property_type_label")
    assert {k: (v["count"], v["avg_price"], v["median_price"]) for k, v in a2.items()} == {
        "Detached": (4, 450000.0, 250000.0), "Semi-detached": (3, 566667.0, 250000.0),
        "Flat/Maisonette": (2, 165000.5, 165000.5), "Terraced": (2, 1000.5, 1000.5),
        "Other": (1, 9000000.0, 9000000.0), "X": (1, 20000.0, 20000.0)}
    q1 = by(dashboard.by_property_type(golden).collect(), "property_type_label")
    assert {k: v["avg_price"] for k, v in q1.items()} == {
        "Detached": 450000, "Semi-detached": 566667, "Flat/Maisonette": 165001,
        "Terraced": 1001, "Other": 9000000, "X": 20000}


def test_monthly_trend(golden):
    rows = [(r["month"], r["count"], r["avg_price"], r["median_price"],
             r["avg_price_mom_pct_change"], r["median_price_mom_pct_change"])
            for r in report.monthly_trend(golden).collect()]
    assert rows == [(1, 5, 144000.0, 150000.0, None, None),
                    (2, 4, 737500.25, 750000.0, 412.15, 400.0),
                    (4, 4, 2295500.5, 90501.0, 211.25, -87.93)]


def test_shares_premiums_and_fences(golden):
    share = by(report.leasehold_share(golden).collect(), "property_type_label")
    assert {k: v["leasehold_pct"] for k, v in share.items()} == {
        "Detached": 25.0, "Semi-detached": 0.0, "Flat/Maisonette": 100.0, "Terraced": 0.0,
        "Other": 0.0, "X": 0.0}
    prem = by(report.new_build_premium(golden).collect(), "property_type_label")
    assert {k: (v["avg_price_new"], v["avg_price_old"], v["new_build_premium_pct"])
            for k, v in prem.items()} == {
        "Detached": (300000.0, 500000.0, -40.0), "Semi-detached": (250000.0, 725000.5, -65.5),
        "Flat/Maisonette": (180001.0, 150000.0, 20.0), "Terraced": (None, 1000.5, None),
        "Other": (None, 9000000.0, None), "X": (20000.0, None, None)}
    fences = by(report.label_fences(report._labelled(golden)).collect(), "property_type_label")
    assert {k: (v["q1"], v["q3"]) for k, v in fences.items()} == {
        "Detached": (200000, 300000), "Semi-detached": (250000, 1200001),
        "Flat/Maisonette": (150000, 180001), "Terraced": (1000, 1001),
        "Other": (9000000, 9000000), "X": (20000, 20000)}
    rates = by(report.iqr_outlier_rates(golden).collect(), "property_type_label")
    assert rates["Detached"]["outlier_count"] == 1
    assert sum(r["outlier_count"] for r in rates.values()) == 1


def test_tenure_and_rankings(golden):
    tenure = by(report.tenure_summary(golden).collect(), "duration")
    assert {k: (v["count"], v["avg_price"]) for k, v in tenure.items()} == {
        "F": (9, 258000.22), "L": (3, 510000.33), "U": (1, 9000000.0)}
    counties = report.ranked_means(golden, "county", 1, 10, True).collect()
    assert [(r["county"], r["count"], r["avg_price"]) for r in counties] == [
        ("WESTSHIRE", 5, 2144000.2), ("EASTSHIRE", 8, 266500.25)]
    districts = report.ranked_means(golden, "district", 1, 15, True).collect()
    assert [(r["district"], r["avg_price"]) for r in districts] == [
        ("WEST", 2144000.2), ("NORTH", 450000.0), ("SOUTH", 83000.5)]
    areas = report.ranked_means(report._with_area(golden), "postcode_area", 1, 15, True).collect()
    assert [(r["postcode_area"], r["count"], r["avg_price"]) for r in areas] == [
        (None, 3, 3007000.33), ("AB2", 1, 1200000.0), ("EF4", 3, 566667.0),
        ("AB1", 3, 200000.0), ("CD3", 2, 165000.5), ("CD35JK", 1, 1000.0)]
    # at the default minimum counts every ranking is empty
    assert report.county_top(golden).count() == 0
    assert report.district_bottom(golden).count() == 0


def test_dashboard_removes_other_before_the_minimum(golden, monkeypatch):
    monkeypatch.setattr(dashboard, "MIN_DISTRICT_SALES", 1)
    rows = dashboard.district_top(golden).collect()
    assert [(r["district"], r["avg_price"]) for r in rows] == [
        ("NORTH", 450000), ("WEST", 430000), ("SOUTH", 83001)]


def test_listings(golden):
    top = report.top_sales(golden).collect()
    assert len(top) == 13 and top[0]["price"] == 9000000
    cheap = report.cheapest_sales(golden).collect()
    assert len(cheap) == 12 and cheap[0]["price"] == 1001


def test_price_distribution(golden):
    got = {r["price_bucket"]: r["transactions"] for r in dashboard.price_distribution(golden).collect()}
    assert got == {0: 2, 20000: 1, 100000: 1, 140000: 1, 180000: 1, 200000: 1, 240000: 2,
                   300000: 1, 1200000: 1}


def test_histogram_and_summary(spark, golden):
    summary = charts.histogram_summary(golden).first()
    assert (summary["cap"], summary["kept_rows"]) == (9000000, 12)
    assert summary["mean"] == 321000.25 and summary["median"] == 190000.5
    bins = charts.price_histogram(spark, golden).collect()
    assert len(bins) == 60
    assert {r["bin"]: r["count"] for r in bins if r["count"]} == {
        0: 3, 4: 1, 7: 1, 8: 1, 9: 1, 12: 2, 14: 1, 59: 2}
    assert bins[0]["lower"] == 1000.0 and bins[59]["upper"] == 1200001.0


BAD_LINES = {
    # made-up extract lines, each with one defect
    "price": '"{B1}","£250,000","2026-01-05 00:00","AB1 2CD","D","N","F","1","","S","","T","D","C","A","A"',
    "date": '"{B2}","250000","05/01/2026","AB1 2CD","D","N","F","1","","S","","T","D","C","A","A"',
    "fields": '"{B3}","250000","2026-01-05 00:00","AB1 2CD","D","N","F","1","","S","","T","D","C","A"',
    "code": '"{B4}","250000","2026-01-05 00:00","AB1 2CD","DD","N","F","1","","S","","T","D","C","A","A"',
}


@pytest.mark.parametrize("defect", sorted(BAD_LINES))
def test_bad_input_fails_the_load(spark, tmp_path, defect):
    path = tmp_path / f"bad-{defect}.csv"
    path.write_text(BAD_LINES[defect] + "\n")
    with pytest.raises(Exception):
        read_extract_csv(spark, str(path)).collect()
