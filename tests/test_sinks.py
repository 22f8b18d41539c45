"""Stores and exports: round trips, staged refresh and the JSON summary."""

import json
import os
import re

import pytest

from landledger import jobs
from landledger.plans import insights
from landledger.schema import REGISTER_COLUMNS, SALE_COLUMNS
from landledger.sources.sales import read_extract_csv
from landledger.sources.tables import read_sales
from tests.golden import write_golden
from tests.support import data_dir, rows_of


def _same(a, b):
    return sorted(rows_of(a.toPandas()), key=repr) == sorted(rows_of(b.toPandas()), key=repr)


@pytest.mark.parametrize("name,builder", [
    ("district", insights.district_extremes),
    ("postcode", insights.postcode_extremes),
    ("sales", insights.extreme_sales),
])
def test_stacked_exports_round_trip(spark, tmp_path, name, builder):
    sales = read_sales(spark, data_dir("odd"))
    stacked = builder(sales)
    back = insights.export_stacked(spark, stacked, str(tmp_path / f"{name}.csv"))
    assert _same(back, stacked.drop("_side"))
    text = (tmp_path / f"{name}.csv").read_text().splitlines()
    sides = [line.split(",")[0] for line in text[1:]]
    assert sides == sorted(sides, key=lambda s: 0 if s == "most" else 1)


def test_exports_keep_empty_strings(spark, tmp_path):
    golden = read_extract_csv(spark, write_golden(tmp_path))
    back = insights.export_stacked(spark, insights.extreme_sales(golden), str(tmp_path / "x.csv"))
    postcodes = {r["postcode"] for r in back.collect()}
    assert "" in postcodes and None in postcodes


def test_json_summary_sections(spark, tmp_path):
    golden = read_extract_csv(spark, write_golden(tmp_path))
    path = str(tmp_path / "insights.json")
    insights.write_insights_json(spark, golden, path)
    doc = json.loads(open(path).read())
    assert list(doc) == insights.JSON_SECTIONS
    assert doc["core_stats"]["date_range"] == ["2025-01-15 00:00:00", "2026-04-30 00:00:00"]
    assert [r["property_type_label"] for r in doc["by_property_type"]][:2] == ["Detached", "Semi-detached"]
    premium = {r["property_type_label"]: r for r in doc["new_build_premium"]}
    assert "new_build_premium_pct" in premium["Terraced"] and premium["Terraced"]["new_build_premium_pct"] is None
    assert doc["by_county_most_expensive"] == []


def test_published_questions(spark):
    got = {r["question_id"]: r["row_count"] for r in jobs.saved_questions_publish(spark, data_dir("sf0.001")).collect()}
    assert len(got) == 8
    view = spark.table("question_by_property_type")
    assert view.columns == ["Property Type", "Count", "Avg Price"]
    assert view.count() == got["by-property-type"]


def test_register_refresh_job_reads_back_every_row(spark):
    folder = data_dir("sf0.001")
    back = jobs.register_refresh(spark, folder)
    assert back.columns == REGISTER_COLUMNS
    assert back.count() == read_sales(spark, folder).count()
    assert back.select(*SALE_COLUMNS).exceptAll(read_sales(spark, folder)).count() == 0


def test_report_job_writes_every_output(spark, tmp_path):
    golden = read_extract_csv(spark, write_golden(tmp_path))
    out = str(tmp_path / "report")
    summary = {r["output"]: r["rows"] for r in insights.run_report(spark, golden, out).collect()}
    assert set(summary) == {"insights_json", "district_csv", "postcode_csv", "outliers_csv"} | {
        f"chart_{name}" for name in ("property_type", "histogram", "histogram_summary", "monthly", "districts", "tenure",
                                     "leasehold_share", "premium")}
    # 13 most expensive sales (all rows) and 12 cheapest above 1,000
    assert summary["outliers_csv"] == 25
    assert summary["chart_histogram"] == 60
    doc = json.loads(open(f"{out}/insights.json").read())
    assert doc["core_stats"]["total_transactions"] == 13
    lines = open(f"{out}/insights_outliers.csv").read().splitlines()
    assert lines[0].startswith("side,position,price,date_of_transfer")
    assert lines[1].startswith("most,1,9000000,2026-04-30 00:00,")


def test_cli_refresh(spark, tmp_path, capsys):
    from landledger import cli
    spark.sql("DROP TABLE IF EXISTS cli_register")
    cli.main(["refresh", "--extract", write_golden(tmp_path), "--csv", "--table", "cli_register",
              "--work", str(tmp_path / "work"), "--location", str(tmp_path / "table")])
    assert "rows read 13, rows stored 13" in capsys.readouterr().out
    assert spark.table("cli_register").count() == 13
